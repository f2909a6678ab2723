"""Online learning: update the published bandit from streaming feedback, then serve requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise import schemas
from tillwise.jobs.reports import Report, report
from tillwise.jobs.serving import read_validated_requests, write_responses
from tillwise.models.bandit import Bandit
from tillwise.models.bandit_studies import compare_bandit_discounts
from tillwise.models.registry import ModelRegistry
from tillwise.sources import files
from tillwise.streaming.runtime import (
    iter_batch_reports,
    read_stream,
    start_foreach_batch_query,
)

RESPONSE_COLUMNS = """request_id long, user_id string, error string, missing array<string>,
    previous_discount int, new_updates long, score double, discount int"""


def stream_bandit_versions(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    interval: str | None = None,
    alpha: float | None = None,
    new_bandit: bool = False,
) -> StreamingQuery:
    """Update the latest bandit with each batch of feedback, and publish it for the offer jobs.

    Each version stores only the customers and outcomes of its batch. The bandit tracks the outcomes
    it has applied, so replays and restarts are idempotent. ``alpha`` and ``new_bandit`` apply only
    when the stream first starts.
    """
    if not files.exists(spark, _start_metadata_path(output_dir)):
        registry = ModelRegistry(spark, model_dir)
        bandit = Bandit.resumed(registry, alpha, new_bandit)
        is_unchanged = alpha is None and not new_bandit
        version = registry.resolve() if is_unchanged else registry.publish(bandit)
        files.create_json(spark, _start_metadata_path(output_dir), {"version": version})

    def update_bandit(feedback: DataFrame, _batch_id: int) -> None:
        registry = ModelRegistry(spark, model_dir)
        registry.publish(Bandit.resumed(registry).learn(feedback))

    feedback = read_stream(spark, input_dir, schemas.DISCOUNT_FEEDBACK)
    return start_foreach_batch_query(feedback, update_bandit, output_dir, interval)


def learn_and_serve(
    spark: SparkSession,
    feedback_dir: str,
    requests_path: str,
    model_dir: str,
    output_dir: str,
    alpha: float | None = None,
    new_bandit: bool = False,
) -> Report:
    """Update the bandit with all available feedback, then use it to serve requests.

    Each JSON response in ``responses`` includes the new discount and the discount from before the
    stream's first batch. Error responses list the missing features.
    """
    query = stream_bandit_versions(
        spark, feedback_dir, model_dir, output_dir, alpha=alpha, new_bandit=new_bandit
    )
    batch_count = len(list(iter_batch_reports(query)))
    registry = ModelRegistry(spark, model_dir)
    start_version = files.read_json(spark, _start_metadata_path(output_dir))["version"]
    [initial_bandit], [updated_bandit] = registry.load(
        Bandit, version=start_version
    ), registry.load(Bandit)
    responses = compare_bandit_discounts(
        initial_bandit, updated_bandit, read_validated_requests(spark, requests_path)
    )
    path = write_responses(responses, f"{output_dir}/responses")
    versions = {"based_on": start_version, "version": registry.resolve()}
    return report(
        "learn_and_serve", batches=batch_count, **versions, responses_path=path
    )


def _start_metadata_path(output_dir: str) -> str:
    return f"{output_dir}/started_from.json"
