"""Jobs that build model training tables from raw invoice lines."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tillwise.jobs.ingest import load_workbooks
from tillwise.jobs.products import embed_sold_products
from tillwise.jobs.reports import Report, as_dicts, report
from tillwise.models.encoders import Encoder
from tillwise.operators.features import (
    customer_features,
    build_monthly_snapshots,
    training_set,
)
from tillwise.operators.labels import abandonment_summary
from tillwise.operators.quality import select_example_rows
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import materialize
from tillwise.schemas import INVOICE_LINES, LINE
from tillwise.sources.csv_files import write_csv
from tillwise.sources.tables import Table, read_table

ABANDONER_EXAMPLES = 3


def build_features(
    spark: SparkSession, lines_path: str, output_dir: str, as_of: datetime
) -> Report:
    """Write ``customer_features`` and the classifier's ``training_set`` as CSV with headers."""
    features = materialize(
        customer_features(read_table(spark, lines_path, LINE), as_of)
    )
    examples, features_path, training_path = run_concurrently(
        spark,
        partial(
            as_dicts,
            select_example_rows(
                features.where("abandonment_rate > 0"), ABANDONER_EXAMPLES
            ),
        ),
        partial(write_csv, features, f"{output_dir}/customer_features"),
        partial(write_csv, training_set(features), f"{output_dir}/training_set"),
    )
    paths = {"features_path": features_path, "training_set_path": training_path}
    return report("build_features", customers_with_abandonment=examples, **paths)


def preprocess_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    encoder: Encoder,
) -> Report:
    """Build ``customer_features``, ``training_set`` and product ``embeddings`` from raw workbooks.

    The lines are not cleaned first because cancellations and charges contribute to the metrics.
    """
    load_report = load_workbooks(spark, input_dir, output_dir)
    lines_path = f"{output_dir}/lines"
    [label_summary], feature_report, embedding_report = run_concurrently(
        spark,
        lambda: as_dicts(abandonment_summary(read_table(spark, lines_path, LINE))),
        partial(build_features, spark, lines_path, output_dir, as_of),
        partial(
            embed_sold_products, spark, lines_path, f"{output_dir}/embeddings", encoder
        ),
    )
    return report(
        "preprocess_workbooks",
        **load_report,
        labels=label_summary,
        **feature_report,
        **embedding_report,
    )


def backfill_snapshots(spark: SparkSession, lines_path: str, output_dir: str) -> Report:
    """Write point-in-time features for each month start. Reruns overwrite the same partitions."""
    snapshots = build_monthly_snapshots(read_table(spark, lines_path, INVOICE_LINES))
    dates = Table(spark, output_dir).replace_partitions(snapshots, "as_of")
    return report("backfill_snapshots", dates=dates)
