"""Attribute outcomes to the requests that led to them."""

from pyspark.sql import DataFrame

from tillwise.plans.skew import salted_join

ATTRIBUTION_WINDOW_HOURS = 24

REQUEST_COLUMNS = ("request_id", "received_ts")
OUTCOME_COLUMNS = (
    "feedback_id",
    "request_id",
    "outcome_ts",
    "given_discount",
    "purchased",
)


def deduplicate_events(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Union and deduplicate requests and attributable outcomes, in batch or streaming mode.

    Only outcomes have a ``feedback_id``.
    """
    outcomes = feedback.select(*OUTCOME_COLUMNS).dropna(
        subset=["request_id", "outcome_ts"]
    )
    events = requests.select(*REQUEST_COLUMNS).unionByName(
        outcomes, allowMissingColumns=True
    )
    return events.dropDuplicates(["request_id", "feedback_id"])


def attribute_outcomes(
    requests: DataFrame,
    outcomes: DataFrame,
    window_hours: int = ATTRIBUTION_WINDOW_HOURS,
) -> DataFrame:
    """Return outcomes that occurred at most ``window_hours`` after their request, with the delay.

    Expects deduplicated outcomes. The salted join only replicates requests detected as hot keys.
    """
    return (
        salted_join(outcomes, requests, "request_id", "feedback_id", "inner")
        .where(
            f"outcome_ts BETWEEN received_ts AND received_ts + INTERVAL {window_hours} HOURS"
        )
        .selectExpr(
            "feedback_id",
            "request_id",
            "received_ts",
            "outcome_ts",
            "CAST(outcome_ts - received_ts AS BIGINT) AS delay_seconds",
            "given_discount",
            "purchased",
        )
    )
