"""Data quality checks and metrics for invoice lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import DataQualityError
from tillwise.functions.ids import row_fingerprint
from tillwise.plans.sizes import estimate_num_partitions
from tillwise.schemas import LINE

# Violation predicate for each rule. Blank strings and null quantities are not violations.
QUALITY_RULES = {
    "missing_customer": "customer_id IS NULL",
    "missing_code": "stock_code IS NULL",
    "invalid_quantity": "(quantity IS NOT NULL AND quantity <= 0)",
}
_ANY_VIOLATION_EXPR = " OR ".join(QUALITY_RULES.values())


def problem_rows(lines: DataFrame) -> DataFrame:
    """Return the lines that violate any rule, with one flag column per rule."""
    flags = [f"{predicate} AS {rule}" for rule, predicate in QUALITY_RULES.items()]
    return lines.where(_ANY_VIOLATION_EXPR).selectExpr(*LINE.names, *flags)


def select_example_rows(df: DataFrame, n: int) -> DataFrame:
    """Return up to ``n`` example rows for a report, sorted by all columns for determinism."""
    return df.orderBy([F.asc_nulls_last(name) for name in df.columns]).limit(n)


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Return a single row with total, per-rule and defective row counts and a ``passed`` flag."""
    return lines.selectExpr(
        "count(*) AS total_rows",
        *(
            f"count_if({predicate}) AS {rule}"
            for rule, predicate in QUALITY_RULES.items()
        ),
        f"count_if({_ANY_VIOLATION_EXPR}) AS defective_rows",
        f"count_if({_ANY_VIOLATION_EXPR}) = 0 AS passed",
    )


def require_quality_passed(report: Mapping[str, int]) -> None:
    """Raise ``DataQualityError`` listing any rules violated in a ``build_quality_report`` row."""
    if violations := [
        f"{rule} ({report[rule]} lines)" for rule in QUALITY_RULES if report[rule]
    ]:
        raise DataQualityError(f"Cleaned data breaks a rule: {', '.join(violations)}")


def compute_daily_quality(lines: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Count rule violations, exact duplicates and late-arriving lines per load date.

    Duplicates are detected by fingerprint to avoid shuffling strings. Nearly all lines are unique,
    so aggregation runs only after the shuffle, with the partition count scaled to the row count.
    """
    is_late = f"datediff(loaded_on, CAST(invoice_ts AS DATE)) > {late_after_days}"
    flags = [
        F.expr(f"{predicate} AS {name}")
        for name, predicate in (QUALITY_RULES | {"late_rows": is_late}).items()
    ]
    hashes = dict(zip(["hash_1", "hash_2"], row_fingerprint(lines.columns)))
    flagged = lines.withColumns(hashes).select("loaded_on", *flags, *hashes)
    fingerprint_counts = (
        flagged.repartition(estimate_num_partitions(lines), *hashes)
        .groupBy(flagged.columns)
        .count()
    )
    return fingerprint_counts.groupBy("loaded_on").agg(
        F.expr("sum(count) AS total_rows"),
        *(F.expr(f"sum(IF({rule}, count, 0)) AS {rule}") for rule in QUALITY_RULES),
        F.expr("sum(count - 1) AS repeated_rows"),
        F.expr("sum(IF(late_rows, count, 0)) AS late_rows"),
    )
