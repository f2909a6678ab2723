"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ or DATE literal. ``F.lit`` would tie a timestamp to a time zone."""
    sql_type = "TIMESTAMP_NTZ" if isinstance(value, datetime) else "DATE"
    return F.expr(f"{sql_type} '{value}'")


def period_conditions(column: str, boundaries: Sequence[date]) -> list[Column]:
    """Return one predicate per period, splitting time at the ascending ``boundaries``.

    Each boundary is the inclusive start of a period. Null timestamps match no period.
    """
    boundary_checks = (
        F.col(column) >= timestamp_ntz_lit(boundary) for boundary in boundaries
    )
    start_conditions = [F.isnotnull(column), *boundary_checks, F.lit(False)]
    return [
        has_started & ~has_ended
        for has_started, has_ended in pairwise(start_conditions)
    ]


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods (not calendar days) from ``start`` to ``end``, rounded down."""
    return F.floor(elapsed_seconds(start, end) / SECONDS_PER_DAY).cast("long")


def time_slot(column: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide tumbling window that contains a timestamp."""
    seconds_sql = f"CAST({column} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)"
    return F.expr(f"{seconds_sql} DIV {60 * minutes}")
