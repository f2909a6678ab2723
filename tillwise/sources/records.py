"""Parse raw string fields into typed invoice lines. Invalid records are flagged, never dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.schemas import LINE

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Accepted string formats for typed columns. Spark's own casts are far more permissive.
VALUE_PATTERNS = {
    "quantity": r"[+-]?[0-9]+",
    "invoice_ts": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "unit_price": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)",
}


def parse_column(name: str) -> Column:
    """Cast the string column ``name`` to its type in ``LINE``. Invalid values become null."""
    if name not in VALUE_PATTERNS:
        return F.col(name)
    matches_pattern = rf"{name} RLIKE r'\A{VALUE_PATTERNS[name]}\z'"
    return F.expr(
        f"IF({matches_pattern}, try_cast({name} AS {LINE[name].dataType.simpleString()}), NULL)"
    )


def parse_timestamp(formats: Sequence[str]) -> Column:
    """Parse ``invoice_ts`` with the first matching Spark datetime pattern in ``formats``."""

    def parse_with_pattern(pattern: str) -> Column:
        if pattern == DATE_FORMAT:
            return parse_column("invoice_ts")
        # Parse as UTC to avoid daylight saving gaps in the session time zone.
        utc_timestamp = F.try_to_timestamp(
            F.concat("invoice_ts", F.lit("|Z")), F.lit(f"{pattern}|X")
        )
        epoch_offset = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(utc_timestamp)
        return F.expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_offset

    return F.coalesce(*map(parse_with_pattern, formats))


def cast_records(df: DataFrame, casts: dict[str, Column]) -> DataFrame:
    """Replace string columns with the typed expressions in ``casts``.

    Unless already set, ``fault`` becomes ``bad_<column>`` for the first column that fails to cast.
    Only invalid records retain their raw text in ``record``.
    """
    # A generator evaluates the casts once per record. Otherwise each later filter repeats them.
    typed_struct = F.struct(*(expr.alias(name) for name, expr in casts.items()))
    raw_columns = [
        f"{name} AS _text_{name}" if name in casts else name for name in df.columns
    ]
    typed_df = df.withColumn("_typed", F.explode(F.array(typed_struct))).selectExpr(
        *raw_columns, "_typed.*"
    )
    failure_cases = (
        f"WHEN _text_{c} IS NOT NULL AND {c} IS NULL THEN 'bad_{c}'" for c in casts
    )
    fault = F.expr(f"coalesce(fault, CASE {' '.join(failure_cases)} END)")
    rejected_record = F.expr("IF(fault IS NULL, NULL, record)")
    return (
        typed_df.withColumn("fault", fault)
        .withColumn("record", rejected_record)
        .select(df.columns)
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid invoice lines with their source file names."""
    return records.where("fault IS NULL").select("file_name", *LINE.names)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the file name, rejection reason and raw text of each record to quarantine."""
    return records.where("fault IS NOT NULL").select("file_name", "fault", "record")
