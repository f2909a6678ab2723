"""Normalize and hash customer and product IDs, which arrive as text, numbers or numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_id(column: Column | str) -> Column:
    """Truncate a string ID at its first '.', so that '20417.0' normalizes to '20417'."""
    return F.substring_index(column, ".", 1)


def to_integer_string(column: Column) -> Column:
    """Format a number's integer part as digits: 2.0417356E7 gives '20417356', NaN gives null.

    Values that overflow the decimal type are expanded from scientific notation by zero-padding.
    """
    text = column.try_cast("double").cast("string")
    leading_digit, fraction, exponent = (
        F.regexp_extract(text, r"(-?[0-9])\.([0-9]+)E([0-9]+)", group)
        for group in (1, 2, 3)
    )
    expanded = F.concat(
        leading_digit, F.rpad(fraction, exponent.try_cast("int"), F.lit("0"))
    )
    return F.coalesce(
        clean_id(column.try_cast("decimal(38,10)").cast("string")), expanded
    )


def hash_bucket(column: Column | str, num_buckets: int, seed: int) -> Column:
    """Hash an ID to a zero-based bucket, independent of row order and partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), column), F.lit(num_buckets)).cast("int")


def row_fingerprint(columns: list[str]) -> list[Column]:
    """Return two 64-bit hashes that identify a wide row. The collision probability is below one
    in a billion, even across trillions of rows."""
    # xxhash64 skips nulls, so also hash a bitmask of their positions.
    null_mask_sql = " + ".join(
        f"IF(`{name}` IS NULL, {1 << i}, 0)" for i, name in enumerate(columns)
    )
    return [F.xxhash64(F.lit(seed), F.expr(null_mask_sql), *columns) for seed in (1, 2)]
