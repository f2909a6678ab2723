"""Summary reports with a fixed set of rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def build_summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Return one row per mapping of column names to SQL aggregates over all of ``df``.

    All rows are computed in a single pass and are returned even if the input is empty.
    """
    struct_fields = (
        ", ".join(f"{expr} AS {name}" for name, expr in spec.items())
        for spec in row_specs
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in struct_fields)
    return df.selectExpr(f"array({structs_sql}) AS summary").selectExpr(
        "inline(summary)"
    )
