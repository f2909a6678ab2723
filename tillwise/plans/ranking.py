"""Top-n ranking and consecutive row indexing without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.plans.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def require_positive(n: int) -> None:
    if n < 1:
        raise ValueError(f"A list needs at least one entry, not {n}")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only n rows per task.
    """
    require_positive(n)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank, row_number).where(f"{rank} <= {n}")


def top_n_overall(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, ranked from 1. Ties go to the smaller key."""
    require_positive(n)
    top_rows = df.orderBy(F.desc(measure), key).limit(n)
    entry = F.struct(F.negative(measure), key, F.struct(*df.columns).alias("row"))
    sorted_entries = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(F.posexplode("entries.row")).selectExpr(
        "col.*", "pos + 1 AS rank"
    )


def with_row_index(df: DataFrame, order: SortOrder, index_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order.

    Rows are range-partitioned, sorted and numbered per partition. Only partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    sizes = dict(with_ids.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return with_ids.withColumn(
        index_col, F.expr(f"{offset_expr} + _id % {1 << _ROW_BITS}")
    ).drop("_id")


def build_dense_index(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Return the distinct values of ``column``, indexed from 0 in ascending order."""
    return with_row_index(df.select(column).distinct(), [column], index_col)
