"""Skew-aware joins and running totals for tables where one key may hold a large share of rows."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.windows import before
from tillwise.plans.ranking import SortOrder
from tillwise.plans.scratch import materialize
from tillwise.plans.sizes import estimate_num_blocks
from tillwise.settings import HOT_KEY_ROWS

SPLIT_COLUMN = "_piece"

# Any key outside the top 1,000 holds under 0.1% of the rows and gets no skew handling.
MAX_HOT_KEYS = 1000
MAX_SPLITS = 4000


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task: a predicate matching their rows and a split count per key."""

    contains: Column
    pieces: list[int]


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find keys above the row threshold. Keys are compared by hash, so null can be a hot key."""
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    key_hash = F.xxhash64(key)
    hot_counts_df = df.groupBy(key_hash).count().where(f"count > {threshold}")
    row_counts = dict(
        hot_counts_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    )
    is_hot = key_hash.isin(list(row_counts)) if row_counts else F.lit(False)
    return HotKeys(
        is_hot, [math.ceil(count / threshold) for count in row_counts.values()]
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join to a lookup table with one row per key, salting the hot keys.

    Fact rows with a hot key are salted by the hash of ``spread_by``, and only the lookup rows for
    hot keys are replicated. ``fact_df`` is read twice, so materialize it if it is expensive.
    """
    hot_keys = find_hot_keys(fact_df, key)
    if not hot_keys.pieces:
        return fact_df.join(lookup_df, key, how)
    num_salts = min(max(hot_keys.pieces), MAX_SPLITS)
    fact_salt = F.when(
        hot_keys.contains, F.pmod(F.hash(spread_by), F.lit(num_salts))
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(hot_keys.contains, num_salts - 1).otherwise(0))
    )
    salted_df = fact_df.withColumn("_salt", fact_salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", lookup_salts), [key, "_salt"], how
    ).drop("_salt")


def join_affected_rows(
    stored_df: DataFrame, affected_keys_df: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Inner join a large stored table to a materialized table with one row per key in a new load.

    For a small load the keys are broadcast, which avoids shuffling the stored table.
    """
    if estimate_num_blocks(affected_keys_df) <= 1:
        return stored_df.join(F.broadcast(affected_keys_df), key)
    return salted_join(stored_df, affected_keys_df, key, spread_by, "inner")


def preceding_splits_window(key: str) -> WindowSpec:
    """Return a window over a key's preceding splits, for a table with one row per key and split."""
    return before(Window.partitionBy(key).orderBy(SPLIT_COLUMN))


def range_split_hot_keys(
    df: DataFrame,
    key: str,
    order: SortOrder,
    carry_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split hot keys so a window can partition by ``(key, SPLIT_COLUMN)`` instead of ``key``.

    Hot keys are range-partitioned by ``order``. Only exact duplicates may tie in that order, and
    they too can land in different splits. ``carry_fn`` receives the split rows and returns, per key
    and split, the state carried over from preceding splits. Its columns are joined onto the rows,
    and are null for keys that are not split.
    """
    hot_keys = find_hot_keys(df, key)
    unsplit_df = df.where(~hot_keys.contains).withColumn(SPLIT_COLUMN, F.lit(0))
    if hot_keys.pieces:
        num_splits = min(sum(hot_keys.pieces), MAX_SPLITS)
        # Sort first so that a retried task assigns each row to the same range partition.
        sorted_df = df.where(hot_keys.contains).sortWithinPartitions(key, *order)
        sorted_df = sorted_df.withColumn("_tie", F.monotonically_increasing_id())
        partitioned_df = sorted_df.repartitionByRange(
            num_splits, key, *order, "_tie"
        ).drop("_tie")
        split_df = materialize(
            partitioned_df.withColumn(SPLIT_COLUMN, F.spark_partition_id())
        )
    else:
        split_df = unsplit_df.limit(0)
    # Safe to broadcast: one row per key and split, so at most MAX_SPLITS + MAX_HOT_KEYS rows.
    carry_df = F.broadcast(
        carry_fn(split_df).withColumnsRenamed({key: "_key", SPLIT_COLUMN: "_of"})
    )
    joined_df = split_df.join(
        carry_df, F.expr(f"{key} <=> _key AND {SPLIT_COLUMN} = _of")
    ).drop("_key", "_of")
    return unsplit_df.unionByName(joined_df, allowMissingColumns=True)


def with_preceding_totals(
    df: DataFrame, key: str, order: SortOrder, exprs: dict[str, str]
) -> DataFrame:
    """Add each named SQL expression's sum over the key's preceding rows, or 0 if there are none."""

    def compute_split_offsets(split_df: DataFrame) -> DataFrame:
        sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()]
        window = preceding_splits_window(key)
        offsets = [F.sum(name).over(window).alias(f"_carried_{name}") for name in exprs]
        return (
            split_df.groupBy(key, SPLIT_COLUMN)
            .agg(*sums)
            .select(key, SPLIT_COLUMN, *offsets)
        )

    split_window = before(Window.partitionBy(key, SPLIT_COLUMN).orderBy(*order))
    local_sums = [
        F.expr(f"sum({expr})").over(split_window).alias(name)
        for name, expr in exprs.items()
    ]
    totals = [
        f"coalesce(_carried_{name}, 0) + coalesce({name}, 0) AS {name}"
        for name in exprs
    ]
    with_offsets_df = range_split_hot_keys(df, key, order, compute_split_offsets)
    return with_offsets_df.select("*", *local_sums).selectExpr(*df.columns, *totals)
