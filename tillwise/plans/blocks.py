"""Block-wise operations between a large table and a side table, without a full cross join."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.plans.sizes import estimate_num_blocks

# Takes a shard of the large table and one side table block, which is sorted by its first column.
Kernel = Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.Table]]


class SideTable:
    """A table processed against every row of another. It is read twice, first to estimate its size.

    If it fits in one block, it is broadcast. Otherwise both tables are hash-partitioned into
    blocks on their first column, and each pair of blocks is cogrouped in one task.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._blocks = estimate_num_blocks(table)

    @property
    def is_split(self) -> bool:
        """Whether ``apply`` returns one partial result per block, which the caller must merge."""
        return self._blocks > 1

    def apply(self, df: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        if self._blocks == 0:
            return df.sparkSession.createDataFrame([], schema)
        return (self._on_grid if self.is_split else self._by_broadcast)(
            df, kernel, schema
        )

    def _by_broadcast(
        self, df: DataFrame, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        block = self._table.toArrow().sort_by(self._table.columns[0]).combine_chunks()
        broadcast_block = df.sparkSession.sparkContext.broadcast(block)

        def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for result in kernel(batches, broadcast_block.value):
                yield from result.to_batches()

        return df.mapInArrow(run_kernel, schema)

    def _on_grid(self, df: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        def replicate_and_group(
            table: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ):
            # Re-alias each column, or cogrouping tables with shared lineage prunes one side's columns.
            return table.selectExpr(
                *(f"{name} AS {name}" for name in table.columns),
                f"int(pmod(xxhash64({table.columns[0]}), {num_buckets})) AS {bucket_col}",
                f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            ).groupBy("_shard", "_block")

        empty_result = to_arrow_schema(schema).empty_table()

        def run_kernel(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (shard.num_rows and block.num_rows):
                return empty_result
            shard, block = (
                side.drop_columns(["_shard", "_block"]) for side in (shard, block)
            )
            block = block.sort_by(block.column_names[0]).combine_chunks()
            return pa.concat_tables(kernel(iter(shard.to_batches()), block))

        num_shards = max(1, estimate_num_blocks(df))
        left = replicate_and_group(df, "_shard", num_shards, "_block", self._blocks)
        right = replicate_and_group(
            self._table, "_block", self._blocks, "_shard", num_shards
        )
        return left.cogroup(right).applyInArrow(run_kernel, schema)
