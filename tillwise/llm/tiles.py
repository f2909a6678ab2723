"""Pairwise comparison within buckets in bounded-size tasks, without materializing every pair."""

from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.llm.frames import prepare_skew_join

# Maps a bucket id and two blocks of its members to named output columns. When a block is compared
# with itself, the same object is passed for both blocks.
TileKernel = Callable[[int, pa.Table, pa.Table], Mapping[str, object]]


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    capacity: int,
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Compare each pair of members in a bucket exactly once, unless both are inactive.

    ``members`` has ``bucket``, ``node``, ``weight`` and ``active``, and is read twice. ``payloads``
    has one row per ``node`` with the kernel's inputs. Each bucket is hash-partitioned into blocks
    with a total weight of about ``capacity``, and a pair of blocks forms a tile. Tiles are assigned
    using ids only, before the payloads are joined.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        F.expr(f"int(ceil(sum(if(active, weight, 0)) / {capacity})) AS active_blocks"),
        F.expr(f"int(ceil(sum(if(active, 0, weight)) / {capacity})) AS passive_blocks"),
        F.count("*").alias("members"),
    )
    bucket_sizes = prepare_skew_join(
        bucket_sizes.where("active_blocks > 0 AND members > 1")
    )
    block_assignments = members.join(bucket_sizes, "bucket").selectExpr(
        "bucket",
        "node",
        """if(active, pmod(xxhash64(node), active_blocks),
              active_blocks + pmod(xxhash64(node), passive_blocks)) AS block""",
        "explode(sequence(0, active_blocks - 1 + if(active, passive_blocks, 0))) AS partner",
    )
    tile_assignments = block_assignments.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        bucket, low, high = key
        left = tile.filter(pc.equal(tile["block"], low))
        right = left if low == high else tile.filter(pc.equal(tile["block"], high))
        if not (left.num_rows and right.num_rows):
            return arrow_schema.empty_table()
        return pa.table(kernel(bucket.as_py(), left, right), arrow_schema)

    tiles = tile_assignments.join(payloads, "node").groupBy("bucket", "low", "high")
    return tiles.applyInArrow(compare_tile, schema)
