"""DataFrame size estimates for broadcast and partitioning decisions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from tillwise.settings import BLOCK_BYTES, TASK_ROWS


def _value_size_expr(column: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return f"4 + coalesce(octet_length({column}), 0)"
    if isinstance(dtype, ArrayType):
        is_string_array = isinstance(dtype.elementType, StringType)
        string_bytes = (
            f"octet_length(concat_ws('', {column}))" if is_string_array else "0"
        )
        return f"8 * coalesce(array_size({column}), 0) + {string_bytes}"
    return "8"


def estimate_num_blocks(df: DataFrame) -> int:
    """Estimate the block count for a DataFrame of scalar and array columns. Triggers a scan."""
    row_bytes = " + ".join(
        _value_size_expr(field.name, field.dataType) for field in df.schema
    )
    total_bytes = df.selectExpr(f"sum({row_bytes})").first()[0]
    return math.ceil((total_bytes or 0) / BLOCK_BYTES.of(df.sparkSession))


def estimate_num_partitions(df: DataFrame, copies: int = 1) -> int:
    """Estimate the partition count at which each task can hold ``copies`` copies of its rows.

    The result is at least the default parallelism, so no core is idle. Triggers a count.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(copies * df.count() / TASK_ROWS.of(spark))
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in one block.

    Spark overestimates the size of small results derived from large tables. Without the hint, AQE
    only learns the actual size after it has started shuffling the other side of the join.
    """
    return F.broadcast(df) if estimate_num_blocks(df) <= 1 else df
