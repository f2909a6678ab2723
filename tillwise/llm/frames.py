"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.llm.ragged import split_by_budget
from tillwise.plans.scratch import materialize, new_scratch_dir

SPANS_TYPE = "array<struct<start: long, length: long>>"

# Target bytes of text per kernel call, regardless of Spark's batch size. Longer texts aren't split.
SLICE_BYTES = 512 * 1024

# Maps Arrow input columns to named output columns. The first input must be binary or string.
Kernel = Callable[..., Mapping[str, object]]


def utf8_bytes(column: str) -> Column:
    """Cast a column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a document key from ``doc_id`` and a 64-bit hash of ``text``.

    The hash distinguishes documents with null or duplicate ids. It is base-36 encoded to save
    space, since the key is included with every shuffled fragment of a text.
    """
    fingerprint = F.conv(F.hex(F.xxhash64(utf8_bytes("text"))), 16, 36)
    return F.concat_ws(":", F.col("doc_id").cast("string"), fingerprint)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def _make_sliced_kernel(kernel: Kernel, schema: str, slice_bytes: int):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_in_slices(columns: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        sizes = np.asarray(pc.binary_length(columns[0]).fill_null(0))
        for row_slice in split_by_budget(sizes, slice_bytes):
            yield pa.record_batch(
                kernel(*(column[row_slice] for column in columns)), arrow_schema
            )

    return apply_in_slices


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Wrapping it in ``explode`` stops Spark from inlining it into filters on those columns.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the output columns of a kernel that returns one row per input row.

    Only ``inputs`` are sent to the Python workers.
    """
    sliced_kernel = _make_sliced_kernel(kernel, schema, slice_bytes)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch.to_struct_array() for batch in sliced_kernel(columns)]
        )

    return expand_struct(df, F.arrow_udf(apply_kernel, schema)(*inputs))


def flat_map(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Pass all columns through a kernel that may return any number of rows."""
    sliced_kernel = _make_sliced_kernel(kernel, schema, SLICE_BYTES)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sliced_kernel(batch.columns)

    return df.mapInArrow(map_batches, schema)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join a lookup table with one row per key, adding its non-key columns to ``df``.

    ``join_keys`` maps each key column of ``lookup`` to an expression on ``df``. The join is
    null-safe, and the added columns are null for unmatched rows.
    """
    aliases = {name: temp_column_name() for name in lookup.columns}
    conditions = [
        expr.eqNullSafe(F.col(aliases[key])) for key, expr in join_keys.items()
    ]
    joined = df.join(lookup.toDF(*aliases.values()), conditions, "left")
    value_cols = {
        name: F.col(alias) for name, alias in aliases.items() if name not in join_keys
    }
    return joined.withColumns(value_cols).drop(*aliases.values())


def prepare_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back on a potentially skewed key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    so the aggregate's existing partitioning must be discarded.
    """
    return agg_df.hint("rebalance")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    """
    path = f"{new_scratch_dir(df.sparkSession, 'corpus')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of large shuffles and delete the shuffle files immediately."""
    result = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return result
