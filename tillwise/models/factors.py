"""Truncated SVD of the uncentred purchase matrix M, with missing entries treated as zeros.

Customer rows stay on the executors. Each Spark pass computes M^T(MQ) for a block of product
vectors Q, and about a dozen passes yield the leading eigenvectors of M^T M (the item factors). The
driver holds only catalog-sized vectors, and their memory requirement is checked up front.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import DataQualityError
from tillwise.functions.arrays import Batches, from_matrix, split_batches, to_sparse
from tillwise.functions.eigen import leading_eigenpairs, estimate_memory_bytes
from tillwise.functions.vectors import squared_norm
from tillwise.operators.matrices import score_observed_entries, with_weighted_sums
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import cached, materialize
from tillwise.plans.sums import ArraySum
from tillwise.settings import BASIS_BYTES

FACTORS = 50

_CHUNK_BYTES = 8 * 1024 * 1024
_PACKED = {"lengths": np.int32, "columns": np.int32, "weights": np.float64}


@dataclass(frozen=True)
class Factors:
    """Singular values S in descending order, and the row of V (``vector``) per ``stock_code``."""

    singular_values: list[float]
    items: DataFrame

    def leading(self, rank: int) -> "Factors":
        """Truncate the factorisation to its first ``rank`` components."""
        truncated_items = self.items.withColumn("vector", F.slice("vector", 1, rank))
        return Factors(self.singular_values[:rank], truncated_items)

    def project(self, rows: DataFrame) -> DataFrame:
        """Add the projection rV of each sparse row r as ``vector``.

        For training rows this equals U @ S. Unseen rows are folded into the same latent space.
        """
        return with_weighted_sums(rows, self.items)


def factorise(rows: DataFrame, factors: int = FACTORS) -> Factors:
    """Factorise materialized sparse rows, capping the rank below both matrix dimensions."""
    spark = rows.sparkSession
    stock_codes = materialize(
        rows.select(F.explode("keys").alias("stock_code")).distinct()
    )
    num_items, num_rows = run_concurrently(spark, stock_codes.count, rows.count)
    if num_items == 0:
        return Factors(
            [], spark.createDataFrame([], "stock_code string, vector array<double>")
        )
    rank = max(1, min(factors, num_rows - 1, num_items - 1))
    if (required_bytes := estimate_memory_bytes(num_items, rank)) > BASIS_BYTES.of(
        spark
    ):
        raise DataQualityError(
            f"{num_items} products need {BASIS_BYTES.key} of at least {required_bytes}"
        )
    vocabulary = stock_codes.toArrow()[0].combine_chunks().sort()
    packed_schema = ", ".join(f"{name} binary" for name in _PACKED)
    packed = rows["keys", "weights"].mapInArrow(
        partial(_pack_sparse_rows, vocabulary), packed_schema
    )

    def multiply_gram(aggregator: ArraySum, block: np.ndarray) -> np.ndarray:
        broadcast_block = spark.sparkContext.broadcast(block.T.copy())
        try:
            return aggregator.of(
                partial(_accumulate_gram_products, broadcast_block), block.T.shape
            ).T
        finally:
            broadcast_block.destroy()

    with cached(packed) as matrix:
        eigenvalues, eigenvectors = leading_eigenpairs(
            partial(multiply_gram, ArraySum(matrix)), num_items, rank
        )
    items = pa.table({"stock_code": vocabulary, "vector": from_matrix(eigenvectors)})
    return Factors(
        np.sqrt(np.maximum(eigenvalues, 0)).tolist(), spark.createDataFrame(items)
    )


def _pack_sparse_rows(vocabulary: pa.Array, batches: Batches) -> Batches:
    """Pack sparse rows into binary chunks so later passes skip conversion and code lookups."""
    for batch in split_batches(batches, _CHUNK_BYTES):
        entries = to_sparse(batch, vocabulary)
        arrays = zip(
            [np.bincount(entries.rows), entries.columns, entries.values],
            _PACKED.values(),
        )
        yield pa.record_batch(
            [[array.astype(dtype).tobytes()] for array, dtype in arrays], [*_PACKED]
        )


def _accumulate_gram_products(
    shared: Broadcast, batch: pa.RecordBatch, total: np.ndarray
) -> None:
    """Add r^T(rQ) to ``total`` in place for each packed sparse row r."""
    block = shared.value
    for packed in zip(*batch.columns):
        buffers = (field.as_buffer() for field in packed)
        lengths, indices, values = map(np.frombuffer, buffers, _PACKED.values())
        indices = indices.astype(np.int64)
        values = values.copy()
        for start, end in pairwise([0, *np.cumsum(lengths).tolist()]):
            columns = indices[start:end]
            weights = values[start:end]
            total[columns] += weights[:, None] * (weights @ block.take(columns, axis=0))


def spectrum(rows: DataFrame, factors: Factors) -> DataFrame:
    """Return each component's singular value and cumulative share of M's squared Frobenius norm."""
    values_sql = ", ".join(f"{value!r}D" for value in factors.singular_values)
    totals = rows.agg(F.sum(squared_norm("weights")).alias("energy"))
    with_values = totals.withColumn(
        "all", F.expr(f"CAST(array({values_sql}) AS ARRAY<DOUBLE>)")
    )
    explained_share = squared_norm("slice(all, 1, pos + 1)") / F.col("energy")
    return with_values.select("*", F.posexplode("all")).select(
        F.expr("pos + 1 AS component"),
        F.expr("col AS singular_value"),
        F.least(explained_share, F.lit(1.0)).alias("explained_share"),
    )


def reconstruct_entries(rows: DataFrame, factors: Factors) -> DataFrame:
    """Return each observed customer-product pair with its quantity and reconstructed ``score``."""
    scored = score_observed_entries(rows, factors.items)
    return scored.selectExpr(
        "customer_id", "stock_code", "bigint(weight) AS quantity", "score"
    )
