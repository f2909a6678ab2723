"""Lookalike customer search by cosine similarity between rows of the purchase matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillwise.functions.arrays import (
    Batches,
    Sparse,
    top_n_per_row,
    rebatch_by_rows,
    row_tiles,
    slice_rows,
    sparse_sparse_matmul,
    to_numpy,
    to_sparse,
    transpose_sparse,
)
from tillwise.functions.vectors import squared_norm
from tillwise.operators.evaluation import SEED
from tillwise.operators.interactions import DEFAULT_TOP_N
from tillwise.operators.matrices import match_schema, build_match_table, merge_matches
from tillwise.plans.blocks import SideTable
from tillwise.plans.scratch import materialize
from tillwise.schemas import TEXT

# Number of blocking keys per customer, and number of sorted rows per comparison window.
FILINGS, RUN_LENGTH = 4, 512
AUDIT_SAMPLE_SIZE = 256

_ROWS_PER_CHUNK = 16_384
_SCHEMA = match_schema(
    StructField("customer_id", TEXT), StructField("similar_id", TEXT)
)


def _to_normalized_sparse(rows: pa.Table, vocabulary: pa.Array) -> Sparse:
    entries = to_sparse(rows, vocabulary)
    norms = np.sqrt(np.bincount(entries.rows, entries.values**2))
    return entries._replace(values=entries.values / norms[entries.rows])


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, n: int
) -> pa.Table:
    """Return each query's ``n`` nearest candidates among those sharing a stock code with it."""
    codes = pc.unique(pc.list_flatten(pa.concat_tables([queries, candidates])["keys"]))
    left = _to_normalized_sparse(queries, codes)
    right = transpose_sparse(_to_normalized_sparse(candidates, codes))
    self_indices = to_numpy(
        pc.index_in(queries[0], value_set=candidates[0]).fill_null(-1), np.int64
    )

    def score_tiles() -> Iterator[tuple[slice, np.ndarray]]:
        for tile in row_tiles(queries.num_rows, candidates.num_rows):
            self_cols = self_indices[tile]
            cosines = sparse_sparse_matmul(
                slice_rows(left, tile), right, (len(self_cols), candidates.num_rows)
            )
            cosines[self_cols >= 0, self_cols[self_cols >= 0]] = 0
            yield tile, cosines

    matches = build_match_table(
        top_n_per_row(score_tiles(), n), queries, candidates, _SCHEMA.names
    )
    return matches.filter(pc.greater(matches["score"], 0))


def _find_exact_lookalikes(
    rows: DataFrame, queries: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Find each query's exact nearest neighbours in ``rows``, in O(rows * queries) time."""

    def search(batches: Batches, block: pa.Table) -> Iterator[pa.Table]:
        for chunk in rebatch_by_rows(batches, _ROWS_PER_CHUNK):
            yield _find_nearest_neighbours(block.cast(chunk.schema), chunk, n)

    return merge_matches(SideTable(queries).apply(rows, search, _SCHEMA), n)


def find_lookalikes(
    rows: DataFrame,
    n: int = DEFAULT_TOP_N,
    filings: int = FILINGS,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Return up to ``n`` lookalikes per customer, with exact cosine similarity as ``score``.

    Uses the sorted neighbourhood method, which scales linearly with the number of customers but
    may miss neighbours. Use ``evaluate_lookalike_quality`` to measure the loss.

    Cosine similarity is dominated by the codes both customers bought most, so each customer's
    ``filings`` highest-weighted codes serve as blocking keys. Rows are sorted by blocking key and
    the highest-weighted remaining code, then compared within windows of ``run_length`` rows.
    Range partitioning spreads a best seller's customers across tasks to avoid skew.
    """

    def search(batches: Batches) -> Batches:
        for window in rebatch_by_rows(batches, run_length):
            customers = window.take(
                pc.index_in(pc.unique(window[0]), value_set=window[0])
            )
            yield from _find_nearest_neighbours(customers, customers, n).to_batches()

    entries = "zip_with(keys, weights, (key, w) -> named_struct('w', w, 'code', xxhash64(key)))"
    exploded = rows.select(
        "*",
        F.expr(f"slice(sort_array({entries}, false), 1, {filings}) AS heaviest"),
        squared_norm("weights").alias("energy"),
    ).selectExpr("*", "posexplode(heaviest) AS (place, lead)")
    keyed = exploded.selectExpr(
        *rows.columns,
        "lead.code AS lead_code",
        "get(heaviest, IF(place = 0, 1, 0)).code AS next_code",
        "lead.w * lead.w / energy AS lead_share",
    )
    sort_keys = ["lead_code", "next_code", "lead_share", "customer_id"]
    sorted_rows = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(rows.columns)
    )
    matches = sorted_rows.mapInArrow(search, _SCHEMA).repartition("customer_id")
    deduplicated = matches.groupBy("customer_id", "similar_id").agg(
        F.max("score").alias("score")
    )
    return merge_matches(
        deduplicated.selectExpr("customer_id", "0 AS rank", "similar_id", "score"), n
    )


def _total_score(matches: DataFrame) -> float:
    return matches.agg(F.sum("score")).first()[0] or 0.0


def evaluate_lookalike_quality(
    rows: DataFrame,
    matches: DataFrame,
    n: int = DEFAULT_TOP_N,
    sample_size: int = AUDIT_SAMPLE_SIZE,
) -> float:
    """Return the total similarity of ``matches`` relative to an exact search, on a sample.

    Customers are sampled by the hash of their id and compared against all customers.
    """
    sample_hash = F.xxhash64(F.lit(SEED), "customer_id")
    sample = materialize(rows.orderBy(sample_hash).limit(sample_size))
    exact_score = _total_score(_find_exact_lookalikes(rows, sample, n))
    approx_score = _total_score(matches.join(sample, "customer_id", "left_semi"))
    return approx_score / exact_score if exact_score else 1.0
