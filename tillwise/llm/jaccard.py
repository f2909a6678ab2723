"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Implements the grouped prefix join (Bouros, Ge and Mamoulis, 2012):

1. Deduplicate identical shingle sets, however many documents share them.
2. Sort each set by ascending shingle frequency. Two similar sets must then share a shingle within
   their short prefixes.
3. Group sets by size and prefix, and index only the groups.
4. Apply length and positional filters to pairs of groups that share a prefix shingle.
5. Expand the remaining candidate pairs to their members and verify them on the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    spanning_edges,
    with_component_id,
    with_root,
)
from tillwise.llm.frames import (
    with_kernel_columns,
    document_key,
    checkpoint_and_free_shuffles,
    temp_column_name,
    prepare_skew_join,
    stored,
    utf8_bytes,
)
from tillwise.llm.ragged import Ragged, split_by_budget, concat_ranges
from tillwise.llm.shingles import shingle_sets
from tillwise.llm.tiles import compare_in_tiles

# Per-set overhead, in shingles, when sizing a tile's blocks. This also bounds the sets per block.
_SET_OVERHEAD = 1024
_POSTING_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Match criteria: Jaccard similarity of at least ``threshold`` on ``width``-word shingles."""

    threshold: float = 0.8
    width: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.width >= 1):
            raise ValueError(
                f"The threshold must lie in (0, 1] and the width be positive: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class JaccardJoin:
    """Prefix index over a corpus for finding near-duplicate clusters and similar pairs.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms a single shingle. Null, empty and blank texts have no shingles and never match. The
    threshold is inclusive. Repeated rows are treated as ordinary duplicates, rows that share an id
    are distinguished by their text, and null ids sort last when choosing a cluster's minimum id.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    Shingles are compared by 64-bit hash; nothing is sampled or capped.

    Large buckets are compared in tiles of two blocks of about ``block_shingles`` shingles each.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_shingles: int = 1 << 18,
    ):
        self._ratio = similarity.ratio
        self._block_shingles = block_shingles
        texts = docs.select(
            "doc_id", document_key().alias("key"), utf8_bytes("text").alias("text")
        )
        self._documents = _summarize_shingle_sets(texts, similarity)
        self._sets = _deduplicate_sets(self._documents)
        self._ordered = _sort_shingles_by_frequency(texts, self._sets, similarity)
        self._buckets = _buckets(self._ordered, self._ratio)

    def classes(self) -> DataFrame:
        """Assign each document to a near-duplicate cluster.

        Returns one row per document: ``doc_id``, ``key``, ``n_shingles``, ``representative_id``
        (the minimum id with the same shingle set) and ``component_id`` (the minimum id in its
        connected component).

        Each set is first compared with its bucket leaders. After that, only sets in different
        components need comparing, so a large cluster costs about one comparison per member.
        """
        roots = connected_components(self._links_to_leaders())
        non_leaders = with_root(
            self._buckets.where("node != bucket"), roots, "node", "root"
        )
        non_leaders = with_root(non_leaders, roots, "bucket", "leading")
        members = non_leaders.withColumn("active", F.expr("root != leading"))
        ratio = self._ratio

        def find_edges(_bucket: int, left: pa.Table, right: pa.Table) -> dict:
            left_rows, right_rows, _ = _find_similar_pairs(left, right, ratio)
            endpoints = (
                np.asarray(left["root"])[left_rows],
                np.asarray(right["root"])[right_rows],
            )
            return spanning_edges(*endpoints)

        payloads = with_root(self._ordered, roots, "node", "root")
        new_edges = compare_in_tiles(
            members, payloads, self._block_shingles, find_edges, EDGES_SCHEMA
        )
        nodes = self._sets.select("node", "digest", "first_id")
        sets = with_component_id(nodes, new_edges.union(roots))
        return self._documents.join(sets, "digest", "left").selectExpr(
            "doc_id",
            "key",
            "size AS n_shingles",
            "coalesce(first_id, doc_id) AS representative_id",
            "coalesce(component_id, doc_id) AS component_id",
        )

    def links(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all similar, distinct sets.

        The ids are the ``representative_id`` values from ``classes``. A cluster of n near
        duplicates has up to n^2 / 2 pairs, so prefer ``classes`` for deduplication.
        """
        ratio = self._ratio

        def find_edges(_bucket: int, left: pa.Table, right: pa.Table) -> dict:
            left_rows, right_rows, similarity = _find_similar_pairs(left, right, ratio)
            endpoints = (
                np.asarray(left["node"])[left_rows],
                np.asarray(right["node"])[right_rows],
            )
            return {
                "node": np.minimum(*endpoints),
                "other": np.maximum(*endpoints),
                "similarity": similarity,
            }

        members = self._buckets.withColumn("active", F.lit(True))
        payloads = self._ordered.withColumn("root", F.col("node"))
        schema = f"{EDGES_SCHEMA}, similarity double"
        edges = compare_in_tiles(
            members, payloads, self._block_shingles, find_edges, schema
        ).distinct()
        ids = self._sets.select("node", "first_id")
        id_pairs = edges.join(ids.toDF("node", "a"), "node").join(
            ids.toDF("other", "b"), "other"
        )
        return id_pairs.selectExpr(
            "least(a, b) left_id", "greatest(a, b) right_id", "similarity"
        )

    def _links_to_leaders(self) -> DataFrame:
        numerator, denominator = self._ratio
        sets = self._ordered.select("node", "size", "shared")
        pairs = self._buckets.where("node != bucket").selectExpr(
            "node", "bucket AS other"
        )
        pairs = pairs.join(sets, "node").join(
            sets.toDF("other", "its_size", "its_shared"), "other"
        )
        overlap = "bigint(size(array_intersect(shared, its_shared)))"
        return pairs.where(
            f"{overlap} * {numerator + denominator} >= (size + its_size) * {numerator}"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each ``JaccardJoin`` cluster, with all its columns.

    Repeated rows are deduplicated to one. Texts without words are all kept, as are the distinct
    texts of a cluster in which every id is null.
    """
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    clusters = JaccardJoin(docs, similarity).classes()
    duplicate_keys = stored(
        clusters.where("NOT doc_id <=> component_id").select(
            F.col("key").alias(key_col)
        )
    )
    canonical_df = docs.withColumn(key_col, document_key()).join(
        duplicate_keys, key_col, "left_anti"
    )
    ranked_df = canonical_df.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked_df.where(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def _summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the size, 128-bit digest and ``probes`` of each document's shingle set.

    Probes are the shingles in a fixed hash range. The sampling rate is 1.5 times the maximum
    fraction of shingles that can be unique to a set that still meets the threshold.
    """
    hash_cutoff = int(min(1.5 * (1 - similarity.threshold), 1) * 0x10000)

    def summarize_batch(batch: pa.Array) -> dict:
        sets = shingle_sets(batch, similarity.width)
        return {
            "size": sets.lengths,
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(sets.values, sets.offsets[1:-1]))
            ),
            "probes": sets.where(sets.values & 0xFFFF < hash_cutoff).to_lists(),
        }

    schema = "size long, digest binary, probes array<long>"
    return stored(
        with_kernel_columns(texts, summarize_batch, schema, F.col("text")).drop("text")
    )


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a node id and a count of the probes unique to it."""
    owner = F.xxhash64("digest").alias("owner")
    probes = documents.select(owner, "probes").select(
        "owner", F.explode("probes").alias("probe")
    )
    owner_bounds = F.min("owner").alias("owner"), F.max("owner").alias("last")
    owners = probes.groupBy("probe").agg(*owner_bounds)
    unique_counts = (
        owners.where("owner = last").groupBy("owner").agg(F.count("*").alias("private"))
    )

    representative = F.min(
        F.struct(F.isnull("doc_id"), F.col("doc_id").alias("first_id"), "key")
    )
    sets = (
        documents.where("size > 0")
        .groupBy(owner, "digest", "size")
        .agg(representative.alias("first"))
    )
    return checkpoint_and_free_shuffles(
        sets.join(unique_counts, "owner", "left").selectExpr(
            "monotonically_increasing_id() AS node",
            "digest",
            "size",
            "first.first_id",
            "first.key",
            "coalesce(private, 0) AS private",
        )
    )


def _sort_shingles_by_frequency(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate sets with their ``shared`` shingles sorted by ascending frequency.

    A set known to have too many shingles unique to it cannot meet the threshold, which prunes most
    of the corpus before full sets are shuffled. Those shingles would sort first and never match,
    so only their count is kept.
    """
    numerator, denominator = similarity.ratio
    candidates = sets.where(
        f"(size - private) * {denominator} >= size * {numerator}"
    ).select("key", "node")

    def compute_shingles(batch: pa.Array) -> dict:
        return {"shingles": shingle_sets(batch, similarity.width).to_lists()}

    full_sets = with_kernel_columns(
        texts.join(candidates, "key"),
        compute_shingles,
        "shingles array<long>",
        F.col("text"),
    )
    full_sets = checkpoint_and_free_shuffles(full_sets.select("node", "shingles"))
    entries = full_sets.selectExpr("node", "explode(shingles) AS shingle")
    frequencies = prepare_skew_join(
        entries.groupBy("shingle").count().where("count > 1")
    )
    sort_expr = "array_distinct(sort_array(collect_list(struct(count, shingle))).shingle) AS shared"
    shared_by_node = (
        entries.join(frequencies, "shingle").repartition("node").groupBy("node")
    )
    sorted_sets = shared_by_node.agg(F.expr(sort_expr)).join(
        sets.select("node", "size"), "node"
    )

    min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    sorted_sets = sorted_sets.selectExpr(
        "*", f"int(size(shared) - {min_overlap} + 1) AS prefix_length"
    )
    group_id_expr = "xxhash64(size, slice(shared, 1, prefix_length)) AS group_id"
    return checkpoint_and_free_shuffles(
        sorted_sets.where("prefix_length > 0").selectExpr("*", group_id_expr)
    )


def _buckets(sorted_sets: DataFrame, ratio: tuple[int, int]) -> DataFrame:
    """Assign sets to comparison buckets. Each ``bucket`` is identified by its leader's node id.

    The leader of a prefix shingle is the group with the lowest fraction of unshared shingles.
    Shingles with the same leader share a bucket, so near duplicates are compared once rather than
    once per shingle. A posting is pruned if no set under that shingle has a compatible size;
    ``max_match_size`` is the largest compatible size.
    """
    numerator, denominator = ratio
    sets = sorted_sets.selectExpr(
        "node",
        "group_id",
        "size",
        "size(shared) AS n",
        "slice(shared, 1, prefix_length) AS prefix",
    )
    groups = sets.groupBy("group_id", "size", "n", "prefix")
    groups = groups.agg(F.min("node").alias("head"), F.count("*").alias("members"))
    postings = groups.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)"
    )
    max_match_size = F.expr(
        f"bigint(n - place) * {numerator + denominator} DIV {numerator} - size"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(struct(1 - n / size, head)).head AS bucket"),
        F.min("size").alias("least_size"),
        F.max(max_match_size).alias("most_reach"),
        F.sum("members").alias("listed"),
    )
    joined = postings.join(
        prepare_skew_join(shingle_stats.where("listed > 1")), "shingle"
    )
    candidates = joined.where(
        (max_match_size >= F.col("least_size")) & F.expr("size <= most_reach")
    )
    assignments = (
        candidates.select("group_id", "bucket").distinct().join(sets, "group_id")
    )
    return checkpoint_and_free_shuffles(
        assignments.selectExpr("bucket", "node", f"n + {_SET_OVERHEAD} AS weight")
    )


class _Block:
    """The sets on one side of a tile, with their groups' prefix postings sorted by shingle."""

    def __init__(self, sets: pa.Table, ratio: tuple[int, int]):
        self.shared = Ragged.of_lists(sets["shared"])
        self.sizes = np.asarray(sets["size"])
        self.roots = np.asarray(sets["root"])
        group_ids = np.asarray(sets["group_id"])
        _, first_rows, self.group_of = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        self.groups = len(first_rows)

        prefix_lengths = np.asarray(sets["prefix_length"])[first_rows]
        positions = concat_ranges(self.shared.offsets[first_rows], prefix_lengths)
        positions = positions[np.argsort(self.shared.values[positions])]
        row_indices = self.shared.owner_of(positions)
        remaining = self.shared.offsets[row_indices + 1] - positions
        self.posted_shingle = self.shared.values[positions]
        self.posted_group = self.group_of[row_indices]
        self.posted_size = self.sizes[row_indices]
        self.posted_reach = remaining * sum(ratio) // ratio[0] - self.posted_size


def _candidate_groups(left: _Block, right: _Block) -> np.ndarray:
    """Flag group pairs that share a prefix shingle and pass the length and positional filters."""
    candidates = np.zeros((left.groups, right.groups), bool)
    starts = np.searchsorted(right.posted_shingle, left.posted_shingle, "left")
    counts = (
        np.searchsorted(right.posted_shingle, left.posted_shingle, "right") - starts
    )
    for batch in split_by_budget(counts, _POSTING_PAIRS_PER_BATCH):
        left_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        right_idx = concat_ranges(starts[batch], counts[batch])
        mask = left.posted_size[left_idx] <= right.posted_reach[right_idx]
        mask &= right.posted_size[right_idx] <= left.posted_reach[left_idx]
        candidates[
            left.posted_group[left_idx[mask]], right.posted_group[right_idx[mask]]
        ] = True
    return candidates


def _find_similar_pairs(
    left_sets: pa.Table, right_sets: pa.Table, ratio: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left indices, right indices and similarities for matches with different roots."""
    left = _Block(left_sets, ratio)
    right = _Block(right_sets, ratio)
    candidates = _candidate_groups(left, right)[np.ix_(left.group_of, right.group_of)]
    candidates &= left.roots[:, None] != right.roots
    left_rows, right_rows = np.nonzero(
        np.triu(candidates) if left_sets is right_sets else candidates
    )

    encoded = pa.array(
        np.concatenate([left.shared.values, right.shared.values])
    ).dictionary_encode()
    left_codes, right_codes = np.split(
        np.asarray(encoded.indices), [len(left.shared.values)]
    )
    last_row_by_code = np.full(len(encoded.dictionary), -1)
    overlaps = np.zeros(len(left_rows), np.int64)
    bounds = np.searchsorted(left_rows, np.arange(left_sets.num_rows + 1))
    for row in np.flatnonzero(np.diff(bounds)):
        last_row_by_code[
            left_codes[left.shared.offsets[row] : left.shared.offsets[row + 1]]
        ] = row
        pairs = slice(bounds[row], bounds[row + 1])
        candidate_sets = right.shared.holding(right_codes).take(right_rows[pairs])
        overlaps[pairs] = candidate_sets.holding(
            last_row_by_code[candidate_sets.values] == row
        ).sums()

    union_sizes = left.sizes[left_rows] + right.sizes[right_rows] - overlaps
    is_match = overlaps * ratio[1] >= union_sizes * ratio[0]
    return left_rows[is_match], right_rows[is_match], (overlaps / union_sizes)[is_match]
