"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. The results are reports with one row per input row; texts appear as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import mark_contamination
from tillwise.llm.extraction import TokenWeights, extract_main_text
from tillwise.llm.frames import checkpoint_and_free_shuffles
from tillwise.llm.jaccard import JaccardJoin
from tillwise.llm.recipe import SAMPLING_KEY, READABLE, fit_mixture, fit_quality, table
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.tokens import ByteLevelBpe, count_tokens
from tillwise.llm.topics import with_topic
from tillwise.llm.toxicity import ToxicityModel
from tillwise.llm.vector_dedup import mark_near_duplicates
from tillwise.llm.warc_reader import read_warc, resolve_revisits
from tillwise.llm.warc_writer import WarcLayout, write_warc
from tillwise.plans.scratch import new_scratch_dir

CONTEXT_TOKENS = 512
ARCHIVE_LAYOUT = WarcLayout(segment_bytes=16 * 1024, chunk_bytes=4096)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and which items match."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding the model's context window."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = ByteLevelBpe.from_file(os.path.join(directory, "byte_bpe_50k.json"))
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer)
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the records."""
    archive_dir = f"{new_scratch_dir(spark, 'warc')}/archives"
    write_warc(table(spark, data_dir, "pages"), archive_dir, ARCHIVE_LAYOUT)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    captures = read_warc(spark, archive_dir).withColumns(payload_cols)
    reference_cols = "record_id", "refers_to_record"
    captures = checkpoint_and_free_shuffles(
        captures.select(
            "page_id", *payload_cols, "record_type", *reference_cols, "fault"
        )
    )
    resolved = resolve_revisits(captures, *payload_cols)
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "fault"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with article markup."""
    pages = table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, TokenWeights.fit(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = JaccardJoin(table(spark, data_dir, "documents")).classes()
    return clusters.select("doc_id", "n_shingles", "component_id", "representative_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated substrings of at least 200 bytes."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count, cluster and keep flag at a cosine threshold of 0.9."""
    marked = mark_near_duplicates(table(spark, data_dir, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's grade and probability of being readable, training on an 80% split."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    scored = fit_quality(docs, labels.where(~_is_held_out())).score(docs, READABLE)
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "expected_grade", "tail_probability", "selected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    scored = ToxicityModel.fit(docs, labels.where(~_is_held_out())).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's calibrated sampling probability and whether it is in the mixture."""
    tagged_docs = with_topic(table(spark, data_dir, "documents"))
    draws = fit_mixture(tagged_docs).draw(tagged_docs, by=SAMPLING_KEY)
    sampling_exprs = "rate AS probability", "copies > 0 AS selected"
    return draws.selectExpr(
        "doc_id", "source", "lang", "topic", "n_words", *sampling_exprs
    )


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
