import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    with_extra_columns,
    documents,
    generate_text,
    read,
    create_docs_df,
)
from tillwise.llm.decontamination import mark_contamination
from tillwise.llm.queries import benchmark_overlap
from tillwise.llm.ragged import Ragged, lengths_to_offsets
from tillwise.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, item in items:
        item = words(item)
        for start in range(max(len(item) - ngram_size + 1, bool(item))):
            ngram_index.setdefault(item[start : start + ngram_size], set()).add(item_id)
    widths, results = set(map(len, ngram_index)), []
    for text in map(words, texts):
        hit_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(text) - width + 1):
                if ids := ngram_index.get(text[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids
        results.append(
            (len(text), len(hit_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


def summary(marked_df) -> list[tuple]:
    return [
        (r.n_words, r.n_hit, r.item_ids) for r in marked_df.orderBy("doc_id").collect()
    ]


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 7), st.integers(2, 4), st.integers(0, 10**6))
def test_wu_manber_matches_brute_force(length, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(6, length)), axis=0)
    offsets = lengths_to_offsets(rng.integers(0, 200, size=4))
    texts = Ragged(rng.integers(alphabet_size, size=offsets[-1]), offsets)
    matches = [
        pair for batch in WuManber(patterns).occurrences(texts) for pair in zip(*batch)
    ]
    assert sorted(matches) == [
        (start, index)
        for start in texts.windows(length).values
        for index in np.flatnonzero(
            (patterns == texts.values[start : start + length]).all(axis=1)
        )
    ]


def test_wu_manber_shifts_skip_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1000, size=(500, 10)))
    assert len(matcher.stops(rng.integers(1000, size=100_000))) < 2000


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    docs = read(corpus_dir, "documents")
    items = [(item["item_id"], item["text"]) for item in read(corpus_dir, "benchmark")]
    actual = collect_by_id(benchmark_overlap(spark, corpus_dir))
    assert len(actual) == len(docs) and any(row.contaminated for row in actual.values())
    for doc, (n_words, n_hit, ids) in zip(
        docs, brute_force_contamination([d["text"] for d in docs], items)
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert actual[doc["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(ids),
            digest,
            n_hit > 0,
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    question = generate_text(1, 14)
    rng = random.Random(0)
    items = [
        (10, question),
        (9, question.upper()),
        (2, "Élan vital!"),
        (2, "x y x"),
        (3, None),
    ]
    items += [(4, "?!"), (None, "nameless"), (5, "x " * 30)]
    texts = [
        None,
        "",
        " ... ",
        question.replace(" ", ",\n"),
        " ".join(question.split()[:9]),
    ]
    texts += [
        " ".join(question.split()[9:]),
        "Élan VITAL",
        "élan vital",
        "a nameless one",
    ]
    texts += [
        "x " * 50_000,
        " ".join(rng.choices("xy", k=400)),
        f"{generate_text(2, 200_000)} {question}",
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    marked_df = mark_contamination(
        documents(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    assert summary(marked_df) == brute_force_contamination(texts, items)


def test_merges_spans_and_preserves_duplicates_and_extra_columns(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "b c"), (2, "c d"), (3, "g")], BENCHMARK_SCHEMA
    ).coalesce(1)
    df = with_extra_columns(
        create_docs_df(spark, [(None, "a b c d e f g")] * 2),
        "n_hit",
        "item_ids",
        "item_id",
    )
    rows = mark_contamination(df, benchmark_df).collect()
    assert [(r.hit_spans, r.n_hit, r.item_id) for r in rows] == [
        ([(1, 3), (6, 1)], 4, "extra")
    ] * 2


def test_handles_empty_input(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_SCHEMA).coalesce(1)
    assert summary(
        mark_contamination(documents(spark, ["a b", None]), empty_benchmark_df)
    ) == [
        (2, 0, []),
        (0, 0, []),
    ]
    assert mark_contamination(documents(spark, []), empty_benchmark_df).count() == 0
