import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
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
from tillwise.llm.queries import repeated_passages
from tillwise.llm.ragged import Ragged
from tillwise.llm.repeats import remove_repeats
from tillwise.llm.suffix_order import sort_by_suffix, prefix_free_parse

PASSAGES = [generate_text(seed, 15).encode() for seed in range(3)] + [
    b"\x00",
    b"ab" * 20,
    b"\xff",
]
SHORT_BYTE_STRINGS = st.binary(max_size=4)


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]

    def hash_windows(text: bytes):
        return (
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        )

    counts = Counter(
        window_hash for text in encoded for window_hash in hash_windows(text)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                mask[start : start + length] = b"\x01" * length
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"\x01+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(text, mask) if not removed))
        )
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(PASSAGES) | SHORT_BYTE_STRINGS, max_size=8), max_size=5
    )
)
def test_suffix_sort_matches_brute_force(fragment_lists):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    order = sort_by_suffix(
        Ragged.of_bytes(pa.array(texts, pa.binary())), np.arange(len(suffixes))
    )
    assert [suffixes[position] for position in order] == sorted(suffixes)


def test_parse_dictionary_is_small_for_repetitive_text():
    texts = Ragged.of_bytes(
        pa.array([f"{n} {generate_text(0, 1000)} {n}" for n in range(100)])
    )
    assert len(prefix_free_parse(texts).dictionary.values) < len(texts.values) / 20


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    actual = collect_by_id(repeated_passages(spark, corpus_dir))
    docs = read(corpus_dir, "documents")
    assert len(actual) == len(docs)
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_remove_repeats([doc["text"] for doc in docs], 200)
    ):
        n_bytes = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc["doc_id"]][1:] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        )


@pytest.mark.parametrize(("length", "crowd"), [(200, 4096), (200, 3), (13, 2), (1, 5)])
def test_matches_brute_force_across_window_lengths_and_anchor_splits(
    spark, length, crowd
):
    rng = random.Random(length)
    shared = generate_text(0, 90)
    boundary = generate_text(1, 200)
    texts = [None, "", "z" * length, "y" * (length + 1), "ab" * 2000, "qé" * 700 + "Q"]
    texts += [
        f"<{boundary[:length]}>",
        f"[{boundary[:length]}]",
        f"({boundary[-length:][1:]}",
        boundary[-length:],
    ]
    texts += [
        generate_text(n, rng.randint(0, 50)) + shared + generate_text(-n - 500, n % 7)
        for n in range(2, 60)
    ]
    texts += ["".join(rng.choices("01", k=300)) for _ in range(5)]
    actual = (
        remove_repeats(documents(spark, texts), length, crowd)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.removed_spans, row.kept_bytes) for row in actual
    ] == brute_force_remove_repeats(texts, length)


def test_remove_repeats_handles_edge_cases(spark):
    shared = generate_text(0, 60)
    long_text = generate_text(1, 300_000)
    unique_text = generate_text(2, 60)
    rows = [(1, generate_text(3, 60))] * 2 + [
        (None, f"start ä{shared}é end"),
        (None, f"Ĥ{shared}è"),
    ]
    rows += [(2, unique_text), (2, f"{long_text}#{long_text[1000:1300]}#"), (3, None)]
    df = with_extra_columns(
        create_docs_df(spark, rows), "key", "start", "runs", "n_removed"
    )
    actual = remove_repeats(df).collect()
    expected = [
        "",
        "",
        "",
        "",
        "start  end",
        unique_text,
        f"{long_text[:1000]}{long_text[1300:]}##",
    ]
    assert sorted(row.kept_text for row in actual) == sorted(expected)
    assert {(row.key, row.runs, row["odd.name"]) for row in actual} == {("extra",) * 3}


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
