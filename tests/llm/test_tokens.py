import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_by_id,
    with_extra_columns,
    documents,
    generate_text,
    read,
    create_docs_df,
)
from tillwise.llm.queries import token_counts
from tillwise.llm.tokens import ByteLevelBpe, count_tokens

FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<|end", "'s", "'LL", " ", "  ", "\n", "aaa", "000"]
)
CHARACTERS = st.characters(exclude_categories=["Cs"])


@pytest.fixture(scope="module")
def tokenizer() -> ByteLevelBpe:
    return ByteLevelBpe.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count():
    hf_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    return lambda text: len(hf_tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENTS | CHARACTERS).map("".join), min_size=1, max_size=5))
def test_token_counts_match_hf_tokenizer(tokenizer, library_count, texts):
    counts = tokenizer.count(pa.array([text.encode() for text in texts]))
    assert counts.tolist() == list(map(library_count, texts))


def test_unicode_pretokenization_matches_hf_tokenizer(tokenizer, library_count):
    """Check character classes by appending "'s" to each character.

    The apostrophe groups with a preceding symbol, but with the "s" after a letter or digit.
    """
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s".join(characters[start : start + 8]) + "'s"
        for start in range(0, 0x3F800, 8)
    ]
    counts = tokenizer.count(pa.array([text.encode() for text in texts]))
    assert [text for text, n in zip(texts, counts) if n != library_count(text)] == []


def test_sample_corpus_matches_hf_tokenizer(spark, corpus_dir, library_count):
    actual = collect_by_id(token_counts(spark, corpus_dir))
    docs = read(corpus_dir, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        n_tokens = library_count(doc["text"])
        assert actual[doc["doc_id"]][1:] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 512,
        )


def test_count_tokens_handles_edge_cases(spark, tokenizer, library_count):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [
        None,
        "",
        "a" * 10_001,
        " " * 999,
        "=" * 777,
        long_word,
        generate_text(0, 500_000),
        "hi",
        "hi",
    ]
    df = with_extra_columns(
        create_docs_df(spark, [(None, text) for text in texts]), "n_tokens"
    )
    actual = count_tokens(df, tokenizer).select("n_tokens", "`odd.name`").collect()
    assert actual == [(library_count(text), "extra") for text in texts]
    assert count_tokens(documents(spark, []), tokenizer).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="normalizer"):
        ByteLevelBpe.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
