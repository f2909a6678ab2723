"""Tests for product description embeddings from the word vector and transformer encoders."""

import numpy as np
import pytest

from tests.brute_force import assert_top_five, descriptions, embedding
from tests.support import index_by_key, collect_dicts
from tillwise.models.embeddings import embed_catalog
from tillwise.models.encoders import TransformerEncoder, WordVectorEncoder
from tillwise.queries.products_sql import CATALOG_FROM_LINES
from tillwise.schemas import TOKEN_VECTORS


def _embed(spark, texts: list[str], encoder) -> list[list[float]]:
    rows = [(str(i), text) for i, text in enumerate(texts)]
    catalog_df = spark.createDataFrame(rows, "stock_code string, description string")
    rows_by_code = index_by_key(
        collect_dicts(embed_catalog(catalog_df, encoder)), "stock_code"
    )
    return [rows_by_code[code]["embedding"] for code, _ in rows]


def test_embeds_catalog_products(any_shop):
    actual = index_by_key(any_shop.run("embed_product_catalog"), "stock_code")
    assert set(actual) == set(descriptions(any_shop))
    for code, text in descriptions(any_shop).items():
        assert np.allclose(
            actual[code]["embedding"], embedding(any_shop, text), atol=1e-6
        )


def test_embeds_sold_products(any_shop):
    actual = index_by_key(any_shop.run("embed_sold_products"), "stock_code")
    texts = {
        row["stock_code"]: row["description"]
        for row in any_shop.sql(CATALOG_FROM_LINES)
    }
    assert {code: row["description"] for code, row in actual.items()} == texts
    for code, text in texts.items():
        assert np.allclose(
            actual[code]["embedding"], embedding(any_shop, text), atol=1e-6
        )


def test_similar_products(any_shop):
    codes = list(descriptions(any_shop))
    vectors = np.array(
        [embedding(any_shop, text) for text in descriptions(any_shop).values()]
    )
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    columns = ("stock_code", "similar_code", "similarity")
    assert_top_five(
        any_shop.run("similar_products_by_text"), similarities, codes, codes, columns
    )


def test_word_vector_encoder_pools_all_tokens_ignoring_case_and_order(spark):
    token_vectors = [
        ("up", [1.0, 0.0]),
        ("down", [-1.0, 0.0]),
        ("é", [0.0, 1.0]),
        ("[unk]", [0.0, -1.0]),
    ]
    encoder = WordVectorEncoder(spark.createDataFrame(token_vectors, TOKEN_VECTORS))
    texts = ["UP É", "é_up", "up-down", " ?! ", "up down " * 5000 + "é"]
    sqrt_half = 0.5**0.5
    expected = [[sqrt_half, sqrt_half], [sqrt_half, sqrt_half], [0, 0], [0, -1], [0, 1]]
    assert np.allclose(_embed(spark, texts, encoder), expected)


def _encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n >> 7)

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


def _build_onnx_lookup_model(embedding_table: np.ndarray) -> bytes:
    """Build a stub ONNX model that looks up each token's hidden state in ``embedding_table``."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    weights = _encode_protobuf(
        *((1, n) for n in embedding_table.shape),
        (2, 1),
        (8, "table"),
        (9, embedding_table.tobytes())
    )
    node = _encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    inputs = [
        (11, encode_value_info(name, 7)) for name in ("input_ids", "attention_mask")
    ]
    graph = _encode_protobuf(
        (1, node),
        (2, "lookup"),
        (5, weights),
        *inputs,
        (12, encode_value_info("states", 1))
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))


def test_transformer_pools_every_window_of_a_long_text(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {"[UNK]": 0, "[CLS]": 1, "red": 2, "mug": 3}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.post_processor = post_processor
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        _build_onnx_lookup_model(np.eye(4, dtype=np.float32))
    )

    encoder = TransformerEncoder(str(tmp_path), window=4, batch_size=2)
    actual = _embed(spark, ["red mug", "", "red " * 9 + "mug jug"], encoder)
    token_counts = np.array([[0, 1, 1, 1], [0, 1, 0, 0], [1, 4, 9, 1]])
    assert np.allclose(
        actual, token_counts / np.linalg.norm(token_counts, axis=1, keepdims=True)
    )
