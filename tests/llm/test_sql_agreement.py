"""Check the exact reports against their reference SQL. The edge-case corpus is synthetic."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_dicts
from tillwise.llm import queries, queries_sql

BASE = generate_text(1, 120)
QUESTION = generate_text(2, 25)
PASSAGE = generate_text(3, 60).replace("a", "ä")
EDGE_CASE_TEXTS = [
    *[
        (1, BASE),
        (1, BASE),
        (2, BASE.upper()),
        (3, f"{BASE} and more"),
        (3, generate_text(4, 80)),
    ],
    *[
        (None, BASE),
        (None, generate_text(5, 80)),
        (None, None),
        (4, None),
        (5, ""),
        (6, " \t\n"),
    ],
    *[
        (7, "two words"),
        (8, "Two\nWORDS"),
        (9, f"{generate_text(6, 30)}, {QUESTION}!"),
        (10, "ab" * 300),
    ],
    *[(11, f"é{PASSAGE}é"), (12, f"{generate_text(7, 40)}ũ{PASSAGE}è {PASSAGE}")],
]
EDGE_CASE_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, "two-words"),
    (None, "more"),
    (2, None),
    (3, "?"),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    data_dir, (ids, texts) = tmp_path_factory.mktemp("odd_corpus"), zip(
        *EDGE_CASE_TEXTS
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": ["https://example.org"] * len(ids),
            "html": texts,
        },
        "benchmark": dict(zip(["item_id", "text"], zip(*EDGE_CASE_ITEMS))),
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "near_duplicate_classes",
        "archived_pages",
        "repeated_passages",
    ],
)
def test_report_matches_reference_sql(spark, folder, name):
    conn = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    sql_result = conn.sql(getattr(queries_sql, name.upper()))
    expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(collect_dicts(getattr(queries, name)(spark, folder)), expected)
