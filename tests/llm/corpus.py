"""Helpers for building small test corpora. All text here and in the tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_docs_df(spark, list(enumerate(texts)))


def create_docs_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_extra_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns and one with a dot in its name, all set to 'extra'."""
    return df.withColumns(dict.fromkeys([*columns, "odd.name"], F.lit("extra")))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
