"""Align the schemas of tables from different sources."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.errors import MissingColumnsError
from tillwise.functions.ids import clean_id


def normalize_header(header: str) -> str:
    """Trim a header and remove spaces, preserving case: ' Customer ID' becomes 'CustomerID'."""
    return header.strip().replace(" ", "")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise column names, keeping the leftmost column when names collide."""
    names = [normalize_header(name) for name in df.columns]
    indexed = df.toDF(*(f"c{i}" for i in range(len(names))))
    return indexed.select(
        [F.col(f"c{names.index(n)}").alias(n) for n in dict.fromkeys(names)]
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise an error listing every missing column. Extra columns are allowed."""
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(missing)
    return df


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Union all sources, adding a ``source`` column and normalising customer ids.

    Columns are matched by name and are null where a source lacks them. Duplicate rows are kept.
    """
    tagged_sources = [
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_sources
    )
    return combined.withColumn("customer_id", clean_id("customer_id"))
