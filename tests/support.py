"""Helpers for building small inputs and comparing results."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.jobs import reports
from tillwise.queries.index import QUERIES
from tillwise.queries.shop import ShopDataset
from tillwise.schemas import INVOICE_LINES, SHOP_TABLES
from tillwise.settings import IntSetting
from tillwise.sources.tables import Table
from tillwise.sources.versions import VersionedFolder


class ShopData(ShopDataset):
    """A shop dataset queryable from both Spark and DuckDB. Named query results are cached.

    ``reports`` holds the latest report logged by each job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._results, self.reports = {}, {}
        self._duck = duckdb.connect()
        for name in {
            *SHOP_TABLES,
            *(table.stem for table in Path(data_dir).glob("*.parquet")),
        }:
            self._duck.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{self.path(name)}'"
            )

    def run(self, name: str) -> list[dict]:
        if name not in self._results:
            with mock.patch.object(reports.log, "info") as mock_info:
                self._results[name] = collect_dicts(
                    QUERIES[name](self.spark, self.data_dir)
                )
            self.reports |= {
                job: json.loads(text) for (_, job, text), _ in mock_info.call_args_list
            }
        return self._results[name]

    def sql(self, statement: str) -> list[dict]:
        relation = self._duck.sql(statement)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def index_by_key(rows: Iterable[dict], key: str) -> dict:
    rows = list(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _is_close(list(a.values()), list(b.values()))
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: Sequence, expected: Sequence) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


@contextmanager
def limits(
    spark: SparkSession, values: dict[IntSetting | str, int | str]
) -> Iterator[None]:
    """Temporarily override library limits or Spark config values, restoring them on exit."""
    overrides = {
        getattr(name, "key", name): str(value) for name, value in values.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def checkpointed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed inside the block."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_spy)
        yield plans


@contextmanager
def parts_read(root: str) -> Iterator[set[str]]:
    """Capture which partitions of the table at ``root`` supply input files to reads in the block."""
    original_read, partitions = Table.read, set()

    def read_spy(table: Table, *args) -> DataFrame:
        df = original_read(table, *args)
        paths = " ".join(df.inputFiles())
        partitions.update(re.findall(rf"{re.escape(root)}/[^/]+/part=(\w+)", paths))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", read_spy)
        yield partitions


@contextmanager
def stopping_at(
    root: str, seen_as: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Inject a failure just before the commit to ``root`` and expect it to raise ``seen_as``."""
    original_commit = VersionedFolder.commit

    def commit_or_fail(folder: VersionedFolder, record: dict) -> None:
        if folder.root == root:
            raise InterruptedError("stopped by the test")
        original_commit(folder, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        seen_as, match="stopped by the test"
    ):
        patch.setattr(VersionedFolder, "commit", commit_or_fail)
        yield


def make_line(
    customer: str | None = "1",
    time: str | None = "2024-12-01 10:00:00",
    code: str | None = "10001",
    quantity: int | None = 1,
    invoice: str | None = "500",
    price: str | None = "1.00",
    description: str | None = "MUG",
    loaded: str = "2024-12-31",
) -> tuple:
    """Build an invoice line, using valid defaults for any unspecified fields."""
    return (
        invoice,
        code,
        description,
        quantity,
        time and datetime.fromisoformat(time),
        price and Decimal(price),
        customer,
        "Norvale",
        date.fromisoformat(loaded),
    )


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType = INVOICE_LINES
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_rows(
    path: Path, rows: Iterable[Sequence], schema: StructType = INVOICE_LINES
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)
