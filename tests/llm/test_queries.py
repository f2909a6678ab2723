"""Tests for the CLI and for reports on empty or null-filled synthetic tables."""

import json

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_extra_columns
from tillwise.llm.__main__ import REPORTS, main
from tillwise.llm.recipe import table

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
CONFLICTING_COLUMNS = "held_out score topic n_words n_tokens probability kept fault component_id grade".split()


@pytest.fixture(scope="module", params=[0, 3])
def hollow_tables(request, spark, corpus_dir, tmp_path_factory) -> tuple[str, int]:
    """Write tables that are null except for IDs and extra columns; return the path and row count."""
    data_dir = tmp_path_factory.mktemp("hollow")
    for name in TABLES:
        id_field, *other_fields = table(spark, corpus_dir, name).schema
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in other_fields
        )
        df = spark.range(0, request.param, 1, 1).select(
            F.col("id").alias(id_field.name), *null_cols
        )
        with_extra_columns(df, *CONFLICTING_COLUMNS).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir), request.param


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_row_per_input_row(spark, hollow_tables, report):
    data_dir, row_count = hollow_tables
    rows = report(spark, data_dir).collect()
    assert sorted(row[0] for row in rows) == list(range(row_count))
    assert all("extra" not in tuple(row) for row in rows)


@pytest.mark.parametrize(
    "names", [["benchmark_overlap"], ["drop_contaminated", "draw_mixture"]]
)
def test_cli_writes_output_and_prints_row_count(
    spark, corpus_dir, tmp_path, capsys, names
):
    main([*names, f"--data-dir={corpus_dir}", f"--output-dir={tmp_path}/out"])
    row_count = json.loads(capsys.readouterr().out)["rows"]
    assert row_count == spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_cli_rejects_chained_report():
    with pytest.raises(SystemExit, match="2"):
        main(["token_counts", "draw_mixture", "--data-dir=in", "--output-dir=out"])
