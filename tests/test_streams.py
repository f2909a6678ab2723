"""Streaming fault tolerance tests: out-of-order data, duplicates and mid-batch failures."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_line,
    parts_read,
    stopping_at,
    collect_sorted_tuples,
    write_rows,
)
from tillwise.models.bandit import Bandit
from tillwise.models.registry import ModelRegistry
from tillwise.queries import streams_sql
from tillwise.queries.requests_sql import VALIDATE_REQUESTS
from tillwise.schemas import DISCOUNT_FEEDBACK
from tillwise.sources.tables import read_table
from tillwise.streaming import learning, lines
from tillwise.streaming.runtime import iter_batch_reports

ID_TABLES = ("offer_requests", "discount_feedback")


def _drop_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch writes its output but before it commits to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _run_with_faults(
    shop, start_stream, tables: list[str], base_dir: Path, *paths: str
) -> str:
    """Run a stream with out-of-order rows, duplicates in ID_TABLES and a replayed second batch."""
    output_dir = base_dir / "out"
    input_dirs = [base_dir / name for name in tables]

    def run_stream() -> None:
        start_stream(
            shop.spark, *map(str, input_dirs), *paths, str(output_dir)
        ).awaitTermination()

    for batch_index in range(3):
        for input_dir in input_dirs:
            table = pq.read_table(shop.path(input_dir.name))
            row_indices = list(range(batch_index, table.num_rows, 3))
            duplicate_indices = (
                list(range(0, table.num_rows, 7)) if input_dir.name in ID_TABLES else []
            )
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.take(row_indices + duplicate_indices),
                input_dir / f"{batch_index}.parquet",
            )
        run_stream()
        if batch_index == 1:
            _drop_last_commit(output_dir)
    return str(output_dir)


def test_clean_lines(spark, odd_shop, tmp_path):
    output_dir = _run_with_faults(
        odd_shop, lines.stream_clean_lines, ["invoice_lines"], tmp_path
    )
    actual_df = spark.read.parquet(f"{output_dir}/clean_lines")
    assert_same_rows(
        collect_dicts(actual_df), odd_shop.sql(streams_sql.STREAM_CLEAN_LINES)
    )


def test_sessions(spark, odd_shop, tmp_path):
    output_dir = _run_with_faults(
        odd_shop, lines.stream_sessions, ["invoice_lines"], tmp_path
    )
    actual_df = lines.read_sessions(spark, output_dir)
    assert_same_rows(
        collect_dicts(actual_df), odd_shop.sql(streams_sql.STREAM_SESSIONS)
    )


def test_popularity(spark, odd_shop, tmp_path):
    output_dir = _run_with_faults(
        odd_shop, lines.stream_popularity, ["invoice_lines"], tmp_path
    )
    expected = sorted(
        tuple(row.values()) for row in odd_shop.sql(streams_sql.STREAM_ITEM_POPULARITY)
    )
    assert collect_sorted_tuples(read_table(spark, f"{output_dir}/line_counts")) == [
        row[:2] for row in expected
    ]
    assert collect_sorted_tuples(read_table(spark, f"{output_dir}/best_sellers")) == [
        row for row in expected if row[2]
    ]


def test_new_bandit_is_initialized_only_once(spark, tmp_path):
    for i in range(2):
        feedback_row = i, None, "7", 1, 1.0, 0.0, 1, 0.0, 5, 1
        write_rows(tmp_path / "in" / f"{i}.parquet", [feedback_row], DISCOUNT_FEEDBACK)
        paths = (f"{tmp_path}/{name}" for name in ("in", "models", "out"))
        query = learning.stream_bandit_versions(
            spark, *paths, alpha=0.5, new_bandit=True
        )
        query.awaitTermination()
    [bandit] = ModelRegistry(spark, f"{tmp_path}/models").load(Bandit)
    assert (bandit.alpha, collect_sorted_tuples(bandit.state, "total_updates")) == (
        0.5,
        [(2,)],
    )


def test_batch_reads_only_affected_session_partitions(spark, tmp_path):
    def run_batch(filename: str, *times: str) -> None:
        write_rows(
            tmp_path / "in" / filename,
            [make_line(time=f"2024-{time}:00") for time in times],
        )
        lines.stream_sessions(spark, f"{tmp_path}/in", str(tmp_path)).awaitTermination()

    run_batch(
        "a.parquet",
        "01-10 10:00",
        "02-10 10:00",
        "03-31 23:55",
        "05-31 23:55",
        "06-01 00:05",
    )
    with parts_read(f"{tmp_path}/sessions") as partitions:
        run_batch("b.parquet", "04-01 00:05", "06-01 00:20")
    assert partitions == {str(2024 * 12 + 3), "0"}
    sessions = lines.read_sessions(spark, str(tmp_path))
    assert collect_sorted_tuples(sessions, "line_count") == [(1,), (1,), (2,), (3,)]


def test_each_batch_reports_cleaning_metrics(spark, tmp_path):
    write_rows(
        tmp_path / "in" / "a.parquet", [make_line(), make_line(), make_line(None)]
    )
    original_conf = spark.conf.getAll
    [metrics] = iter_batch_reports(
        lines.stream_clean_lines(spark, f"{tmp_path}/in", str(tmp_path))
    )
    assert spark.conf.getAll == original_conf
    assert metrics["cleaning"] == {
        "original_rows": 3,
        "removed_rows": 1,
        "final_rows": 2,
    }


def test_running_stream_publishes_after_each_new_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    query = lines.stream_popularity(
        spark, f"{tmp_path}/in", str(tmp_path), "100 milliseconds"
    )
    try:
        for count, code in enumerate(["10001", "10002"], start=1):
            staged_file = Path(
                write_rows(tmp_path / "draft", [make_line(code=code)] * count)
            )
            staged_file.rename(tmp_path / "in" / f"{code}.parquet")
            query.processAllAvailable()
            top_item_df = read_table(spark, f"{tmp_path}/best_sellers").where(
                "rank = 1"
            )
            assert collect_sorted_tuples(top_item_df) == [(code, count, 1)]
    finally:
        query.stop()


def test_late_line_merges_sessions_after_failed_write(spark, tmp_path):
    def run_batch(filename: str, *rows: tuple) -> list[tuple]:
        write_rows(tmp_path / "in" / filename, rows)
        lines.stream_sessions(spark, f"{tmp_path}/in", str(tmp_path)).awaitTermination()
        return collect_sorted_tuples(
            lines.read_sessions(spark, str(tmp_path)), "line_count", "completed"
        )

    initial_lines = make_line(time="2024-05-01 10:00:00"), make_line(
        time="2024-05-01 10:30:00", code="10002"
    )
    late_line = make_line(time="2024-05-01 10:15:00", quantity=-1)
    assert run_batch("a.parquet", *initial_lines) == [(1, False), (1, False)]
    with stopping_at(f"{tmp_path}/sessions", StreamingQueryException):
        run_batch("b.parquet", late_line)
    assert run_batch("c.parquet") == [(3, True)]
