"""End-to-end CLI tests, from raw tables to served offers."""

import json

import pytest

from tests.ledgers import transaction_file
from tests.support import collect_dicts, make_line, write_rows
from tillwise.cli import JOBS, main
from tillwise.jobs.serving import read_offers
from tillwise.sources.archives import extract_archive
from tillwise.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str, **options) -> dict:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([*args, *flags]) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_help_prints_usage_for_every_job(capsys):
    for args in [[], *([job.__name__.replace("_", "-")] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
        assert "usage: tillwise" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["update-features", "update-interactions"])
def test_load_is_idempotent(odd_shop, run, tmp_path, job):
    options = {
        "lines_path": odd_shop.path("invoice_lines"),
        "load": "all",
        "output_dir": tmp_path,
    }
    assert [run(job, **options)["applied"] for _ in range(2)] == [True, False]


def test_check_workbooks_reports_validation_metrics(odd_shop, run, tmp_path):
    input_dir = extract_archive(odd_shop.table("workbooks"))
    metrics = run("check-workbooks", input_dir=input_dir, output_dir=tmp_path)
    assert (
        metrics["files"],
        metrics["unreadable"],
        metrics["with_missing_columns"],
    ) == (3, 1, 0)
    assert run("list-unused", folder=tmp_path) == {"unused": []}


def test_options_accept_multiple_values(run, tmp_path):
    (tmp_path / "a.csv").write_text(transaction_file([[*"1AB1", "31.12.2024", *"17x"]]))
    format_args = "--date-formats", "M/d/yyyy", "dd.MM.yyyy"
    metrics = run(
        "load-transactions",
        *format_args,
        input_dir=tmp_path,
        output_dir=tmp_path / "_out",
    )
    assert metrics == {"lines": 1, "quarantined": 0}


def test_streaming_job_prints_batch_metrics(run, tmp_path):
    write_rows(tmp_path / "in" / "a.parquet", [make_line(), make_line(None)])
    metrics = run(
        "stream-clean-lines", input_dir=tmp_path / "in", output_dir=tmp_path / "out"
    )
    assert metrics["cleaning"]["final_rows"] == 1


def test_query_writes_result_table(spark, odd_shop, run, tmp_path):
    metrics = run(
        "query", "cleaning_report", data_dir=odd_shop.data_dir, output_dir=tmp_path
    )
    assert metrics["rows"] == 1
    assert collect_dicts(read_table(spark, str(tmp_path))) == odd_shop.run(
        "cleaning_report"
    )


def test_job_error_prints_message_and_returns_exit_code_1(spark, tmp_path, capsys):
    assert (
        main(
            [
                "recommend-products",
                f"--model-dir={tmp_path}",
                f"--output-dir={tmp_path}",
            ]
        )
        == 1
    )
    assert "No finished save of recommender" in capsys.readouterr().err
