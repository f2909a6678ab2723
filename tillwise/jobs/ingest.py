"""Jobs that load, clean and audit transaction files and workbooks."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs.reports import Report, as_dicts, report
from tillwise.operators.cleaning import clean_lines, cleaning_counts
from tillwise.operators.columns import union_sources
from tillwise.operators.quality import (
    select_example_rows,
    problem_rows,
    build_quality_report,
    require_quality_passed,
)
from tillwise.plans.parallel import run_concurrently
from tillwise.plans.scratch import cached
from tillwise.schemas import INVOICE_LINES, LINE
from tillwise.sources.archives import read_files
from tillwise.sources.csv_files import (
    read_transactions,
    transaction_records,
    read_raw_transactions,
    write_transactions,
)
from tillwise.sources.records import (
    DATE_FORMAT,
    get_valid_records,
    get_rejected_records,
)
from tillwise.sources.tables import Table, read_table, write_table
from tillwise.sources.workbooks import (
    check_headers,
    validate_required_headers,
    decode_sheet_rows,
    parse_workbook_records,
)

PROBLEM_EXAMPLES = 5

_FILE_LINE = ("file_name", *LINE.names)


def _write_and_count(rows: DataFrame, path: str) -> int:
    observation = Observation()
    write_table(rows.observe(observation, F.count("*").alias("rows")), path)
    return observation.get.get("rows", 0)


def _with_quarantine(
    records: DataFrame, output_dir: str, process_valid: Callable[[DataFrame], dict]
) -> dict:
    """Run ``process_valid`` on valid records while writing the rest to ``<output_dir>/quarantine``."""
    metrics, quarantined_count = run_concurrently(
        records.sparkSession,
        partial(process_valid, get_valid_records(records)),
        partial(
            _write_and_count, get_rejected_records(records), f"{output_dir}/quarantine"
        ),
    )
    return metrics | {"quarantined": quarantined_count}


def _store_lines(
    records: DataFrame, output_dir: str, columns: Sequence[str], *extra_dfs: DataFrame
) -> dict:
    """Write the records to the ``lines`` and ``quarantine`` tables, parsing them only once.

    ``lines`` has the given ``columns`` and includes the rows of ``extra_dfs``. Row counts are
    collected during the write.
    """
    lines_table = Table(records.sparkSession, f"{output_dir}/lines")
    valid_observation = Observation()
    extra_observations = [Observation() for _ in extra_dfs]
    records = records.observe(
        valid_observation, F.expr("count_if(fault IS NULL) AS rows")
    )
    observed_dfs = [
        df.observe(obs, F.count("*").alias("rows"))
        for df, obs in zip(extra_dfs, extra_observations)
    ]
    with lines_table.sifting(
        records, "fault IS NULL", columns, *observed_dfs
    ) as invalid_records:
        quarantined_count = _write_and_count(
            get_rejected_records(invalid_records), f"{output_dir}/quarantine"
        )
    line_count = sum(
        obs.get.get("rows", 0) for obs in (valid_observation, *extra_observations)
    )
    return {"lines": line_count, "quarantined": quarantined_count}


def _read_validated_records(
    spark: SparkSession, input_dir: str, date_formats: Sequence[str]
) -> DataFrame:
    """Read CSV records from a directory. Fail if a required column is missing from every file."""
    raw_records = read_raw_transactions(spark, input_dir, check_columns=True)
    return transaction_records(raw_records, date_formats)


def _read_validated_workbook_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read workbook records from a directory. Fail if a required column is missing from every file."""
    sheet_rows = decode_sheet_rows(read_files(spark, input_dir))
    validate_required_headers(sheet_rows)
    return parse_workbook_records(sheet_rows)


def load_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date_formats: Sequence[str] = (DATE_FORMAT,),
) -> Report:
    """Load a directory of transaction CSV files into the ``lines`` and ``quarantine`` tables."""
    records = _read_validated_records(spark, input_dir, date_formats)
    return report("load_transactions", **_store_lines(records, output_dir, _FILE_LINE))


def import_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date_formats: Sequence[str] = (DATE_FORMAT,),
) -> Report:
    """Load CSV deliveries with varying schemas and date formats into ``lines`` and ``quarantine``.

    Each file or subdirectory of ``input_dir`` is a delivery. The ``delivery`` column holds its
    name, without any '.csv' suffix or 'delivery=' prefix.
    """
    delivery_expr = (
        r"regexp_replace(substring_index(file_name, '/', 1), r'^delivery=|\.csv$', '')"
    )
    records = _read_validated_records(spark, input_dir, date_formats)
    tagged_records = records.withColumns(
        {
            "delivery": F.expr(delivery_expr),
            "file_name": F.expr("IF(fault IS NULL, NULL, file_name)"),
        }
    )
    return report(
        "import_deliveries",
        **_store_lines(tagged_records, output_dir, ["delivery", *LINE.names]),
    )


def load_workbooks(spark: SparkSession, input_dir: str, output_dir: str) -> Report:
    """Load a directory of workbooks into the ``lines`` and ``quarantine`` tables.

    Nothing is written if a required column is missing from every file.
    """
    records = _read_validated_workbook_records(spark, input_dir)
    return report("load_workbooks", **_store_lines(records, output_dir, _FILE_LINE))


def check_workbooks(spark: SparkSession, input_dir: str, output_dir: str) -> Report:
    """Check for unreadable workbooks, duplicate headers and missing columns before a load."""
    header_checks = write_table(check_headers(read_files(spark, input_dir)), output_dir)
    [counts] = as_dicts(
        header_checks.selectExpr(
            "count(*) AS files",
            "count_if(NOT readable) AS unreadable",
            "count_if(duplicate_headers > 0) AS with_duplicate_headers",
            "count_if(size(missing_columns) > 0) AS with_missing_columns",
        )
    )
    return report("check_workbooks", **counts)


def clean_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date_formats: Sequence[str] = (DATE_FORMAT,),
) -> Report:
    """Clean raw transaction CSV files, write them to ``clean`` and count the rows removed.

    The report's ``clean_path`` is a plain directory containing only this run's files.
    """

    def clean_and_write(lines: DataFrame) -> dict:
        observation = Observation()
        observed_lines = lines.observe(observation, *cleaning_counts())
        path = write_transactions(clean_lines(observed_lines), f"{output_dir}/clean")
        return observation.get | {"clean_path": path}

    with cached(_read_validated_records(spark, input_dir, date_formats)) as records:
        return report(
            "clean_transactions",
            **_with_quarantine(records, output_dir, clean_and_write),
        )


def audit_quality(
    spark: SparkSession, input_dir: str, clean_dir: str | None = None
) -> Report:
    """Run data quality checks on transaction CSV files before and after cleaning.

    ``clean_dir`` is the output of a cleaning run. If omitted, the input is cleaned on the fly.
    Failed checks on the cleaned data raise an error; issues in the raw files are only reported.
    """
    with cached(get_valid_records(read_transactions(spark, input_dir))) as raw_df:
        clean_df = (
            get_valid_records(read_transactions(spark, clean_dir))
            if clean_dir
            else clean_lines(raw_df)
        )
        examples = select_example_rows(problem_rows(raw_df), PROBLEM_EXAMPLES)
        audit_dfs = (
            build_quality_report(raw_df),
            build_quality_report(clean_df),
            examples,
        )
        [raw_metrics], [clean_metrics], problems = run_concurrently(
            spark, *(partial(as_dicts, df) for df in audit_dfs)
        )
    audit_report = report(
        "audit_quality", raw=raw_metrics, clean=clean_metrics, problem_rows=problems
    )
    require_quality_passed(clean_metrics)
    return audit_report


def unite_sources(
    spark: SparkSession,
    lines_path: str,
    csv_dir: str,
    workbook_dir: str,
    output_dir: str,
) -> Report:
    """Union the lines from a table, CSV files and workbooks into a single ``lines`` table."""
    workbook_records, csv_records = run_concurrently(
        spark,
        partial(_read_validated_workbook_records, spark, workbook_dir),
        partial(read_transactions, spark, csv_dir),
    )
    records = union_sources({"csv": csv_records, "workbook": workbook_records})
    table_lines = union_sources({"table": read_table(spark, lines_path, INVOICE_LINES)})
    metrics = _store_lines(
        records.withColumn("loaded_on", F.lit(None).cast("date")),
        output_dir,
        ["source", "file_name", *INVOICE_LINES.names],
        table_lines.withColumn("file_name", F.lit(None).cast("string")),
    )
    return report("unite_sources", **metrics)
