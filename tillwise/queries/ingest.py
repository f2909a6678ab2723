"""Queries for file ingestion, invoice line cleaning and data quality monitoring."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import ingest
from tillwise.jobs.reports import Report
from tillwise.operators import cleaning, quality
from tillwise.plans.parallel import ensure_parallelism, run_concurrently
from tillwise.plans.scratch import new_scratch_dir
from tillwise.queries.shop import ShopDataset
from tillwise.sources.archives import read_files, unescape_file_names, extract_archive
from tillwise.sources.csv_files import read_transactions
from tillwise.sources.records import get_valid_records
from tillwise.sources.tables import read_table
from tillwise.sources.workbooks import check_headers


def _unpack_archive(spark: SparkSession, data_dir: str, archive: str) -> str:
    return extract_archive(ShopDataset(spark, data_dir).table(archive))


def read_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed invoice lines from the transaction CSV files, quarantining invalid records."""
    output_dir = new_scratch_dir(spark, "transactions")
    ingest.load_transactions(
        spark, _unpack_archive(spark, data_dir, "csv_exports"), output_dir
    )
    return unescape_file_names(read_table(spark, f"{output_dir}/lines"))


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and read back its CSV output."""
    output_dir = new_scratch_dir(spark, "cleaning")
    ingest.clean_transactions(
        spark, _unpack_archive(spark, data_dir, "csv_exports"), output_dir
    )
    return get_valid_records(read_transactions(spark, f"{output_dir}/clean")).drop(
        "file_name"
    )


def data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the CSV files before and after cleaning."""
    audit = ingest.audit_quality(spark, _unpack_archive(spark, data_dir, "csv_exports"))
    stage_metrics = [{"stage": stage, **audit[stage]} for stage in ("raw", "clean")]
    return spark.createDataFrame(pa.Table.from_pylist(stage_metrics))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records rejected, removed by cleaning and retained in each CSV file."""
    csv_dir = _unpack_archive(spark, data_dir, "csv_exports")
    audit_df = cleaning.build_load_audit(
        read_files(spark, csv_dir), read_transactions(spark, csv_dir)
    )
    return unescape_file_names(audit_df)


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed invoice lines from workbooks, quarantining unreadable files and invalid rows."""
    output_dir = new_scratch_dir(spark, "workbooks")
    ingest.load_workbooks(
        spark, _unpack_archive(spark, data_dir, "workbooks"), output_dir
    )
    return unescape_file_names(read_table(spark, f"{output_dir}/lines"))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag workbooks that are unreadable, have duplicate headers or lack required columns."""
    return check_headers(
        ensure_parallelism(ShopDataset(spark, data_dir).table("workbooks"), "file_name")
    )


def union_line_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the invoice lines from the table, CSV files and workbooks into one stored table."""
    csv_dir, workbook_dir = run_concurrently(
        spark,
        lambda: _unpack_archive(spark, data_dir, "csv_exports"),
        lambda: _unpack_archive(spark, data_dir, "workbooks"),
    )
    lines_path = ShopDataset(spark, data_dir).path("invoice_lines")
    output_dir = new_scratch_dir(spark, "union")
    ingest.unite_sources(spark, lines_path, csv_dir, workbook_dir, output_dir)
    return unescape_file_names(read_table(spark, f"{output_dir}/lines"))


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined CSV and workbook records with their source file, reason and raw text."""

    def load_quarantined(archive: str, load_fn: Callable[..., Report]) -> DataFrame:
        output_dir = new_scratch_dir(spark, "quarantine")
        load_fn(spark, _unpack_archive(spark, data_dir, archive), output_dir)
        return read_table(spark, f"{output_dir}/quarantine")

    csv_quarantine_df, workbook_quarantine_df = run_concurrently(
        spark,
        lambda: load_quarantined("csv_exports", ingest.load_transactions),
        lambda: load_quarantined("workbooks", ingest.load_workbooks),
    )
    return unescape_file_names(csv_quarantine_df.union(workbook_quarantine_df))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines removed by each cleaning rule."""
    return cleaning.cleaning_report(ShopDataset(spark, data_dir).lines())


def problem_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines that violate a data quality rule, with a flag for each rule."""
    return quality.problem_rows(ShopDataset(spark, data_dir).lines())


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, invalid quantities, duplicates and late-arriving lines per daily load."""
    return quality.compute_daily_quality(ShopDataset(spark, data_dir).lines())
