"""Tests that the source union reads each file once, in few tasks. The bad record is synthetic."""

from tests.ledgers import transaction_file, workbook
from tests.support import limits, make_line, collect_sorted_tuples, write_rows
from tests.test_single_parse import VALID_RECORD, make_counting_patch
from tillwise.jobs import ingest
from tillwise.schemas import FILE_HEADERS
from tillwise.sources.archives import read_files
from tillwise.sources.csv_files import read_transactions
from tillwise.sources.tables import read_table


def test_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(transaction_file([VALID_RECORD, ["short"]]))
    (tmp_path / "b.xlsx").write_bytes(workbook([FILE_HEADERS, VALID_RECORD]))
    table_path = write_rows(tmp_path / "table.parquet", [make_line("8.0")])
    patch, row_counter = make_counting_patch(spark, "read_transactions")
    with patch:
        paths = (f"{tmp_path}/{name}" for name in ("a.csv", "b.xlsx", "out"))
        assert ingest.unite_sources(spark, table_path, *paths) == {
            "lines": 3,
            "quarantined": 1,
        }
    assert row_counter.value == 2
    actual = collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/lines"), "source", "file_name", "customer_id"
    )
    assert actual == [
        ("csv", "a.csv", "7"),
        ("table", None, "8"),
        ("workbook", "b.xlsx", "7"),
    ]


def test_small_files_are_packed_into_shared_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for file_index in range(5 * cores):
        (tmp_path / f"{file_index}.csv").write_text(transaction_file([VALID_RECORD]))
    with limits(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        for reader in (read_files, read_transactions):
            df = reader(spark, str(tmp_path))
            assert df.rdd.getNumPartitions() <= 3 * cores and df.count() == 5 * cores
