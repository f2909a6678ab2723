"""Ingestion must parse input once for both lines and quarantine. The bad records are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.ledgers import transaction_file
from tests.support import collect_sorted_tuples
from tillwise.errors import MissingColumnsError
from tillwise.jobs import ingest
from tillwise.schemas import FILE_HEADERS
from tillwise.sources.tables import read_table

VALID_RECORD = ["1", "10001", "MUG", 2, "2024-03-10 12:00:00", "1.50", "7.0", "Norvale"]


def make_counting_patch(spark, step_name: str):
    """Return a patch for an ingest step and an accumulator counting the records it computes."""
    record_count = spark.sparkContext.accumulator(0)
    original = getattr(ingest, step_name)

    @F.udf
    def count_record(fault):
        record_count.add(1)
        return fault

    def counting_wrapper(*args):
        return original(*args).withColumn(
            "fault", count_record.asNondeterministic()("fault")
        )

    return mock.patch.object(ingest, step_name, counting_wrapper), record_count


@pytest.mark.parametrize(("good", "bad"), [(3, 1), (2, 0), (0, 2), (0, 0)])
def test_deliveries_are_parsed_once(spark, tmp_path, good, bad):
    (tmp_path / "may.csv").write_text(
        transaction_file([VALID_RECORD] * good + [["short"]] * bad)
    )
    patch, record_count = make_counting_patch(spark, "transaction_records")
    with patch:
        metrics = ingest.import_deliveries(spark, str(tmp_path), f"{tmp_path}/_out")
    assert (
        metrics == {"lines": good, "quarantined": bad}
        and record_count.value == good + bad
    )
    assert (
        collect_sorted_tuples(read_table(spark, f"{tmp_path}/_out/lines"), "delivery")
        == [("may",)] * good
    )
    quarantine = read_table(spark, f"{tmp_path}/_out/quarantine")
    assert (
        collect_sorted_tuples(quarantine) == [("may.csv", "field_count", "short")] * bad
    )


def test_import_fails_without_output_unless_some_file_has_required_column(
    spark, tmp_path
):
    for i in range(40):
        (tmp_path / f"{i}.csv").write_text(",".join(FILE_HEADERS[:-1]) + "\nCountry\n")
    with pytest.raises(MissingColumnsError, match="Country"):
        ingest.import_deliveries(spark, str(tmp_path), f"{tmp_path}/_out")
    assert not (tmp_path / "_out").exists()
    (tmp_path / "last.csv").write_text("Country\nNorvale\n")
    metrics = ingest.import_deliveries(spark, str(tmp_path), f"{tmp_path}/_out")
    assert metrics == {"lines": 1, "quarantined": 40}
