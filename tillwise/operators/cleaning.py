"""Filter invoice lines to those with a known customer and a valid quantity and product code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.ids import clean_id
from tillwise.functions.lines import HAS_CUSTOMER, HAS_PRODUCT_CODE, HAS_UNITS, IS_CLEAN


def filter_identified_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that have a customer id, and normalise the id."""
    return lines.where(HAS_CUSTOMER).withColumn("customer_id", clean_id("customer_id"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Filter to clean lines without changing values or deduplicating. Supports streaming."""
    return lines.where(IS_CLEAN)


def cleaning_counts() -> list[Column]:
    """Build original, removed and final row counts for ``agg`` or ``observe`` on the raw lines."""
    return [
        F.expr("count(*) AS original_rows"),
        F.expr(f"count_if(NOT {IS_CLEAN}) AS removed_rows"),
        F.expr(f"count_if({IS_CLEAN}) AS final_rows"),
    ]


def cleaning_report(lines: DataFrame) -> DataFrame:
    """Return one row of counts, with each removed line counted under the first rule it fails."""
    original_count, removed_count, final_count = cleaning_counts()
    return lines.agg(
        original_count,
        F.expr(f"count_if(NOT {HAS_CUSTOMER}) AS no_customer"),
        F.expr(f"count_if({HAS_CUSTOMER} AND NOT {HAS_UNITS}) AS bad_quantity"),
        F.expr(
            f"count_if({HAS_CUSTOMER} AND {HAS_UNITS} AND NOT {HAS_PRODUCT_CODE}) AS bad_code"
        ),
        removed_count,
        final_count,
    )


def build_load_audit(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count records rejected on read, removed by cleaning and kept per file, even empty files."""
    counts = records.groupBy("file_name").agg(
        F.expr("count(*) AS records"),
        F.expr("count(fault) AS rejected"),
        F.expr(f"count_if(fault IS NULL AND NOT {IS_CLEAN}) AS removed"),
        F.expr(f"count_if(fault IS NULL AND {IS_CLEAN}) AS kept"),
    )
    return files.select("file_name").join(counts, "file_name", "left").fillna(0)
