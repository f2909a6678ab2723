"""CSV I/O with headers that preserves surrounding whitespace, quotes, backslashes and newlines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.errors import MissingColumnsError
from tillwise.operators.columns import normalize_columns, require_columns
from tillwise.plans.ranking import with_row_index
from tillwise.schemas import FILE_HEADERS, LINE
from tillwise.sources import files
from tillwise.sources.archives import unescape_file_names
from tillwise.sources.csv_blocks import (
    OPEN_QUOTE_PATTERN,
    parse_header,
    assemble_raw_records,
)
from tillwise.sources.records import (
    DATE_FORMAT,
    VALUE_PATTERNS,
    parse_column,
    parse_timestamp,
    cast_records,
)
from tillwise.sources.versions import get_current_paths, replacing

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Set explicitly, because auto-detection makes the parser rewrite newlines in quoted fields.
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": DATE_FORMAT,
}

_AUTO_LINE_SEP_OPTIONS = {
    name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"
}

# Matches a field and its trailing comma. A quote is special only at the start of a field.
_FIELD_PATTERN = rf'\G((?:{OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+),'

_HEADER_SAMPLE_SIZE = 8


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV in the ``write_csv`` format, failing on a header mismatch or malformed record.

    If ``schema`` is omitted it is inferred, which requires an extra pass over the data.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        # Use a null marker that never occurs, so quoted empty strings stay distinct from nulls.
        "nullValue": "\0",
    }
    reader = spark.read.options(**_AUTO_LINE_SEP_OPTIONS, **strict_options)
    return reader.csv(
        get_current_paths(spark, path), schema, inferSchema=schema is None
    )


def write_csv(rows: DataFrame, path: str) -> str:
    """Replace the contents of ``path`` with CSV files that include a header row.

    Returns the subfolder containing only the new files, which any CSV reader can load.
    """
    with replacing(rows.sparkSession, path) as folder:
        rows.write.options(**CSV_OPTIONS).csv(folder)
    return folder


def read_raw_transactions(
    spark: SparkSession, folder: str, check_columns: bool = False
) -> DataFrame:
    """Recursively read the raw records in a folder, along with each file's header layout.

    ``file_name`` is relative to the folder. If ``check_columns`` is set, raises an error listing
    the required columns that appear in none of the files. An empty folder passes the check.
    """
    paths = get_current_paths(spark, folder)
    depth = len(re.split("/+", files.qualify_path(spark, paths[0])))
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    raw_records = assemble_raw_records(
        text_df, depth, FILE_HEADERS, files.estimate_task_count(text_df)
    )
    if check_columns and not _sample_has_required_columns(text_df):
        _validate_required_columns(raw_records)
    return unescape_file_names(raw_records)


def _sample_has_required_columns(text_df: DataFrame) -> bool:
    """Check whether a sample of file headers covers all required columns, to avoid a full scan."""
    missing = set(FILE_HEADERS)
    for bucket in range(_HEADER_SAMPLE_SIZE):
        bucket_df = text_df.where(
            f"pmod(xxhash64(_metadata.file_path), {_HEADER_SAMPLE_SIZE}) = {bucket}"
        )
        first_blocks = bucket_df.where("_metadata.file_block_start = 0").select(
            F.make_valid_utf8("value")
        )
        for (header,) in first_blocks.take(1):
            missing -= set(parse_header(header))
        if not missing:
            return True
    return False


def _validate_required_columns(raw_records: DataFrame) -> None:
    layouts = raw_records.where("value IS NULL")
    count_exprs = (f"count(places[{i}])" for i in range(len(FILE_HEADERS)))
    total, *column_counts = layouts.selectExpr("count(*)", *count_exprs).first()
    if total and (
        missing := [
            name for name, count in zip(FILE_HEADERS, column_counts) if not count
        ]
    ):
        raise MissingColumnsError(missing)


def transaction_records(
    raw_records: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Parse each raw record into a typed row, regardless of how files are split across tasks.

    Columns are resolved from each file's header; missing columns and empty fields become null. LF
    and CRLF line endings may be mixed within a file. The output has ``file_name`` and the typed
    columns, plus ``fault`` (the rejection reason) and ``record`` (the raw text) for invalid records.
    """
    record_sql = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    non_empty_records = raw_records.withColumn("record", F.expr(record_sql)).where(
        "record != ''"
    )
    quoted_split_sql = f"regexp_extract_all(record || ',', r'{_FIELD_PATTERN}', 1)"
    split_sql = f"""IF(contains(record, '"'), {quoted_split_sql}, split(record, ','))"""
    # With an unclosed quote, the extracted fields do not cover the full record.
    quotes_closed = "octet_length(array_join(fields, ',')) = octet_length(record)"
    is_well_formed = (
        f"""size(fields) = width AND (NOT contains(record, '"') OR {quotes_closed})"""
    )
    raw_fields = non_empty_records.withColumn("fields", F.expr(split_sql)).selectExpr(
        "file_name",
        *(f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(LINE.names)),
        f"IF({is_well_formed}, NULL, 'field_count') AS fault",
        "record",
    )
    fields = raw_fields.withColumns(
        {name: F.expr(_unquote_sql(name)) for name in LINE.names}
    )
    casts = {name: parse_column(name) for name in VALUE_PATTERNS} | {
        "invoice_ts": parse_timestamp(date_formats)
    }
    return cast_records(fields, casts)


def _unquote_sql(field: str) -> str:
    unquoted = f"""regexp_replace({field}, r'\\A"((?:[^"]++|"")*+)"', '$1')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN replace({unquoted}, '""', '"') ELSE {field} END"""


def read_transactions(
    spark: SparkSession, folder: str, date_formats: Sequence[str] = (DATE_FORMAT,)
) -> DataFrame:
    """Read a folder of transaction files and parse them with ``transaction_records``."""
    return transaction_records(read_raw_transactions(spark, folder), date_formats)


def write_transactions(lines: DataFrame, folder: str) -> str:
    """Write invoice lines in the format that ``read_transactions`` expects."""
    return write_csv(lines.select(LINE.names).toDF(*FILE_HEADERS), folder)


def read_product_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a product list from CSV files whose headers include StockCode and Description.

    ``row_no`` is ordered by file path, then by row position within the file.
    """
    raw_df = spark.read.options(**_AUTO_LINE_SEP_OPTIONS).csv(path)
    indexed_df = raw_df.selectExpr(
        "*", "_metadata.file_path", "monotonically_increasing_id() AS _row"
    )
    normalized_df = require_columns(
        normalize_columns(indexed_df), ["StockCode", "Description"]
    )
    return with_row_index(normalized_df, ["file_path", "_row"], "row_no").selectExpr(
        "row_no", "StockCode AS stock_code", "Description AS description"
    )
