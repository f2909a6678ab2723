"""Read invoice lines from ``.xlsx`` workbooks whose headers differ from file to file."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.errors import MissingColumnsError
from tillwise.functions.ids import to_integer_string
from tillwise.functions.times import SECONDS_PER_DAY
from tillwise.operators.columns import normalize_header
from tillwise.schemas import FILE_HEADERS, LINE
from tillwise.sources.records import parse_column, cast_records
from tillwise.sources.xlsx import CorruptWorkbookError, Sheet, iter_first_sheet_rows

# Excel serial dates count days from this epoch. The bounds correspond to the years 1 and 9999.
EXCEL_EPOCH = "1899-12-30"
FIRST_DAY, LAST_DAY = -693_593, 2_958_465

_STRING_LIST = pa.list_(pa.string())
_HEADER_SCHEMA = pa.schema({"file_name": pa.string(), "headers": _STRING_LIST})
_ROW_SCHEMA = pa.schema(
    [*_HEADER_SCHEMA, ("cells", _STRING_LIST), ("numeric", pa.list_(pa.bool_()))]
)

_ROWS_PER_BATCH = 10_000
_HEADER_SAMPLE_SIZE = 4


def _rows(file_name: str, sheet: Sheet) -> Iterator[dict]:
    headers, required_columns = {}, []
    for row_number, row in sheet:
        if row_number == 1:
            headers = {
                column: normalize_header(text)
                for column, (text, _) in sorted(row.items())
            }
            first_column_by_header = {
                header: column for column, header in reversed(headers.items())
            }
            required_columns = [
                first_column_by_header.get(header) for header in FILE_HEADERS
            ]
        elif any(column in row for column in required_columns):
            cells, numeric_flags = zip(
                *(row.get(column, (None, False)) for column in required_columns)
            )
            yield {"file_name": file_name, "cells": cells, "numeric": numeric_flags}
    yield {"file_name": file_name, "headers": list(headers.values())}


def _decode_file(
    file_name: str, content: bytes, schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Decode the rows matching ``schema``, buffered in Arrow until the file is known to be intact."""
    columns = set(schema.names)
    rows = (
        row
        for row in _rows(file_name, iter_first_sheet_rows(content))
        if row.keys() <= columns
    )
    chunks = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
    try:
        return [pa.RecordBatch.from_pylist(chunk, schema) for chunk in chunks]
    except CorruptWorkbookError:
        return [pa.RecordBatch.from_pylist([{"file_name": file_name}], schema)]


def _decode_workbooks(workbooks: DataFrame, schema: pa.Schema) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                yield from _decode_file(file_name, content.as_py(), schema)

    return workbooks.select("file_name", "content").mapInArrow(
        decode, from_arrow_schema(schema)
    )


def check_headers(workbooks: DataFrame) -> DataFrame:
    """Report each file's readability, headers, duplicate header count and missing columns."""
    distinct_headers = F.array_distinct("headers")
    return _decode_workbooks(workbooks, _HEADER_SCHEMA).select(
        "file_name",
        F.isnotnull("headers").alias("readable"),
        distinct_headers.alias("headers"),
        (F.array_size("headers") - F.array_size(distinct_headers)).alias(
            "duplicate_headers"
        ),
        F.array_except(F.lit(list(FILE_HEADERS)), "headers").alias("missing_columns"),
    )


def decode_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Decode each file into one ``headers`` row, plus one ``cells`` row per data row.

    Headers are normalized per file, so 'Customer ID' and 'CustomerID' map to the same column.
    An unreadable file produces a single row with null ``headers`` and ``cells``.
    """
    return _decode_workbooks(workbooks, _ROW_SCHEMA)


def validate_required_headers(rows: DataFrame) -> None:
    """Raise an error listing the required columns that appear in none of the decoded files.

    Checks a sample of headers first, and decodes all files only if the sample lacks a column.
    """
    sample = rows.select("headers").dropna().take(_HEADER_SAMPLE_SIZE)
    if set(FILE_HEADERS) <= {header for (headers,) in sample for header in headers}:
        return
    required_header = F.explode(F.array_intersect("headers", F.lit(list(FILE_HEADERS))))
    found = {header for (header,) in rows.select(required_header).distinct().collect()}
    if missing := [header for header in FILE_HEADERS if header not in found]:
        raise MissingColumnsError(missing)


def _parse_numeric_cell(name: str) -> Column:
    """Convert a numeric cell to the type of column ``name``."""
    if name == "quantity":
        decimal_value = "try_cast(quantity AS DECIMAL(38,18))"
        return F.expr(
            f"IF({decimal_value} % 1 = 0, try_cast({decimal_value} AS BIGINT), NULL)"
        )
    if name == "unit_price":
        return F.col(name).try_cast(LINE[name].dataType)
    if name == "invoice_ts":
        days = "try_cast(invoice_ts AS DOUBLE)"
        epoch_offset = (
            f"make_dt_interval(0, 0, 0, floor({days} * {SECONDS_PER_DAY} + 0.5))"
        )
        in_range = f"{days} BETWEEN {FIRST_DAY} AND {LAST_DAY}"
        return F.expr(
            f"IF({in_range}, TIMESTAMP_NTZ '{EXCEL_EPOCH}' + {epoch_offset}, NULL)"
        )
    return F.coalesce(to_integer_string(F.col(name)), name)


def parse_workbook_records(rows: DataFrame) -> DataFrame:
    """Parse decoded rows into typed records. Unreadable files and failed casts set ``fault``."""
    fields = rows.where("headers IS NULL").selectExpr(
        "file_name",
        *(f"get(cells, {i}) AS {name}" for i, name in enumerate(LINE.names)),
        "IF(cells IS NULL, 'unreadable_file', NULL) AS fault",
        "to_json(cells) AS record",
        "numeric",
    )
    casts = {
        name: F.when(F.expr(f"get(numeric, {i})"), _parse_numeric_cell(name)).otherwise(
            parse_column(name)
        )
        for i, name in enumerate(LINE.names)
    }
    return cast_records(fields, casts).drop("numeric")
