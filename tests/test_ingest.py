"""Tests for CSV and workbook ingestion: lossless round trips, quarantine and validation errors."""

import csv
import gzip
import io
import random
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.ledgers import read_first_sheet, transaction_file, workbook
from tests.odd_shop import CSV_LINES, WORKBOOK_LINES
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    limits,
    collect_sorted_tuples,
)
from tillwise.errors import DataQualityError, MissingColumnsError, StorageError
from tillwise.jobs import ingest
from tillwise.jobs.preprocess import preprocess_workbooks
from tillwise.jobs.products import load_product_list
from tillwise.operators.features import customer_features
from tillwise.queries.shop import AS_OF
from tillwise.schemas import (
    FILE_HEADERS,
    INVOICE_LINES,
    LINE,
    PRODUCTS,
    TRAINING_SET,
    WORKBOOKS,
)
from tillwise.sources.archives import unescape_file_names, extract_archive
from tillwise.sources.csv_files import read_csv, read_transactions, write_csv
from tillwise.sources.files import resolve_executor_folder
from tillwise.sources.records import get_valid_records
from tillwise.sources.tables import read_table
from tillwise.sources.workbooks import check_headers

NOON = "2024-03-10 12:00:00"
VALID_RECORD = ["1", "10001", "MUG", 2, NOON, "1.50", "7", "Norvale"]

# Synthetic edge cases for CSV quoting, escaping, whitespace and encoding.
TEXTS = [
    " padded ",
    'say "hi", twice',
    "back\\",
    '\\"',
    "two\nlines",
    "crlf\r\ninside",
    "#1",
    "样🎁",
]
TEXTS += ["X\r", "\r"]


def _make_record(**overrides) -> list:
    return [
        overrides.get(name, default) for name, default in zip(LINE.names, VALID_RECORD)
    ]


def _parse(record: list[str]) -> tuple | None:
    try:
        invoice, code, description, quantity, timestamp, price, customer, country = (
            f or None for f in record
        )
        price = price and Decimal(price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        timestamp = timestamp and datetime.strptime(timestamp, "%Y-%m-%d %H:%M:%S")
        return (
            invoice,
            code,
            description,
            quantity and int(quantity),
            timestamp,
            price,
            customer,
            country,
        )
    except (ValueError, ArithmeticError):
        return None


def _read_csv_records(shop) -> dict[str, list[tuple | None]]:
    """Parse each file with Python's ``csv`` module, representing malformed records as None."""
    return {
        name: [
            _parse(r)
            for r in list(csv.reader(io.StringIO(content, newline="")))[1:]
            if r
        ]
        for name, content in (row.values() for row in shop.sql("FROM csv_exports"))
    }


def _is_clean(line: tuple) -> bool:
    is_customer_purchase = line[6] is not None and (line[3] or 0) > 0
    return is_customer_purchase and bool(
        re.fullmatch("[a-zA-Z0-9]{5,6}", line[1] or "")
    )


def _to_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def test_reads_csv_lines(any_shop):
    expected = [
        (name, *r)
        for name, records in _read_csv_records(any_shop).items()
        for r in records
        if r
    ]
    assert_same_rows(_to_tuples(any_shop.run("read_transaction_csv")), expected)


def test_reads_multiple_csv_files_split_across_partitions(spark, odd_shop):
    input_dir = extract_archive(odd_shop.table("csv_exports"))
    with limits(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        actual = collect_dicts(
            unescape_file_names(get_valid_records(read_transactions(spark, input_dir)))
        )
    assert_same_rows(actual, odd_shop.run("read_transaction_csv"))


def test_cleaning_drops_invalid_records(any_shop):
    expected = [
        r
        for records in _read_csv_records(any_shop).values()
        for r in records
        if r and _is_clean(r)
    ]
    assert_same_rows(_to_tuples(any_shop.run("clean_transactions_job")), expected)


def test_load_audit(any_shop):
    expected = []
    for name, records in _read_csv_records(any_shop).items():
        status_counts = Counter(record and _is_clean(record) for record in records)
        expected.append(
            (
                name,
                len(records),
                status_counts[None],
                status_counts[False],
                status_counts[True],
            )
        )
    assert_same_rows(_to_tuples(any_shop.run("csv_load_audit")), expected)


def test_data_quality_before_and_after_cleaning(any_shop):
    raw = [
        record
        for records in _read_csv_records(any_shop).values()
        for record in records
        if record
    ]
    violations = [
        (r[6] is None, r[1] is None, r[3] is not None and r[3] <= 0) for r in raw
    ]
    assert _to_tuples(any_shop.run("data_quality_job")) == [
        (
            "raw",
            len(raw),
            *map(sum, zip(*violations)),
            sum(map(any, violations)),
            False,
        ),
        ("clean", sum(map(_is_clean, raw)), 0, 0, 0, 0, True),
    ]


def test_csv_and_workbook_lines_round_trip(odd_shop):
    for query_name, files in {
        "read_workbooks": WORKBOOK_LINES,
        "read_transaction_csv": CSV_LINES,
    }.items():
        expected = [(file, *line) for file, lines in files.items() for line in lines]
        assert_same_rows(_to_tuples(odd_shop.run(query_name)), expected)


def _cell_text(header: str, value: str | Decimal) -> str:
    """Format a workbook cell as the equivalent transaction CSV field."""
    if isinstance(value, str) or header in ("Quantity", "UnitPrice"):
        return str(value)
    if header == "InvoiceDate":
        return str(datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400)))
    return str(int(value))


def test_workbook_lines_and_headers(any_shop):
    expected_lines, expected_checks = [], []
    for name, content in (row.values() for row in any_shop.sql("FROM workbooks")):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            expected_checks.append((name, False, None, None, None))
            continue
        header_row, *rows = read_first_sheet(content)
        columns = {}
        for column_letter, header in header_row.items():
            columns.setdefault("".join(header.split()), column_letter)
        missing = [header for header in FILE_HEADERS if header not in columns]
        expected_checks.append(
            (name, True, list(columns), len(header_row) - len(columns), missing)
        )
        records = (
            [_cell_text(h, r.get(columns.get(h), "")) for h in FILE_HEADERS]
            for r in rows
        )
        expected_lines += [
            (name, *line) for line in map(_parse, filter(any, records)) if line
        ]
    assert_same_rows(_to_tuples(any_shop.run("read_workbooks")), expected_lines)
    assert_same_rows(_to_tuples(any_shop.run("workbook_header_check")), expected_checks)


def test_union_line_sources(any_shop):
    sources = {
        "table": any_shop.sql("FROM invoice_lines"),
        "csv": any_shop.run("read_transaction_csv"),
        "workbook": any_shop.run("read_workbooks"),
    }
    expected = [
        {"source": source}
        | {name: row.get(name) for name in ["file_name", *INVOICE_LINES.names]}
        | {"customer_id": row["customer_id"] and row["customer_id"].partition(".")[0]}
        for source, rows in sources.items()
        for row in rows
    ]
    assert_same_rows(any_shop.run("union_line_sources"), expected)


def test_preprocessing_writes_customer_features_from_workbook_lines(spark, any_shop):
    lines_df = create_df(
        spark, [row[1:] for row in _to_tuples(any_shop.run("read_workbooks"))], LINE
    )
    expected = collect_dicts(customer_features(lines_df, AS_OF))
    assert_same_rows(any_shop.run("preprocess_workbooks_job"), expected)


def test_preprocessing_writes_outputs_and_reports_metrics(spark, odd_shop, tmp_path):
    input_dir = extract_archive(odd_shop.table("workbooks"))
    output_dir = str(tmp_path)
    metrics = preprocess_workbooks(
        spark, input_dir, output_dir, AS_OF, odd_shop.encoder()
    )
    lines = [
        line
        for lines in WORKBOOK_LINES.values()
        for line in lines
        if line[6] is not None
    ]
    assert metrics["labels"]["total_rows"] == len(lines)
    assert len(metrics["customers_with_abandonment"]) == 3
    quarantine_df = read_table(spark, f"{output_dir}/quarantine")
    assert collect_sorted_tuples(quarantine_df) == [
        ("cut.xlsx", "unreadable_file", None)
    ]
    codes = collect_sorted_tuples(
        read_table(spark, f"{output_dir}/embeddings"), "stock_code"
    )
    assert codes == sorted({(line[1],) for line in lines if line[1]})
    customers = collect_sorted_tuples(
        read_csv(spark, f"{output_dir}/training_set", TRAINING_SET), "customer_id"
    )
    assert customers == sorted({(line[6].partition(".")[0],) for line in lines})


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_cleaning_preserves_text_and_overwrites_previous_output(
    spark, tmp_path, ending
):
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    raw_dir.mkdir()
    records = [_make_record(description=text, country=text) for text in TEXTS]
    content = transaction_file(
        [*records, [], _make_record(quantity=0), _make_record(quantity="six")], ending
    )
    (raw_dir / "a.csv").write_bytes(content.encode())

    for _ in range(2):
        metrics = ingest.clean_transactions(spark, str(raw_dir), output_dir)
    clean_df = spark.read.csv(
        metrics.pop("clean_path"), header=True, multiLine=True, escape='"'
    )
    assert clean_df.count() == len(TEXTS)
    assert metrics == {
        "original_rows": 11,
        "removed_rows": 1,
        "final_rows": 10,
        "quarantined": 1,
    }
    second_pass_metrics = ingest.clean_transactions(
        spark, f"{output_dir}/clean", str(tmp_path / "again")
    )
    assert (
        second_pass_metrics.items()
        >= {"original_rows": 10, "final_rows": 10, "quarantined": 0}.items()
    )
    second_pass_df = get_valid_records(
        read_transactions(spark, str(tmp_path / "again" / "clean"))
    )
    assert collect_sorted_tuples(second_pass_df, "description", "country") == sorted(
        (text, text) for text in TEXTS
    )


@pytest.mark.parametrize("block_bytes", [97, 4000])
def test_split_and_unsplit_reads_return_same_records(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    fragments = [
        '"',
        "\n",
        "\n",
        ",",
        "a",
        "\r",
        "\r\n",
        transaction_file([VALID_RECORD] * 5),
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(1, 4)))

    fuzzed_records = [
        _make_record(invoice_no=make_random_text(), country=make_random_text())
        for _ in range(25)
    ]
    content = transaction_file(fuzzed_records, "\r\n")
    # Append nonstandard unescaped quotes, a blank line and a record with no trailing newline.
    content += (
        f'2,10001,TRAY 9",1,{NOON},1,7,x\n\n3,10001,9" TRAY,1,{NOON},1,7,x\n4,short'
    )
    (tmp_path / "a.csv").write_bytes(content.encode())
    records = list(csv.reader(io.StringIO(content, newline="")))[1:]
    expected = [line for line in map(_parse, records) if line]

    for partition_bytes in (block_bytes, 10**9):
        small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
        with limits(
            spark,
            {"spark.sql.files.maxPartitionBytes": partition_bytes} | small_batch_conf,
        ):
            actual = collect_dicts(read_transactions(spark, str(tmp_path)))
        assert [row["record"] for row in actual if row["fault"]] == ["4,short"]
        assert_same_rows(
            [row[1:9] for row in _to_tuples(actual) if not row[9]], expected
        )


@pytest.mark.parametrize("block_bytes", [40, 10**9])
def test_unterminated_quote_yields_one_malformed_record(spark, tmp_path, block_bytes):
    truncated_record = f'2,10001,MUG,1,{NOON},1,7,x,"cut\noff\nhere'
    (tmp_path / "a.csv").write_text(transaction_file([VALID_RECORD]) + truncated_record)
    with limits(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        records_df = read_transactions(spark, f"{tmp_path}/a.csv")
        actual = collect_sorted_tuples(records_df, "file_name", "fault", "record")
    assert actual == [("a.csv", None, None), ("a.csv", "field_count", truncated_record)]


def test_import_deliveries_handles_per_file_headers_and_date_formats(spark, tmp_path):
    swapped_header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country,CustomerID"
    deliveries = {
        "swapped.csv": f"\ufeff{swapped_header}\r\n1,A,MUG,2,{NOON},1.5,France,7.0\r\n",
        "may/a.csv": '" Customer ID",Till,Invoice Date,CustomerID,country\n8,1,3/10/2024 2:30,9,x',
        "may/b.csv": "CustomerID,InvoiceDate\n9,12/1/2010 8:26\n9,2/30/2024 8:26\n9,1.2.2024\n9",
    }
    for name, content in deliveries.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    date_formats = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm"]
    ingest.import_deliveries(spark, f"{tmp_path}/in", str(tmp_path), date_formats)
    columns = "delivery", "customer_id", "country", "invoice_ts"
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/lines"), *columns) == [
        ("may", "8", None, datetime(2024, 3, 10, 2, 30)),
        ("may", "9", None, datetime(2010, 12, 1, 8, 26)),
        ("swapped", "7.0", "France", datetime(2024, 3, 10, 12)),
    ]
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/quarantine")) == [
        ("may/b.csv", "bad_invoice_ts", "9,1.2.2024"),
        ("may/b.csv", "bad_invoice_ts", "9,2/30/2024 8:26"),
        ("may/b.csv", "field_count", "9"),
    ]


def test_load_fails_when_columns_are_missing_from_all_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(FILE_HEADERS[:3]))
    (tmp_path / "b.csv").write_text(",".join(FILE_HEADERS[4:7]) + ",quantity\n,,,1\n")
    with pytest.raises(MissingColumnsError) as exc_info:
        ingest.load_transactions(spark, str(tmp_path), f"{tmp_path}/_out")
    assert exc_info.value.columns == ["Quantity", "Country"]


def test_reads_gzip_files_and_replaces_invalid_utf8(spark, tmp_path):
    content = "Country,Größe\nÖsterreich,1\n".encode("latin-1")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "empty.csv").touch()
    assert collect_sorted_tuples(
        read_transactions(spark, str(tmp_path)), "country"
    ) == [("\ufffdsterreich",)]


def test_missing_executor_folder_raises_storage_error(tmp_path):
    with pytest.raises(StorageError, match="not shared"):
        resolve_executor_folder(f"file:{tmp_path}/elsewhere")


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    source_df = spark.createDataFrame(
        [("a", 1, 0.5), ("b", None, 2.0)], "x string, n int, share double"
    )
    inferred_df = read_csv(spark, write_csv(source_df, str(tmp_path)))
    assert inferred_df.dtypes == source_df.dtypes and collect_sorted_tuples(
        inferred_df
    ) == collect_sorted_tuples(source_df)


def test_quarantines_malformed_records_and_unreadable_workbooks(any_shop):
    counts = Counter(row["file_name"] for row in any_shop.run("quarantined_records"))
    assert all(
        counts[name] == records.count(None)
        for name, records in _read_csv_records(any_shop).items()
    )
    for header_check in any_shop.run("workbook_header_check"):
        assert header_check["readable"] or counts[header_check["file_name"]] == 1


def test_bad_records_are_quarantined_with_file_and_reason(spark, tmp_path):
    records_by_fault = {
        "field_count": [VALID_RECORD[:7], [*VALID_RECORD, ""], ["  "]],
        "bad_quantity": [
            _make_record(quantity=q) for q in ["six", "2.5", " 2", "9" * 20, "２"]
        ],
        "bad_unit_price": [
            _make_record(unit_price=p) for p in ["2,50", "1e3", "NaN", "9" * 15]
        ],
        "bad_invoice_ts": [
            _make_record(invoice_ts=t)
            for t in [
                "2024-13-01 10:00:00",
                "2023-02-29 10:00:00",
                "2024-01-01",
                f"{NOON}Z",
            ]
        ],
    }
    valid_records = [
        _make_record(unit_price="0.00005"),
        _make_record(invoice_ts="2024-03-10 02:30:00"),
        [""] * 8,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b.csv").write_text(
        transaction_file(sum(records_by_fault.values(), valid_records))
    )
    ingest.load_transactions(spark, str(tmp_path / "in"), str(tmp_path))

    quarantine = collect_dicts(read_table(spark, f"{tmp_path}/quarantine"))
    assert Counter(row["fault"] for row in quarantine) == {
        k: len(v) for k, v in records_by_fault.items()
    }
    assert all(row["file_name"] == "a b.csv" and row["record"] for row in quarantine)
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/lines"), "unit_price", "invoice_ts"
    ) == [
        (None, None),
        (Decimal("0.0001"), datetime(2024, 3, 10, 12)),
        (Decimal("1.5"), datetime(2024, 3, 10, 2, 30)),
    ]


def test_audit_samples_deterministically_and_reports_violated_rule(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        transaction_file([_make_record(quantity=-n) for n in range(9)])
    )
    metrics = ingest.audit_quality(spark, str(tmp_path))
    assert [row["quantity"] for row in metrics["problem_rows"]] == [-8, -7, -6, -5, -4]
    assert metrics["clean"]["passed"] and metrics["clean"]["total_rows"] == 0
    with pytest.raises(DataQualityError, match=r"invalid_quantity \(9 lines\)"):
        ingest.audit_quality(spark, str(tmp_path), clean_dir=str(tmp_path))


def test_typed_csv_round_trip(spark, tmp_path):
    schema = "text string, number double, last string"
    rows = [(text, 0.1 + 0.2, text) for text in [*TEXTS, "", None]]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    assert Counter(
        collect_sorted_tuples(read_csv(spark, str(tmp_path), schema))
    ) == Counter(rows)


def _load_workbooks(spark, tmp_path, *workbooks: bytes) -> dict:
    (tmp_path / "in").mkdir()
    for i, content in enumerate(workbooks):
        (tmp_path / "in" / f"{i}.xlsx").write_bytes(content)
    return ingest.load_workbooks(spark, str(tmp_path / "in"), str(tmp_path))


def test_workbook_cells_are_cast_to_schema_types(spark, tmp_path):
    rich_text_cell = b't="inlineStr"><is><r><t>RED_x000D_</t></r><r><t> MUG</t></r><rPh><t>-</t></rPh></is>'
    rows = [
        FILE_HEADERS,
        [
            7000042,
            34996.0,
            rich_text_cell,
            12.0,
            45361.10416666,
            0.12345,
            b"><v>2.0417356E7</v>",
            " x ",
        ],
        [],
        _make_record(quantity=2.5),
        _make_record(invoice_ts=1e9),
        _make_record(unit_price="free"),
    ]
    reordered = [
        ["Till", " Customer ID\t", "CustomerID", "quantity"],
        [1, "5.0", "6", 3],
        [2],
    ]
    metrics = _load_workbooks(
        spark, tmp_path, workbook(rows), workbook(reordered, inline=True)
    )
    assert metrics == {"lines": 2, "quarantined": 3}
    invoice_ts = datetime(2024, 3, 10, 2, 30)
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/lines")) == [
        (
            "0.xlsx",
            "7000042",
            "34996",
            "RED\r MUG",
            12,
            invoice_ts,
            Decimal("0.1235"),
            "20417356",
            " x ",
        ),
        ("1.xlsx", None, None, None, None, None, None, "5.0", None),
    ]


def test_load_fails_when_columns_are_missing_from_all_workbooks(spark, tmp_path):
    workbooks = workbook([FILE_HEADERS[:3]]), workbook([FILE_HEADERS[4:7]])
    with pytest.raises(MissingColumnsError) as exc_info:
        _load_workbooks(spark, tmp_path, *workbooks)
    assert exc_info.value.columns == ["Quantity", "Country"]


def test_header_check(spark):
    intact = workbook(
        [["Till", "Invoice No", None, "InvoiceNo ", *FILE_HEADERS[2:], 5], VALID_RECORD]
    )
    # The last three workbooks are intentionally corrupt.
    workbooks = [
        intact,
        workbook([]),
        intact[:-30],
        intact.replace(b"MUG", b"JUG"),
        b"",
    ]
    checks_df = check_headers(create_df(spark, zip("abcde", workbooks), WORKBOOKS))
    assert collect_sorted_tuples(checks_df) == [
        ("a", True, ["Till", "InvoiceNo", *FILE_HEADERS[2:], "5"], 1, ["StockCode"]),
        ("b", True, [], 0, list(FILE_HEADERS)),
        *((name, False, None, None, None) for name in "cde"),
    ]


def test_product_list_preserves_row_order_and_uses_first_duplicate_column(
    spark, tmp_path
):
    csv_path = tmp_path / "products.csv"
    csv_path.write_text(
        " Stock Code,No.,Description,StockCode\r\n7.0,1,OLD,8\r\n7,2,NEW,9\r\n"
    )
    load_product_list(spark, str(csv_path), f"{tmp_path}/out")
    products_df = read_table(spark, f"{tmp_path}/out", PRODUCTS)
    assert collect_sorted_tuples(products_df) == [(0, "7.0", "OLD"), (1, "7", "NEW")]


def test_read_table_fails_when_schema_columns_are_missing(spark, odd_shop):
    with pytest.raises(MissingColumnsError, match="row_no, description"):
        read_table(spark, odd_shop.path("prices"), PRODUCTS)
