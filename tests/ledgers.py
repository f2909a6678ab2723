"""Builders for test XLSX workbooks and transaction CSVs, plus a reference workbook reader."""

import csv
import io
import re
import zipfile
from collections.abc import Sequence
from decimal import Decimal
from html import unescape
from xml.sax.saxutils import escape

from tillwise.schemas import FILE_HEADERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def transaction_file(records: Sequence[Sequence], ending: str = "\n") -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=ending).writerows([FILE_HEADERS, *records])
    return buffer.getvalue()


def _build_relationships_xml(*rels: tuple[str, str, str]) -> str:
    entries = (
        f'<Relationship Id="{i}" Type="{_RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
        for i, k, t in rels
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def _build_sheet_xml(rows: Sequence[Sequence], shared_strings: list[str] | None) -> str:
    def render_cell(address: str, value) -> str:
        if isinstance(value, bytes):
            return f'<c r="{address}" {value.decode()}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings is None:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(value)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(65 + i)}{row_num}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    body = "".join(
        render_row(row_num, values) for row_num, values in enumerate(rows, start=1)
    )
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'


def workbook(rows: Sequence[Sequence], inline: bool = False) -> bytes:
    """Build an XLSX workbook whose first tab contains ``rows`` but is stored as ``sheet2.xml``.

    ``None`` omits a cell. A ``bytes`` value is inserted as raw XML after the cell's address.
    """
    shared_strings = None if inline else []
    sheets_xml = '<sheet name="Lines" r:id="second"/><sheet name="Draft" r:id="first"/>'
    parts = {
        "_rels/.rels": _build_relationships_xml(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("first", "worksheet", "worksheets/sheet1.xml"),
            ("second", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("texts", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml([FILE_HEADERS, ["draft"]], None),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows, shared_strings),
    }
    entries = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings or []
    )
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{entries}</sst>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def read_first_sheet(content: bytes) -> list[dict[str, str | Decimal]]:
    """Return the first sheet's non-empty rows as dicts keyed by column letter.

    Parses the XML with regexes, so only simple workbooks are supported.
    """
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet = re.search(
        f'Id="{rel_id}".*?(worksheets/.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells = re.findall(
        '<c r="([A-Z]+)([0-9]+)"(.*?)>(.*?)</c>', parts[f"xl/{sheet}"], re.DOTALL
    )

    def strip_tags(markup: str) -> str:
        return unescape(re.sub("<.*?>", "", markup))

    rows = {}
    for column, row, attributes, body in cells:
        text = strip_tags(
            shared_strings[int(strip_tags(body))] if 't="s"' in attributes else body
        )
        rows.setdefault(row, {})[column] = text if "t=" in attributes else Decimal(text)
    return list(rows.values())
