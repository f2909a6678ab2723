"""Parse the first sheet of an ``.xlsx`` workbook. Spark has no built-in reader for this format."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree

# A cell's text, and whether it is stored as a number.
Cell = tuple[str, bool]

# Ordered (row number, cells) pairs, with the non-empty cells keyed by column number.
Sheet = Iterator[tuple[int, dict[int, Cell]]]

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class CorruptWorkbookError(Exception):
    """Raised when a file is corrupt or is not a workbook."""


def iter_first_sheet_rows(content: bytes) -> Sheet:
    """Yield the first sheet's rows. Corruption may be detected only after some are yielded."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            if corrupt_part := package.testzip():
                raise CorruptWorkbookError(corrupt_part)
            yield from _read_first_sheet(package)
    except _CORRUPTION_ERRORS as error:
        raise CorruptWorkbookError(error) from error


def _read_first_sheet(package: zipfile.ZipFile) -> Sheet:
    workbook_path = _read_relationships(package, "")["officeDocument"]
    relationships = _read_relationships(package, workbook_path)
    first_sheet = ElementTree.fromstring(package.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ][0]
    ns = first_sheet.tag.removesuffix("sheet")

    shared_strings = []
    if "sharedStrings" in relationships:
        entries = ElementTree.fromstring(package.read(relationships["sharedStrings"]))
        shared_strings = [
            _extract_text(entry, ns) for entry in entries.findall(f"{ns}si")
        ]

    row_number = 0
    with package.open(relationships[rel_id]) as sheet_file:
        for _, element in ElementTree.iterparse(sheet_file):
            if element.tag == f"{ns}row":
                row_number = int(element.get("r", row_number + 1))
                yield row_number, _parse_cells(element, ns, shared_strings)
                element.clear()


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _parse_cells(
    row: ElementTree.Element, ns: str, shared_strings: list[str]
) -> dict[int, Cell]:
    cells, column = {}, 0
    for cell in row.findall(f"{ns}c"):
        column = (
            _column_letters_to_number(cell.get("r", "").rstrip("0123456789"))
            or column + 1
        )
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{ns}v")
        if cell_type == "inlineStr":
            value = "".join(
                _extract_text(inline, ns) for inline in cell.findall(f"{ns}is")
            )
        elif cell_type == "s" and value:
            value = shared_strings[int(value)]
        if value:
            cells[column] = (value, cell_type == "n")
    return cells


@lru_cache(maxsize=1024)
def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(entry: ElementTree.Element, ns: str) -> str:
    """Extract and unescape a string stored as plain text or as rich text runs."""
    runs = [entry, *entry.findall(f"{ns}r")]
    text = "".join(run.findtext(f"{ns}t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
