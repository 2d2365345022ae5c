"""Cell texts of one XLSX workbook (ECMA-376), for use inside a task."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_HELD_ROWS = 10_000
_CHUNK_BYTES = 1 << 16

_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)

# A row's number, and its texts by the numbers of their columns.
SheetRow = tuple[int, dict[int, str]]


class UnreadableWorkbookError(Exception):
    """The bytes are not a complete workbook."""


def read_first_sheet(payload: bytes) -> Iterator[SheetRow]:
    """The rows of the sheet that comes first in the workbook's order, without empty cells or rows.

    A damaged workbook is refused here, before it has given any row. So a sheet that is too long to
    hold is read twice: to its end for the check, and again as its rows are taken.
    """
    rows = _read_workbook_rows(payload)
    held = list(islice(rows, MAX_HELD_ROWS))
    return _read_workbook_rows(payload) if sum(1 for _ in rows) else iter(held)


def _read_workbook_rows(payload: bytes) -> Iterator[SheetRow]:
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            yield from _iter_first_sheet_rows(archive)
    except _ARCHIVE_ERRORS + _CONTENT_ERRORS as error:
        raise UnreadableWorkbookError(str(error)) from error


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[SheetRow]:
    [book] = _resolve_relationships(archive, "", "officeDocument").values()
    sheet = ElementTree.fromstring(archive.read(book)).findall("{*}sheets/{*}sheet")[0]
    [link] = (value for name, value in sheet.items() if name.endswith("}id"))
    shared = [
        _rich_text(item)
        for part in _resolve_relationships(archive, book, "sharedStrings").values()
        for item in _iter_elements(archive, part, "{*}sst", "si")
    ]
    row_number = 0
    part = _resolve_relationships(archive, book, "sheet")[link]
    for row in _iter_elements(archive, part, "*/{*}sheetData", "row"):
        above = row_number
        row_number = int(row.get("r", row_number + 1))
        if not above < row_number < 2**31:
            raise ValueError(f"Row {row_number} cannot follow row {above}")
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if text := _cell_text(cell, shared):
                cells[column] = text
        if cells:
            yield row_number, cells


def _resolve_relationships(
    archive: zipfile.ZipFile, part: str, kind: str
) -> dict[str, str]:
    """The archive members that ``part`` links to with a type ending in ``kind``, by link id."""
    folder, name = posixpath.split(part)
    links = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        link["Id"]: posixpath.normpath(
            posixpath.join("/", folder, link["Target"])
        ).lstrip("/")
        for link in (element.attrib for element in links)
        if link["Type"].endswith(kind)
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str, tag: str
) -> Iterator[Element]:
    """Stream the children of an element, taking each out of the tree once it is complete."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)

    def taken(complete: slice) -> Iterator[Element]:
        for parent in document.findall(parent_path):
            yield from (
                child
                for child in parent[complete]
                if child.tag.rpartition("}")[2] == tag
            )
            del parent[complete]

    with archive.open(part) as content:
        while chunk := content.read(_CHUNK_BYTES):
            parser.feed(chunk)
            yield from taken(slice(-1))
    parser.close()
    yield from taken(slice(None))


def _column_number(address: str) -> int:
    number = 0
    for letter in filter(str.isalpha, address.upper()):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _cell_text(cell: Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(map(_rich_text, cell.iterfind("{*}is")))
    value = cell.findtext("{*}v")
    if value and kind == "s":
        return shared[int(value)]
    if value and kind == "b":
        return "FALSE" if value == "0" else "TRUE"
    return value
