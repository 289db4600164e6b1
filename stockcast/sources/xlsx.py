"""Extract raw cells from the first worksheet of an .xlsx file. Type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import IO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_ROWS = 2**20
# Cell types. Empty cells and error cells have neither a type nor a value.
TEXT, NUMBER, ISO_DATE = "s", "n", "d"

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_SUPPORTED_COMPRESSIONS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
_CHUNK_BYTES = 2**13
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

Cell = tuple[str, str]
Row = tuple[int, list[Cell | None]]
# Consumes all of a worksheet's rows as they are parsed and returns the value for ``Sheet.rows``.
Packer = Callable[[Iterator[Row]], list]


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a complete, valid .xlsx workbook."""


class Sheet(NamedTuple):
    """The requested columns of a worksheet.

    Attributes:
        missing: Requested headers that are missing from row 1.
        uses_1904: Whether serial dates use the 1904 date system rather than 1900.
        rows: The packed data rows, each with its number and one cell or ``None`` per requested header.
    """

    missing: list[str]
    uses_1904: bool
    rows: list


def read_first_sheet(
    content: bytes, headers: Sequence[str], pack_rows: Packer = list
) -> Sheet:
    """Read the columns named in ``headers``. The result is bounded by the ``MAX_ROWS`` sheet limit.

    Raises:
        UnreadableWorkbookError: If any part of the file is corrupt. Partial results are never returned.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if any(
                part.compress_type not in _SUPPORTED_COMPRESSIONS
                for part in archive.infolist()
            ):
                raise zipfile.BadZipFile("compression that workbooks do not use")
            if archive.testzip() is not None:
                raise zipfile.BadZipFile("checksum mismatch")
            return _parse_first_sheet(archive, headers, pack_rows)
    except _CORRUPT_FILE_ERRORS as exc:
        raise UnreadableWorkbookError(str(exc)) from exc


def _parse_first_sheet(
    archive: zipfile.ZipFile, headers: Sequence[str], pack_rows: Packer
) -> Sheet:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    rels = _read_relationships(archive, workbook_part)
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    [rel_id] = [value for name, value in first_sheet.items() if name.endswith("}id")]
    uses_1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.findall("{*}workbookPr")
    )
    strings_part = rels.get("sharedStrings")
    shared_strings = (
        ElementTree.fromstring(archive.read(strings_part)) if strings_part else ()
    )
    namespace = workbook.tag.removesuffix("workbook")
    reader = _CellReader(namespace, shared_strings)
    columns = [None] * len(headers)

    def iter_data_rows(stream: IO[bytes]) -> Iterator[Row]:
        row_number = 0
        for row in _iter_row_elements(stream, namespace):
            row_number, cells = int(row.get("r", row_number + 1)), reader.cells(row)
            if not 0 < row_number <= MAX_ROWS:
                raise ValueError(f"row {row_number} lies outside a sheet")
            if row_number == 1:
                column_by_header = {
                    value: column for column, (_, value) in reversed(cells.items())
                }
                columns[:] = map(column_by_header.get, headers)
            else:
                yield row_number, list(map(cells.get, columns))

    with archive.open(rels[rel_id]) as stream:
        rows = pack_rows(iter_data_rows(stream))
    missing_headers = [
        header for header, column in zip(headers, columns, strict=True) if not column
    ]
    return Sheet(missing_headers, uses_1904, rows)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_row_elements(stream: IO[bytes], namespace: str) -> Iterator[Element]:
    """Parse a worksheet incrementally, yielding completed rows and releasing them from memory."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("file", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for sheet_data in root.findall(f"*/{namespace}sheetData"):
            yield from sheet_data[:-1]
            del sheet_data[:-1]
    parser.close()
    yield from root.findall(f"*/{namespace}sheetData/*")


class _CellReader:
    """Reads cells in a workbook's XML namespace, resolving shared string references."""

    def __init__(self, namespace: str, shared_strings: Iterable[Element]) -> None:
        self.cell, self.value, self.inline, self.run, self.text = (
            namespace + tag for tag in ("c", "v", "is", "r", "t")
        )
        self.shared = [self._joined(item) for item in shared_strings]

    def cells(self, row: Element) -> dict[str, Cell]:
        """Return cells keyed by column letters. A cell with no reference takes the next column."""
        column, cells = "", {}
        for element in row.findall(self.cell):
            column = element.get("r", "").rstrip("0123456789") or _next_column(column)
            cell_type = element.get("t", NUMBER)
            value = element.findtext(self.value)
            if cell_type == "inlineStr":
                cells[column] = TEXT, "".join(
                    map(self._joined, element.findall(self.inline))
                )
            elif not value or cell_type == "e":
                continue
            elif cell_type in (NUMBER, ISO_DATE):
                cells[column] = cell_type, value
            elif cell_type == "b":
                cells[column] = TEXT, "TRUE" if value == "1" else "FALSE"
            else:
                cells[column] = TEXT, (
                    self.shared[int(value)] if cell_type == "s" else _unescape(value)
                )
        return cells

    def _joined(self, item: Element) -> str:
        """Concatenate a string's plain text and rich text runs, ignoring phonetic runs."""
        runs = [item, *item.findall(self.run)]
        return _unescape("".join([run.findtext(self.text, "") for run in runs]))


def _next_column(letters: str) -> str:
    if letters.endswith("Z"):
        return _next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1) if letters else "A"


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
