"""Decode a CSV file or workbook into rows of string cells inside a Spark task.

Spark has no workbook source, and its CSV source needs one encoding and one layout per read. This
is the only Python code that processes export data; cell values are interpreted in Spark.
"""

import codecs
import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

# IDs of the built-in date and time formats, including those of East Asian locales.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MAX_COLUMNS = 16_384
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_LONE_CARRIAGE_RETURN = re.compile(r"\r(?!\n)")
# Decoded text never contains a lone surrogate, so one is safe to use as a placeholder.
_CR_PLACEHOLDER = "\ud800"
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

NumberedRow = tuple[int, list[str]]


class Sheet(NamedTuple):
    """The non-empty rows of a worksheet or CSV file. `name` is None for CSV files."""

    name: str | None
    encoding: str | None
    rows: Iterable[NumberedRow]


class UnreadableFileError(Exception):
    """Raised when a file can't be parsed in the format implied by its extension."""


def read_sheets(path: str, file: BinaryIO) -> list[Sheet]:
    """Read all sheets of a file in tab order. Any corruption makes the whole workbook unreadable.

    CSV rows are read lazily to support any file size, so `file` must stay open while iterating.
    """
    if path.lower().endswith(".csv"):
        return [_read_csv(file)]
    content = file.read()
    try:
        return _Workbook(content).sheets() if content else []
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError(f"{type(error).__name__}: {error}") from error


def _non_empty_rows(rows: Iterator[NumberedRow]) -> Iterator[NumberedRow]:
    for row_no, cells in rows:
        while cells and not cells[-1]:
            cells.pop()
        if cells:
            yield row_no, cells


def _detect_encoding(file: BinaryIO, start: int) -> str:
    for encoding in ("utf-8", "gb18030"):
        file.seek(start)
        decoder = codecs.getincrementaldecoder(encoding)()
        with suppress(UnicodeDecodeError):
            while block := file.read(1 << 20):
                decoder.decode(block)
            decoder.decode(b"", final=True)
            return encoding
    return "latin1"


def _read_csv(file: BinaryIO) -> Sheet:
    start = len(codecs.BOM_UTF8) if file.read(3) == codecs.BOM_UTF8 else 0
    encoding = _detect_encoding(file, start)
    file.seek(start)
    records = _parse_csv_records(io.TextIOWrapper(file, encoding, newline="\n"))
    return Sheet(None, encoding, _non_empty_rows(enumerate(records, start=1)))


def _parse_csv_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse CSV records, masking lone CRs so that only LF and CRLF terminate a record."""
    csv.field_size_limit(2**31 - 1)
    for cells in csv.reader(
        _LONE_CARRIAGE_RETURN.sub(_CR_PLACEHOLDER, line) for line in lines
    ):
        has_masked_cr = _CR_PLACEHOLDER in "".join(cells)
        yield (
            [cell.replace(_CR_PLACEHOLDER, "\r") for cell in cells]
            if has_masked_cr
            else cells
        )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ascii_uppercase.index(letter) + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters = address.rstrip("0123456789")
    return int(address[len(letters) :]), _column_number(letters)


class _Workbook:
    """Reader for an XLSX package, including its shared strings and styles."""

    def __init__(self, content: bytes):
        self._package = zipfile.ZipFile(io.BytesIO(content))
        self._book = ElementTree.fromstring(self._package.read("xl/workbook.xml"))
        self._namespace = self._book.tag.removesuffix("workbook")
        self._strings = [
            self._text(item) for item in self._part("xl/sharedStrings.xml")
        ]
        self._date_styles = self._find_date_styles(self._part("xl/styles.xml"))
        settings = self._book.iterfind("{*}workbookPr")
        uses_1904_epoch = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def sheets(self) -> list[Sheet]:
        part_paths = {
            rel.attrib["Id"]: posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in self._part("xl/_rels/workbook.xml.rels")
        }
        sheets = []
        for sheet in self._book.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                key.rpartition("}")[2]: value for key, value in sheet.attrib.items()
            }
            rows = _non_empty_rows(self._rows(part_paths[attributes["id"]]))
            sheets.append(Sheet(attributes["name"], None, list(rows)))
        return sheets

    def _part(self, name: str) -> ElementTree.Element:
        if name not in self._package.namelist():
            return ElementTree.Element("absent")
        return ElementTree.fromstring(self._package.read(name))

    @staticmethod
    def _find_date_styles(styles: ElementTree.Element) -> set[str]:
        is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for num_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_LITERALS.sub("", num_format.get("formatCode", ""))
            is_date[num_format.get("numFmtId")] = bool(
                re.search("(?i)[ymdhs]", placeholders)
            )
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if is_date.get(style.get("numFmtId"))
        }

    def _text(self, element: ElementTree.Element) -> str:
        """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
        runs = [element, *element.findall(f"{self._namespace}r")]
        return "".join(run.findtext(f"{self._namespace}t", "") for run in runs)

    def _value(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self._namespace}v", "")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._namespace}is")))
        if cell_type == "s" and raw_value:
            return self._strings[int(raw_value)]
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            with suppress(ValueError, OverflowError):
                seconds = (float(raw_value) * 86_400 + 0.5) // 1
                return (self._day_zero + timedelta(seconds=seconds)).isoformat(" ")
        return raw_value

    def _rows(self, part: str) -> Iterator[NumberedRow]:
        row_tag, cell_tag, merge_tag = (
            self._namespace + tag for tag in ("row", "c", "mergeCell")
        )
        grid, row_no = defaultdict(dict), 0
        with self._package.open(part) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag == row_tag:
                    row_no, column = int(element.get("r", row_no + 1)), 0
                    for cell in element.findall(cell_tag):
                        letters = cell.get("r", "").rstrip("0123456789")
                        column = _column_number(letters) if letters else column + 1
                        grid[row_no][column] = self._value(cell)
                    element.clear()
                elif element.tag == merge_tag:
                    self._hide_merged(grid, element.attrib["ref"], last_row=row_no)
        for row_no in sorted(grid):
            values = grid.pop(row_no)
            yield row_no, [
                values.get(column, "") for column in range(1, max(values) + 1)
            ]

    @staticmethod
    def _hide_merged(
        grid: dict[int, dict[int, str]], cell_range: str, last_row: int
    ) -> None:
        corners = cell_range.split(":")
        (top, left), (bottom, right) = _parse_cell_address(
            corners[0]
        ), _parse_cell_address(corners[-1])
        for row_no in range(top, min(bottom, last_row) + 1):
            for column in grid.get(row_no, ()):
                if left <= column <= right and (row_no, column) != (top, left):
                    grid[row_no][column] = ""
