"""Helpers for building CSV and XLSX test files."""

import csv
import io
import random
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from stallbook.schemas import SHEET_SCHEMAS
from stallbook.sources import layouts
from tests.tables import write_table

Rows = Sequence[Sequence[str | None]]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def build_csv(rows: Rows, encoding: str = "utf-8") -> bytes:
    """Serialize rows to CSV bytes."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode(encoding)


def _build_sheet_xml(rows: Rows) -> str:
    def build_cell_xml(value: str | None) -> str:
        return (
            f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>' if value else "<c/>"
        )

    body = "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)
    return f"<sheetData>{body}</sheetData>"


def build_workbook(
    sheets: Mapping[str, Rows | str],
    shared_strings: str = "",
    styles: str = "",
    settings: str = "",
) -> bytes:
    """Build an XLSX workbook from named sheets (rows or raw XML), numbering parts in reverse."""
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets, strict=True))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in numbered_sheets
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Target="worksheets/{n}.xml"/>'
        for n, _ in numbered_sheets
    )
    parts = {
        "workbook.xml": f"<workbook {_SPREADSHEET_XMLNS} {_RELATIONSHIPS_XMLNS}>{settings}<sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    for number, name in numbered_sheets:
        body = (
            sheets[name]
            if isinstance(sheets[name], str)
            else _build_sheet_xml(sheets[name])
        )
        parts[f"worksheets/{number}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}>{body}</worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def build_export_file_rows(files: Mapping[str, bytes]) -> list[dict]:
    """Convert a mapping of paths to file contents into `export_files` rows."""
    return [
        {"source_path": path, "file_bytes": content} for path, content in files.items()
    ]


def write_export_files_table(input_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write the files as an `export_files` table under `input_dir` and return that directory."""
    write_table(
        input_dir / "export_files.parquet",
        "export_files",
        build_export_file_rows(files),
    )
    return str(input_dir)


def write_files(base_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write each file to disk under `base_dir` and return that directory."""
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content)
    return str(base_dir)


def export_tables_to_files(tables: dict[str, list[dict]]) -> dict[str, bytes]:
    """Export the tables in varied layouts and formats, updating each `source_path` in place."""
    rng, files = random.Random(5), {}
    for feed in layouts.FEEDS:
        rows_by_path = defaultdict(list)
        for row in sorted(tables[feed.table], key=lambda row: row["row_no"]):
            rows_by_path[row["source_path"]].append(row)
        # Amazon's header needs a marker column, or a repeated 'Order ID' row further down would be detected as the header.
        header_aliases = feed.headers | {"product_sales": ["product sales"]}
        for file_index, rows in enumerate(rows_by_path.values()):
            fields = rng.sample(list(feed.headers), len(feed.headers))
            sheet = [
                [
                    "line",
                    *(rng.choice(header_aliases[field]).upper() for field in fields),
                ]
            ]
            sheet += [
                [],
                *([str(row["row_no"]), *map(row.get, fields)] for row in rows),
            ]
            use_xlsx = feed.role == "warehouse" or file_index % 2
            path = f"raw_data/shop {file_index}/_{feed.name}.{'xlsx' if use_xlsx else 'csv'}"
            encoding = rng.choice(["utf-8", "utf-8-sig", "gb18030"])
            files[path] = (
                build_workbook({feed.name: sheet})
                if use_xlsx
                else build_csv(sheet, encoding)
            )
            for row in rows:
                row["source_path"] = path
    for name in SHEET_SCHEMAS.keys() - {"unit_economics_sheet"}:
        columns = SHEET_SCHEMAS[name].names
        header = [
            column.replace("item_", "").replace("target_m", "m") for column in columns
        ]
        rows = sorted(tables[name], key=lambda row: row["row_no"])
        files[f"config/{name}.csv"] = build_csv(
            [header, *(map(row.get, columns) for row in rows)]
        )
    return files


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zero bytes so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
