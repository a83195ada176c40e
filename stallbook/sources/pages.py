"""Read files as pages: chunks of rows that each include the first rows of their sheet (`top`).

This lets Spark detect a page's header and select its columns without joining rows back to their
file. Ingestion therefore decodes each file once, needs no shuffle and also supports streaming.
"""

import io
import sys
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import batched, chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.operators.sizing import repartition_if_small
from stallbook.sources import decoding
from stallbook.sources.decoding import Sheet, UnreadableFileError, read_sheets
from stallbook.sources.folder import open_file

# Number of rows at the top of a sheet to search for the header.
HEADER_SEARCH_ROWS = 20
_ROWS_PER_PAGE = 2000

_ROWS_TYPE = pa.list_(
    pa.struct([("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])
)
_PAGE_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("exported_at", pa.timestamp("us")),
        ("problem", pa.string()),
        ("encoding", pa.string()),
        ("sheet_names", pa.list_(pa.string())),
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("first_page", pa.bool_()),
        ("top", _ROWS_TYPE),
        ("rows", _ROWS_TYPE),
    ]
)

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_pages(files: DataFrame) -> DataFrame:
    """Decode all sheets into pages. An empty or unreadable file yields one page with `problem` set.

    `files` must have either a `file_bytes` column or the `folder` column from `list_folder`.
    """
    content_col = "file_bytes" if "file_bytes" in files.columns else "folder"
    if content_col == "file_bytes" and not files.isStreaming:
        files = repartition_if_small(files)
    return files.select("source_path", "exported_at", content_col).mapInArrow(
        _decode_files, from_arrow_schema(_PAGE_SCHEMA, prefer_timestamp_ntz=True)
    )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode files one at a time, flushing buffered pages once they reach `_ROWS_PER_PAGE` rows."""
    files = (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
    pages, buffered_rows = [], 0
    for page in chain.from_iterable(map(_read_file_pages, files)):
        pages.append(page)
        buffered_rows += 1 + len(page.get("rows", ()))
        if buffered_rows >= _ROWS_PER_PAGE:
            yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
            pages, buffered_rows = [], 0
    if pages:
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _read_file_pages(listed: dict) -> Iterator[dict]:
    path = listed["source_path"]
    metadata = {
        "source_path": path,
        "exported_at": listed["exported_at"],
        "first_page": True,
    }
    with ExitStack() as stack:
        try:
            sheets = read_sheets(path, stack.enter_context(_open(listed)))
        except (UnreadableFileError, FileNotFoundError, PermissionError) as error:
            yield metadata | {"problem": f"unreadable ({error})"}
        else:
            yield from (metadata | page for page in _paginate(sheets))


def _open(listed: dict) -> BinaryIO:
    if "folder" in listed:
        return open_file(listed["folder"], listed["source_path"])
    return io.BytesIO(listed["file_bytes"])


def _paginate(sheets: list[Sheet]) -> Iterator[dict]:
    sheet_names = [sheet.name for sheet in sheets if sheet.name is not None]
    top_rows_by_sheet = {}
    for sheet_no, sheet in enumerate(sheets, start=1):
        for page_no, rows in enumerate(batched(sheet.rows, _ROWS_PER_PAGE)):
            yield {
                "encoding": sheet.encoding,
                "sheet_names": sheet_names,
                "sheet_no": sheet_no,
                "sheet_name": sheet.name,
                "first_page": page_no == 0,
                "top": top_rows_by_sheet.setdefault(
                    sheet_no, rows[:HEADER_SEARCH_ROWS]
                ),
                "rows": rows,
            }
    if not top_rows_by_sheet:
        yield {"problem": "empty"}


def explode_page_rows(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per non-empty source row, with its `row_no` and `cells`."""
    return pages.select(
        "source_path", "encoding", "sheet_no", "sheet_name", F.inline("rows")
    )


def find_unreadable_files(pages: DataFrame) -> DataFrame:
    """Return the files that were empty or unreadable, with the reason."""
    return pages.where("problem IS NOT NULL").selectExpr(
        "source_path", "problem AS reason"
    )
