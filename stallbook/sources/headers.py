"""Detect the header in a page's `top` rows and extract the data rows by column position.

A header is a struct of `row_no` (the last row it occupies) and `cells`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.columns import ColumnOrName
from stallbook.functions.text import non_empty, trim
from stallbook.sources.pages import HEADER_SEARCH_ROWS


def first_row() -> Column:
    """Return the sheet's first non-empty row."""
    return F.get("top", 0)


def first_row_with_marker(markers: Sequence[str]) -> Column:
    """Return the first `top` row with a cell matching a lowercase marker, or else the first row."""

    def is_header_row(row: Column) -> Column:
        has_marker = F.exists(
            row["cells"], lambda cell: F.lower(trim(cell)).isin(*markers)
        )
        return (row["row_no"] <= HEADER_SEARCH_ROWS) & has_marker

    return F.coalesce(F.get(F.filter("top", is_header_row), 0), first_row())


def two_row_header() -> Column:
    """Combine rows 1 and 2 into one header, forward-filling row 1 titles across blank cells."""
    titles = _trimmed_row_cells(1)
    subtitles = _trimmed_row_cells(2)

    def build_column_name(subtitle: Column, index: Column) -> Column:
        candidate_titles = F.array_remove(F.slice(titles, 1, index + 1), "")
        return F.concat_ws(" ", F.try_element_at(candidate_titles, F.lit(-1)), subtitle)

    padded = F.zip_with(titles, subtitles, lambda _, subtitle: subtitle)
    return F.struct(
        F.lit(2).cast("long").alias("row_no"),
        F.transform(padded, build_column_name).alias("cells"),
    )


def _trimmed_row_cells(row_no: int) -> Column:
    row = F.get(F.filter("top", lambda row: row["row_no"] == row_no), 0)
    return F.coalesce(F.transform(row["cells"], trim), F.array())


def with_header(pages: DataFrame, header: Column) -> DataFrame:
    """Add the `header_row` number and trimmed `headers` to each page, and drop `top`."""
    return (
        pages.withColumn("header", header)
        .withColumns(
            {
                "header_row": F.col("header.row_no"),
                "headers": F.transform("header.cells", trim),
            }
        )
        .drop("header", "top")
    )


def position_by_name(headers: ColumnOrName, names: Column) -> Column:
    """Return the 1-based position in `headers` of the first of `names` that is present, or null."""
    positions = F.transform(names, lambda name: F.array_position(headers, name))
    return F.get(F.array_remove(positions, 0), 0).cast("int")


def position_by_pattern(headers: ColumnOrName, pattern: str) -> Column:
    """Return the 1-based position of the first full, case-insensitive header match, or null."""
    matches = F.transform(
        headers, lambda header: header.rlike(rf"(?is)^(?:{pattern})\z")
    )
    return F.nullifzero(F.array_position(matches, True)).cast("int")


def extract_data_rows(
    pages: DataFrame, positions: Mapping[str, Column], *keep_cols: str
) -> DataFrame:
    """Explode the rows below the header, with a column per field. Empty or missing cells are null."""
    return (
        pages.select(
            *keep_cols,
            "header_row",
            "rows",
            *(pos.alias(f) for f, pos in positions.items()),
        )
        .select("*", F.inline_outer("rows"))
        .filter("row_no > header_row")
        .select(
            *keep_cols,
            "row_no",
            *(
                non_empty(F.try_element_at("cells", field)).alias(field)
                for field in positions
            ),
        )
    )
