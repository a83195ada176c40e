"""Read the manually maintained dimension and margin sheets from their source files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.schemas import SHEET_SCHEMAS, InputSchemaError
from stallbook.sources import headers, layouts
from stallbook.sources.folder import list_single_file
from stallbook.sources.pages import read_pages
from stallbook.sources.routing import (
    DIMENSION_HINTS,
    find_sheet_candidates,
    sheet_dimension,
)
from stallbook.storage.scratch import materialize

# Maps each dimension to the input table that its file populates.
SHEET_TABLES = {
    "sku_master": "sku_master_sheet",
    "sku_mapping": "sku_mapping_sheet",
    "bundle_mapping": "bundle_mapping_sheet",
    "target_table": "target_sheet",
}
_MARGIN_COLUMNS = ("master_sku", "profit_margin")


def read_sheet_pages(
    files: DataFrame, dimensions: Iterable[str] = DIMENSION_HINTS
) -> DataFrame:
    """Read the pages of each dimension's first candidate file, ordered by path."""
    selected_files = (
        find_sheet_candidates(files)
        .filter(F.col("dimension").isin(*dimensions))
        .groupBy("dimension")
        .agg(F.min_by(F.struct(*files.columns), "source_path").alias("file"))
        .select("file.*")
    )
    return read_pages(selected_files).withColumn("dimension", sheet_dimension())


def extract_sheet_rows(pages: DataFrame, dimension: str) -> DataFrame:
    """Extract the rows of a dimension's first sheet, mapped to its input table's columns."""
    if dimension == "sku_master":
        header = headers.first_row_with_marker(layouts.MASTER_HEADER_MARKERS)
        positions = {
            field: headers.position_by_pattern("headers", pattern)
            for field, pattern in layouts.MASTER_HEADER_PATTERNS.items()
        }
    else:
        header = headers.first_row()
        header_aliases = layouts.TARGET_HEADERS if dimension == "target_table" else {}
        positions = {
            field: headers.position_by_name(
                "headers", F.lit([*header_aliases.get(field, [field])])
            )
            for field in SHEET_SCHEMAS[SHEET_TABLES[dimension]].names
            if field != "row_no"
        }
    first_sheet = pages.filter(
        (F.col("dimension") == dimension) & (F.col("sheet_no") == 1)
    )
    return headers.extract_data_rows(
        headers.with_header(first_sheet, header), positions
    )


def read_sheet(files: DataFrame, dimension: str) -> DataFrame:
    """Read one dimension's file, returning an empty DataFrame if there is none."""
    return extract_sheet_rows(read_sheet_pages(files, [dimension]), dimension)


def read_margins(spark: SparkSession, path: str) -> DataFrame:
    """Read margins from a CSV file, a workbook's first sheet or, for any other path, Parquet."""
    if not path.lower().endswith((".csv", ".xlsx", ".xls")):
        return to_margin_sheet(spark.read.parquet(path), path)
    pages = read_pages(list_single_file(spark, path)).filter(
        "sheet_no = 1 OR problem IS NOT NULL"
    )
    pages = materialize(
        headers.with_header(pages, headers.first_row_with_marker(_MARGIN_COLUMNS)),
        "margins",
    )
    problem, header_names = pages.select("problem", "headers").first() or (
        "empty",
        None,
    )
    if problem:
        raise InputSchemaError(f"{path} is {problem}")
    header_names = [header.lower() for header in header_names]
    positions = {
        name: F.lit(header_names.index(name) + 1)
        for name in _MARGIN_COLUMNS
        if name in header_names
    }
    return to_margin_sheet(headers.extract_data_rows(pages, positions), path)


def to_margin_sheet(df: DataFrame, source_name: str = "the margin sheet") -> DataFrame:
    """Select the margin columns as strings, generating `row_no` in stored order if it is absent."""
    column_names = {column.lower() for column in df.columns}
    if missing := [column for column in _MARGIN_COLUMNS if column not in column_names]:
        raise InputSchemaError(f"{source_name} has no column {' or '.join(missing)}")
    row_no = (
        F.col("row_no") if "row_no" in column_names else F.monotonically_increasing_id()
    )
    string_columns = (
        F.col(column).cast("string").alias(column) for column in _MARGIN_COLUMNS
    )
    return df.select(row_no.alias("row_no"), *string_columns)
