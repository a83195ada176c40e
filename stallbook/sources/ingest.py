"""Ingest a folder's files into the mart's input tables, decoding each file once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import anti_join, union_all
from stallbook.schemas import schema
from stallbook.session import run_concurrently
from stallbook.sources import feeds, routing, sheets
from stallbook.sources.folder import list_folder
from stallbook.sources.layouts import FEEDS
from stallbook.sources.pages import find_unreadable_files
from stallbook.sources.tables import InputTables
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Table

SKIPPED_FILES = Table("skipped_files", schema("source_path", "reason"))


@dataclass(frozen=True)
class IngestResult:
    """The input tables ingested from a folder, and the files that were skipped."""

    tables: dict[str, DataFrame]
    skipped_files: DataFrame


def find_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `export_files` table if `data_dir` has one, otherwise list the folder's files."""
    inputs = InputTables(spark, data_dir)
    return (
        inputs["export_files"]
        if inputs.exists("export_files")
        else list_folder(spark, data_dir)
    )


def ingest_files(files: DataFrame) -> IngestResult:
    """Route, decode and conform all files. Unusable files are reported without failing the job."""
    export_pages, sheet_pages = run_concurrently(
        files.sparkSession,
        lambda: materialize(
            feeds.read_feed_pages(files), "export-pages", partition_by=["feed"]
        ),
        lambda: materialize(sheets.read_sheet_pages(files), "sheet-pages"),
    )
    tables = {
        feed.table: feeds.extract_feed_rows(export_pages, feed).drop("feed")
        for feed in FEEDS
    }
    for dimension, table in sheets.SHEET_TABLES.items():
        tables[table] = sheets.extract_sheet_rows(sheet_pages, dimension)
    skipped = [
        feeds.skipped_files(export_pages),
        find_unreadable_files(sheet_pages),
        anti_join(_find_unrouted_files(files), sheet_pages, ["source_path"]),
    ]
    return IngestResult(tables, union_all(skipped))


def _find_unrouted_files(files: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("role") == routing.UNKNOWN, "name matches no kind of export")
        .when(
            F.isnotnull(routing.sheet_dimension()),
            "another file was picked for this sheet",
        )
        .otherwise("not an export or sheet")
    )
    return (
        files.select("source_path", routing.export_role().alias("role"))
        .filter(F.col("role").isin(routing.UNKNOWN, routing.IGNORED))
        .select("source_path", reason.alias("reason"))
    )
