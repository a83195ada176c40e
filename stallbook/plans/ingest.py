"""Jobs that ingest CSV files and workbooks.

`data_dir` contains either the `export_files` table, or the `raw_data/` and `config/`
directories.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.mart import build
from stallbook.mart.graph import Mart
from stallbook.mart.statements import SALES_UPLIFT
from stallbook.mart.tables import FACT_PRODUCT
from stallbook.operators.joins import union_all
from stallbook.plans.common import open_store
from stallbook.sources import feeds, layouts, routing, sheets
from stallbook.sources.ingest import SKIPPED_FILES, find_files, ingest_files
from stallbook.sources.pages import explode_page_rows, read_pages, find_unreadable_files
from stallbook.storage.scratch import materialize


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with the export type inferred from its name."""
    return routing.build_file_catalog(find_files(spark, data_dir))


def dimension_file_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file selected for each manually maintained sheet, with the candidate count."""
    return routing.pick_sheet_files(find_files(spark, data_dir))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all CSV files as arrays of cells, regardless of encoding or layout."""
    pages = read_pages(find_files(spark, data_dir).filter(routing.has_extension("csv")))
    return explode_page_rows(pages).select("source_path", "row_no", "encoding", "cells")


def workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the rows of every workbook sheet, recording unreadable files in `skipped_files`."""
    workbooks = find_files(spark, data_dir).filter(routing.has_extension("xlsx", "xls"))
    pages = materialize(read_pages(workbooks).drop("top"), "workbook-pages")
    _write_skipped_files(find_unreadable_files(pages), output_dir)
    return explode_page_rows(pages).drop("encoding")


def export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet, header row and headers detected for each export."""
    return feeds.feed_sheets(feeds.read_feed_pages(find_files(spark, data_dir))).select(
        "source_path", "feed", "sheet_name", "header_row", "headers"
    )


def export_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per feed: each header layout seen and its missing fields."""
    return feeds.summarize_layout_drift(
        feeds.read_feed_pages(find_files(spark, data_dir))
    )


def amazon_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Amazon exports into a common schema."""
    return feeds.read_feed(find_files(spark, data_dir), layouts.AMAZON_FEED)


def tiktok_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all TikTok exports, English or Chinese, into a common schema."""
    return feeds.read_feed(find_files(spark, data_dir), layouts.TIKTOK_FEED)


def temu_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Temu statements, settled or unsettled, into a common schema."""
    return feeds.read_feed(find_files(spark, data_dir), layouts.TEMU_FEED)


def order_info_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all Temu order lists, recording files that lack a key column in `skipped_files`."""
    feed = layouts.ORDER_INFO_FEED
    pages = materialize(
        feeds.read_feed_pages(find_files(spark, data_dir), [feed]), "order-info-pages"
    )
    _write_skipped_files(feeds.skipped_files(pages), output_dir)
    return feeds.extract_feed_rows(pages, feed).drop("feed")


def warehouse_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order and product sheets of all warehouse workbooks."""
    warehouse_feeds = (layouts.WAREHOUSE_ORDERS_FEED, layouts.WAREHOUSE_PRODUCTS_FEED)
    return feeds.extract_feed_rows(
        feeds.read_feed_pages(find_files(spark, data_dir), warehouse_feeds),
        *warehouse_feeds
    )


def sku_master_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product master file, skipping any title rows."""
    return sheets.read_sheet(find_files(spark, data_dir), "sku_master")


def target_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales targets file."""
    return sheets.read_sheet(find_files(spark, data_dir), "target_table")


def mapping_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the optional listing and bundle mappings, filling values a file omits with ''."""
    mapping_names = ("sku_mapping", "bundle_mapping")
    pages = materialize(
        sheets.read_sheet_pages(find_files(spark, data_dir), mapping_names),
        "mapping-pages",
    )
    mappings = union_all(
        sheets.extract_sheet_rows(pages, name)
        .fillna("")
        .withColumn("dimension", F.lit(name))
        for name in mapping_names
    )
    shared_columns = ["dimension", "row_no", "platform", "platform_sku", "erp_sku"]
    return mappings.select(
        *shared_columns,
        *(column for column in mappings.columns if column not in shared_columns)
    )


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that ingestion fully or partially skips, with the reason."""
    return ingest_files(find_files(spark, data_dir)).skipped_files


def build_mart_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uplift: Decimal = SALES_UPLIFT,
) -> DataFrame:
    """Write the mart and its `skipped_files` from raw files; return sales per month and product."""
    ingested = ingest_files(find_files(spark, data_dir))
    store = open_store(spark, output_dir, "mart")
    build.write_mart(store, Mart(ingested.tables, uplift), ingested.skipped_files)
    return build.aggregate_line_totals(
        store.read(FACT_PRODUCT), "platform", "month", "master_sku"
    )


def _write_skipped_files(skipped_df: DataFrame, output_dir: str | None) -> None:
    with open_store(
        skipped_df.sparkSession, output_dir, "ingest"
    ).change() as transaction:
        transaction.overwrite(SKIPPED_FILES, skipped_df)
