"""Structured Streaming jobs that read the input tables as Parquet file streams.

Each job processes the files added since its last run with the same `output_dir`, in micro-batches
of at most `files_per_batch` files per table, and returns its output table. To run one continuously,
start its writer from `stallbook.streaming` with a processing-time trigger.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stallbook.mart.build import aggregate_line_totals
from stallbook.mart.graph import Mart
from stallbook.mart.marketplaces import build_direct_lines
from stallbook.mart.tables import FACT_ORDER
from stallbook.schemas import TEMU_MONEY_COLUMNS
from stallbook.sources.tables import InputTables
from stallbook.storage.scratch import create_scratch_folder
from stallbook.storage.store import Store
from stallbook.streaming import files, lines, temu
from stallbook.streaming.sink import run_available_now

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
_FILES_PER_BATCH = 1000


def _read_line_stream(inputs: InputTables, files_per_batch: int) -> DataFrame:
    return build_direct_lines(
        inputs.stream("amazon_settlement", files_per_batch),
        inputs.stream("tiktok_orders", files_per_batch),
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each new Amazon and TikTok file once, and return the stored totals per file.

    Files arrive as rows of `export_files`. A folder of raw files is rejected; use `folder_sync`.
    """
    output_dir = output_dir or create_scratch_folder(spark, "landed-lines")
    file_stream = InputTables(spark, data_dir).stream("export_files", files_per_batch)
    run_available_now(files.file_lines_writer(file_stream, output_dir))
    return aggregate_line_totals(
        Store(spark, output_dir).read(files.LANDED_LINES), "source_path", "platform"
    )


def stream_fact_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Maintain Amazon and TikTok orders, updating existing ones for refunds and late lines."""
    output_dir = output_dir or create_scratch_folder(spark, "live-orders")
    line_stream = _read_line_stream(InputTables(spark, data_dir), files_per_batch)
    run_available_now(lines.order_fact_writer(line_stream, output_dir))
    return Store(spark, output_dir).read(FACT_ORDER)


def stream_daily_sku_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Maintain Amazon and TikTok daily sales per product, accepting arbitrarily late lines."""
    output_dir = output_dir or create_scratch_folder(spark, "live-sales")
    inputs = InputTables(spark, data_dir)
    line_stream = Mart(inputs).with_products(_read_line_stream(inputs, files_per_batch))
    run_available_now(lines.daily_sales_writer(line_stream, output_dir))
    return Store(spark, output_dir).read(lines.DAILY_SKU_SALES).drop("month")


def stream_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate Amazon and TikTok sales lines across exports, storing the first occurrence."""
    output_dir = output_dir or create_scratch_folder(spark, "distinct-lines")
    line_stream = _read_line_stream(InputTables(spark, data_dir), files_per_batch)
    run_available_now(lines.distinct_lines_writer(line_stream, output_dir))
    return Store(spark, output_dir).read(lines.DISTINCT_LINES).drop("month")


def stream_temu_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the net settlement amount per Temu statement and order.

    A statement's rows must not arrive out of order across batches, so by default all pending files
    form one batch. Set `files_per_batch` only if the Parquet files were written in row order.
    """
    output_dir = output_dir or create_scratch_folder(spark, "live-statements")
    settlement_stream = InputTables(spark, data_dir).stream(
        "temu_settlement", files_per_batch
    )
    run_available_now(temu.settlement_writer(settlement_stream, output_dir))
    return (
        Store(spark, output_dir)
        .read(temu.NETTED_ORDERS)
        .drop(*TEMU_MONEY_COLUMNS, "export_month")
    )


def stream_warehouse_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = _FILES_PER_BATCH,
    max_gap_days: int = 45,
) -> DataFrame:
    """Join Temu orders to warehouse orders as soon as both have been exported."""
    output_dir = output_dir or create_scratch_folder(spark, "warehouse-matches")
    inputs = InputTables(spark, data_dir)
    writer = temu.warehouse_match_writer(
        inputs.stream("temu_order_info", files_per_batch),
        inputs.stream("warehouse_orders", files_per_batch),
        output_dir,
        timedelta(days=max_gap_days),
    )
    run_available_now(writer)
    return Store(spark, output_dir).read(temu.WAREHOUSE_MATCHES).drop("month")
