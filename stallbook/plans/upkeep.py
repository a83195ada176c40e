"""Jobs that update stored tables incrementally, without a full rebuild."""

from collections.abc import Iterator, Sequence
from datetime import date
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.functions.catalog import TEMU
from stallbook.functions.times import start_of_day
from stallbook.mart import dimensions, facts, tables
from stallbook.mart.build import FACT_INPUTS, MART_INPUTS, write_unmatched_csv
from stallbook.mart.graph import Mart
from stallbook.mart.tables import APPLIED_EXPORTS, STORED_LINES
from stallbook.operators.joins import union_all
from stallbook.plans.common import (
    DEFAULT_TODAY,
    load_validated_inputs,
    ensure_mart,
    open_store,
)
from stallbook.reports.publishing import publish_reports
from stallbook.schemas import EXPORT_SCHEMAS
from stallbook.session import run_concurrently
from stallbook.sources.ingest import find_files
from stallbook.sources.sheets import read_margins, read_sheet
from stallbook.sources.tables import InputTables
from stallbook.storage.scratch import materialize, create_scratch_folder
from stallbook.storage.store import Snapshot, Store, Table
from stallbook.upkeep import merges, refresh, restatement, sync
from stallbook.upkeep.margins import replace_margins

_LOAD_CUTOFFS = (date(2026, 1, 1), date(2026, 6, 1))
_MARGIN_SHEET = "unit_economics_sheet"


def _load_period_filters(cutoffs: Sequence[date]) -> Iterator[Column]:
    """Yield an `exported_at` filter for each load period before, between and after the cutoffs."""
    exported_at = F.col("exported_at")
    for start, end in pairwise([None, *cutoffs, None]):
        start_filter = exported_at >= start_of_day(start) if start else F.lit(True)
        yield start_filter & (exported_at < start_of_day(end)) if end else start_filter


def _run_incremental_loads(
    store: Store, mart: Mart, sheets: Sequence[Table], cutoffs: Sequence[date]
) -> list[Snapshot]:
    """Apply sheet updates, then load each period with new exports; return a snapshot per period.

    The last period is then replayed to demonstrate that loads are idempotent.
    """
    refresh.require_ledger(store, APPLIED_EXPORTS)
    with store.change() as txn:
        refresh.apply_sheet_updates(txn, mart.sheets(sheets))
    periods = list(_load_period_filters(cutoffs))
    pending_counts = (
        refresh.find_unapplied_exports(store, mart.inputs)
        .agg(*map(F.count_if, periods))
        .first()
    )
    snapshots = []
    for index in (*range(len(periods)), len(periods) - 1):
        if pending_counts[index] or not store.holds(STORED_LINES):
            exports = {
                feed: mart.inputs[feed].filter(periods[index])
                for feed in EXPORT_SCHEMAS
            }
            refresh.apply_load(
                store, exports, max(index, refresh.get_last_load_number(store)) + 1
            )
        snapshots.append(store.frozen())
    return snapshots


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = _LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally load the exports into the stored facts, splitting the loads at the cutoffs.

    Returns the order fact, with the loads that inserted and last updated each order. A later run
    skips periods without new exports and continues from the last load number.
    """
    mart = Mart(load_validated_inputs(spark, data_dir, FACT_INPUTS))
    store = open_store(spark, output_dir, "facts")
    _run_incremental_loads(
        store, mart, (tables.SKU_MASTER, tables.SKU_MAPPING), cutoffs
    )
    return store.read(refresh.TRACKED_ORDERS)


def incremental_full_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = _LOAD_CUTOFFS,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Incrementally refresh all nine mart tables from the exports, then publish the reports.

    Reports are written to `reports` in the mart's folder. Returns a summary of the expanded sales
    and unmatched listings after each load, followed by each report's control totals.
    """
    mart = Mart(load_validated_inputs(spark, data_dir, MART_INPUTS))
    store = open_store(spark, output_dir, "mart")
    snapshots = _run_incremental_loads(store, mart, tables.SHEET_TABLES, cutoffs)
    margins = (
        mart.unit_economics if mart.inputs.exists("unit_economics_sheet") else None
    )
    report_store = Store(spark, (store.root / "reports").path)
    control_totals, _ = run_concurrently(
        spark,
        lambda: publish_reports(store, report_store, today, margins=margins),
        lambda: write_unmatched_csv(store),
    )
    summaries = [
        (load_no, _summarize_mart(snapshot))
        for load_no, snapshot in enumerate(snapshots, start=1)
    ]
    summaries.append(
        (len(snapshots), control_totals.withColumnRenamed("report", "table_name"))
    )
    return union_all(
        df.select(F.lit(load_no).alias("load_no"), "*") for load_no, df in summaries
    )


def _summarize_mart(mart: Snapshot) -> DataFrame:
    def group_by_sku(table: Table, sku_col: str, *group_cols: str) -> GroupedData:
        table_name = F.lit(table.name).alias("table_name")
        return mart.read(table).groupBy(
            table_name, "platform", *group_cols, F.col(sku_col).alias("sku")
        )

    expanded = group_by_sku(tables.PRODUCT_EXPANDED, "master_sku", "month").agg(
        F.count("*").alias("row_count"),
        total("analysis_quantity").alias("quantity"),
        total(tables.GMV).alias("gmv"),
    )
    unmatched = group_by_sku(tables.UNMATCHED_SKU, "clean_platform_sku")
    return union_all([expanded, unmatched.agg(F.sum("row_count").alias("row_count"))])


def folder_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored mart with a folder of raw files and return sales per month and product.

    Only new and overwritten files are read, and data from deleted files is removed. The mart also
    stores `file_changes`, `skipped_files` and a CSV of the unmatched listings.
    """
    store = open_store(spark, output_dir, "mart")
    return sync.sync_mart(store, find_files(spark, data_dir))


def _write_if_absent(store: Store, product_lines: DataFrame) -> None:
    if not store.holds(STORED_LINES):
        with store.change() as txn:
            txn.overwrite(STORED_LINES, product_lines)


def month_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    platform: str = TEMU,
    month: str = "2026-03",
    uplift: Decimal = Decimal("1.2"),
) -> DataFrame:
    """Restate one platform's month with a different sales uplift; return sales before and after.

    If `output_dir` has no product fact yet, it is first written with the default uplift.
    """
    inputs = load_validated_inputs(spark, data_dir, FACT_INPUTS)
    store = open_store(spark, output_dir, "facts")
    _write_if_absent(store, Mart(inputs).stored_lines)
    recomputed = Mart(inputs, uplift).stored_month(platform, month)
    return restatement.restate_month(store, recomputed, platform, month)


def mapping_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current listing mapping to the stored product fact and return the changes.

    If `output_dir` has no product fact yet, it is first written using the mapping stored there, so
    for a new location the result shows the full effect of the mapping.
    """
    mart = Mart(load_validated_inputs(spark, data_dir, FACT_INPUTS))
    store = open_store(spark, output_dir, "facts")
    baseline_lines = facts.stored_lines(
        mart.lines, store.read(tables.SKU_MAPPING), mart.sku_master
    )
    _write_if_absent(store, baseline_lines)
    changes = restatement.restate_mapping(store, mart.sku_mapping, mart.sku_master)
    write_unmatched_csv(store)
    return changes.drop("old_flavor", "new_flavor")


def mapping_withdrawal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored mart's mapping with the one in the raw files and return the changes.

    A missing mapping file counts as an empty mapping. Exports are read only if the mart has to be
    built first.
    """
    store, _ = ensure_mart(
        spark, data_dir, output_dir or create_scratch_folder(spark, "mart")
    )
    mapping_sheet = read_sheet(find_files(spark, data_dir), "sku_mapping")
    return restatement.replace_mapping(store, dimensions.sku_mapping(mapping_sheet))


def store_margins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet: str | None = None,
) -> DataFrame:
    """Write product margins to the stored mart and return each product's quadrant before and after.

    `sheet` is a CSV file, workbook or Parquet table; defaults to the `unit_economics_sheet` input.
    """
    margins = (
        read_margins(spark, sheet)
        if sheet
        else InputTables(spark, data_dir)[_MARGIN_SHEET]
    )
    store, _ = ensure_mart(
        spark, data_dir, output_dir or create_scratch_folder(spark, "mart")
    )
    return replace_margins(store, margins)


def temu_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 1, 1),),
) -> DataFrame:
    """Upsert statements, load by load, into one row per order to avoid double-counting amounts."""
    mart = Mart(load_validated_inputs(spark, data_dir, ["temu_settlement"]))
    store = open_store(spark, output_dir, "temu-status")
    entries = materialize(mart.timed_entries.drop("listings"), "entries")
    for period_filter in _load_period_filters(cutoffs):
        merges.merge_temu_entries(store, entries.filter(period_filter))
    return merges.read_temu_status(store)


def amazon_transaction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 1, 1),),
) -> DataFrame:
    """Upsert Amazon exports, load by load, keeping each transaction from its latest file only."""
    settlement_df = load_validated_inputs(spark, data_dir, ["amazon_settlement"])[
        "amazon_settlement"
    ]
    store = open_store(spark, output_dir, "amazon-transactions")
    for period_filter in _load_period_filters(cutoffs):
        merges.merge_amazon_rows(store, settlement_df.filter(period_filter))
    return merges.amazon_transactions(store)
