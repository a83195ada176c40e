"""Write the full mart to the store and query the stored tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.mart import facts, tables
from stallbook.mart.bundles import expand_bundles
from stallbook.mart.graph import Mart
from stallbook.operators.joins import union_all
from stallbook.schemas import EXPORT_SCHEMAS
from stallbook.session import run_concurrently
from stallbook.sources.ingest import SKIPPED_FILES
from stallbook.storage.csv_pages import write_csv_pages
from stallbook.storage.store import Transaction, Snapshot, Store, Table

FACT_INPUTS = (*EXPORT_SCHEMAS, "sku_master_sheet", "sku_mapping_sheet")
MART_INPUTS = (*FACT_INPUTS, "bundle_mapping_sheet", "target_sheet")
UNMATCHED_CSV = "unmatched_sku_csv"


def write_mart(
    store: Store, mart: Mart, skipped_files: DataFrame | None = None
) -> None:
    """Overwrite all nine tables. Exports are cleaned once, and downstream tables read that copy."""

    def write_facts(txn: Transaction) -> None:
        lines = txn.overwrite(tables.STORED_LINES, mart.stored_lines)
        expanded = expand_bundles(lines, mart.bundle_mapping, mart.sku_master)
        run_concurrently(
            txn.spark,
            lambda: txn.overwrite(tables.FACT_ORDER, facts.fact_order(lines)),
            lambda: txn.overwrite(tables.PRODUCT_EXPANDED, expanded, clustered=True),
            lambda: write_unmatched(txn, lines),
        )

    def write_unmatched(txn: Transaction, lines: DataFrame) -> None:
        txn.overwrite(tables.UNMATCHED_SKU, facts.unmatched_skus(lines))
        write_unmatched_csv(txn)

    small_tables = mart.sheets() | {
        tables.SOURCE_NOTES: facts.source_notes(mart.inputs)
    }
    if skipped_files is not None:
        small_tables[SKIPPED_FILES] = skipped_files
    with store.change() as txn:
        txn.forget(*tables.LEDGER_TABLES, SKIPPED_FILES)
        small_writes = (
            partial(txn.overwrite, *entry) for entry in small_tables.items()
        )
        run_concurrently(store.spark, partial(write_facts, txn), *small_writes)


def write_unmatched_csv(snapshot: Snapshot) -> None:
    """Export the stored unmatched SKUs as CSV under the store's root, for manual mapping."""
    write_csv_pages(
        snapshot.read(tables.UNMATCHED_SKU),
        "list_position",
        snapshot.root / UNMATCHED_CSV,
    )


def expand_with_stored_dimensions(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Expand sales lines using the stored bundle mapping and SKU master."""
    return expand_bundles(
        lines, snapshot.read(tables.BUNDLE_MAPPING), snapshot.read(tables.SKU_MASTER)
    )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return each mart table's row count, plus GMV, quantity and distinct orders for fact tables."""
    row_count = F.count("*").alias("row_count")
    fact_totals = [
        total(tables.GMV).alias("gmv"),
        total("quantity").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
    ]
    return union_all(
        snapshot.read(table).select(
            F.lit(table.name).alias("table_name"),
            row_count,
            *(fact_totals if table in tables.FACT_TABLES else []),
        )
        for table in tables.MART_TABLES
    )


def aggregate_line_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return the line count, distinct orders, quantity and GMV for each group of sales lines."""
    return lines.groupBy(*group_cols).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("orders"),
        total("quantity").alias("quantity"),
        total(tables.GMV).alias("gmv"),
    )


def summarize_tables(
    snapshot: Snapshot, selected_tables: Iterable[Table] = tables.REPORTING_TABLES
) -> DataFrame:
    """Return each table's row count and, if it has a `month` column, its latest month."""
    return union_all(
        snapshot.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            *([F.max("month").alias("last_month")] if "month" in table.columns else []),
        )
        for table in selected_tables
    )
