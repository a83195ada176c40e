"""Jobs that audit how the exports were parsed and report data quality issues in the mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.audits import cells, money, shipments, skus, timing
from stallbook.functions.catalog import TEMU
from stallbook.mart.bridge import with_batch_progress
from stallbook.mart.graph import Mart
from stallbook.operators.joins import union_all
from stallbook.operators.sizing import repartition_if_small
from stallbook.plans.common import DEFAULT_TODAY, load_validated_inputs, open_store
from stallbook.sources.tables import InputTables


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw amount and quantity with its parsed numeric value."""
    return cells.profile_amount_values(InputTables(spark, data_dir))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw order timestamp with its parsed wall-clock time and month."""
    return cells.profile_time_values(InputTables(spark, data_dir))


def normalize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw state value with its normalized state code."""
    return cells.profile_state_values(InputTables(spark, data_dir))


def clean_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw listing and item SKU with the normalized form used for matching."""
    return cells.profile_sku_values(InputTables(spark, data_dir))


def bad_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the dropped rows and defaulted values."""
    inputs = load_validated_inputs(spark, data_dir, cells.MONEY_COLUMNS)
    store = open_store(spark, output_dir, "quarantine")
    with store.change() as transaction:
        transaction.overwrite(cells.QUARANTINE, cells.find_invalid_values(inputs))
    return store.read(cells.QUARANTINE)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales in the exports against each fact table, per platform and month."""
    mart = Mart.read(spark, data_dir)
    temu_entries = mart.statement_entries.withColumn("platform", F.lit(TEMU))
    source_lines = union_all([mart.amazon_lines, mart.tiktok_lines, temu_entries])
    return money.reconcile_facts(source_lines, mart.sales_facts(mart.fact_product))


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate sales from other files, with the double-counted amounts."""
    return money.find_overlapping_exports(Mart.read(spark, data_dir).fact_product)


def amazon_payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales to the payout of each Amazon settlement, reporting unbalanced rows."""
    return money.reconcile_amazon_payouts(
        repartition_if_small(InputTables(spark, data_dir)["amazon_settlement"])
    )


def sku_not_in_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sold SKUs that are missing from the product master, with their sales."""
    mart = Mart.read(spark, data_dir)
    return skus.summarize_unknown_skus(mart.fact_product, mart.sku_master)


def sku_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three fuzzy matches from the product master for each unknown SKU."""
    mart = Mart.read(spark, data_dir)
    unknown_skus = skus.summarize_unknown_skus(mart.fact_product, mart.sku_master)
    return skus.suggest_matches(unknown_skus, mart.sku_master)


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping rows silently overridden by an earlier row, with their listing's sales."""
    mart = Mart.read(spark, data_dir)
    return skus.find_mapping_conflicts(mart.lines, mart.inputs["sku_mapping_sheet"])


def bridge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each Temu order can be traced to its items, with the associated amounts."""
    mart = Mart.read(spark, data_dir)
    batches = with_batch_progress(mart.order_batches, mart.warehouse_lines)
    return shipments.compute_shipment_coverage(mart.statement_entries, batches)


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of Temu orders that were packed together and therefore share items."""
    mart = Mart.read(spark, data_dir)
    return shipments.find_linked_order_groups(mart.order_batches, mart.warehouse_links)


def month_close_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how later exports changed each month's sales, to show when a month is final."""
    mart = Mart.read(spark, data_dir)
    return timing.compute_month_close_progress(mart.fact_product, mart.inputs)


def temu_unsettled_aging(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Build an aging report of Temu sales that are reported but not yet settled."""
    return timing.compute_unsettled_aging(
        Mart.read(spark, data_dir).timed_entries, today
    )
