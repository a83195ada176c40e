"""Jobs that compute, write and open the mart tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.mart import build, facts
from stallbook.mart.graph import Mart
from stallbook.mart.statements import SALES_UPLIFT
from stallbook.mart.tables import LINE_SCHEMA, UNMATCHED_SKU
from stallbook.operators.joins import union_all
from stallbook.plans.common import load_validated_inputs, ensure_mart, open_store
from stallbook.schemas import ROW_ORDER
from stallbook.sources.tables import InputTables
from stallbook.storage.scratch import create_scratch_folder


def sku_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product master deduplicated by SKU, with families and categories filled in."""
    return Mart.read(spark, data_dir).sku_master


def sku_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective mapping entry for each platform and normalized SKU."""
    return Mart.read(spark, data_dir).sku_mapping


def bundle_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundle mapping, prepared for joining to sales lines."""
    return Mart.read(spark, data_dir).bundle_mapping


def target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales targets with normalized months, channel names and amounts."""
    return Mart.read(spark, data_dir).target_table


def amazon_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Amazon sales lines with their product attributes and source export row."""
    mart = Mart.read(spark, data_dir)
    return mart.with_products(mart.amazon_lines).select(*LINE_SCHEMA.names, *ROW_ORDER)


def tiktok_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TikTok sales lines with their product attributes and source export row."""
    mart = Mart.read(spark, data_dir)
    return mart.with_products(mart.tiktok_lines).select(*LINE_SCHEMA.names, *ROW_ORDER)


def temu_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Temu sales lines, allocating each statement's net amount per order to its items."""
    mart = Mart.read(spark, data_dir)
    return mart.with_products(mart.temu_lines).select(*LINE_SCHEMA.names, "source_path")


def fact_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines of all three marketplaces."""
    return Mart.read(spark, data_dir).fact_product


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per marketplace order, with its date, state, totals and source files."""
    return Mart.read(spark, data_dir).fact_order


def product_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with bundles exploded into their components."""
    return Mart.read(spark, data_dir).product_expanded


def source_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineage notes: the source files and business rule for each area of the mart."""
    return facts.source_notes(InputTables(spark, data_dir))


def unmatched_sku(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of listings with no matching item SKU, and export it as CSV."""
    mart = Mart(load_validated_inputs(spark, data_dir, build.FACT_INPUTS))
    store = open_store(spark, output_dir, "unmatched")
    with store.change() as transaction:
        transaction.overwrite(UNMATCHED_SKU, facts.unmatched_skus(mart.fact_product))
    build.write_unmatched_csv(store)
    return store.read(UNMATCHED_SKU)


def build_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uplift: Decimal = SALES_UPLIFT,
) -> DataFrame:
    """Rebuild and write all nine mart tables, and return their control totals."""
    mart = Mart(load_validated_inputs(spark, data_dir, build.MART_INPUTS), uplift)
    store = open_store(spark, output_dir, "mart")
    build.write_mart(store, mart)
    return build.compute_control_totals(store)


def open_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, openings: int = 2
) -> DataFrame:
    """Open the mart, building it if needed, and summarize the tables available to reports.

    The mart is then reopened from storage alone, to show that later readers see the same data.
    """
    mart_dir = output_dir or create_scratch_folder(spark, "mart")

    def open_and_summarize(opening_number: int) -> DataFrame:
        store, was_built = ensure_mart(spark, data_dir, mart_dir)
        return build.summarize_tables(store).select(
            F.lit(opening_number).alias("opening"),
            "table_name",
            F.lit(was_built).alias("built"),
            "row_count",
            "last_month",
        )

    return union_all(map(open_and_summarize, range(1, openings + 1)))
