"""Jobs that analyse sales over time, by product and by order."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import (
    baskets,
    estimates,
    nested_bundles,
    products,
    refunds,
    targets,
)
from stallbook.mart.build import FACT_INPUTS
from stallbook.mart.graph import Mart
from stallbook.plans.common import load_validated_inputs, open_store
from stallbook.session import run_concurrently
from stallbook.storage.scratch import materialize


def monthly_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's monthly sales with its target, with growth and year-to-date totals."""
    mart = Mart.read(spark, data_dir)
    return targets.compute_monthly_attainment(mart.fact_order, mart.target_table)


def daily_target_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marketplace's daily pacing against its monthly target."""
    mart = Mart.read(spark, data_dir)
    return targets.compute_daily_pacing(mart.fact_order, mart.target_table)


def daily_gmv_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per marketplace, flagging possible promotions or missing exports."""
    return targets.flag_daily_anomalies(Mart.read(spark, data_dir).fact_order)


def product_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by product, family and category, with one column per marketplace."""
    return products.rollup_product_hierarchy(Mart.read(spark, data_dir).fact_product)


def bundle_revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per product, allocating bundle revenue so that it is counted once."""
    return products.aggregate_allocated_sales(
        Mart.read(spark, data_dir).product_allocated
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by share of marketplace sales: top sellers (A), mid (B), long tail (C)."""
    return products.assign_abc_classes(Mart.read(spark, data_dir).product_allocated)


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate profit per marketplace and month, and report the sales covered by margin data."""
    mart = Mart.read(spark, data_dir)
    sales = products.aggregate_allocated_sales(mart.product_allocated)
    return products.compute_monthly_profit(sales, mart.unit_economics)


def tiktok_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product family's discount from list price on TikTok, and who funds it."""
    mart = Mart.read(spark, data_dir)
    return products.compute_discount_depth(mart.with_products(mart.tiktok_lines))


def amazon_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Amazon refund rate and time to refund per product and month of sale."""
    return refunds.compute_refund_rates(Mart.read(spark, data_dir).amazon_transactions)


def nested_bundle_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per item, both standalone and inside bundles at any nesting depth."""
    mart = Mart.read(spark, data_dir)
    units_sold, bundle_components = run_concurrently(
        spark,
        lambda: materialize(
            nested_bundles.compute_units_sold(mart.fact_product), "units-sold"
        ),
        lambda: nested_bundles.flatten_bundles(mart.bundle_mapping),
    )
    return nested_bundles.compute_item_demand(units_sold, bundle_components)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four products frequently ordered together, as bundle candidates."""
    return baskets.find_frequent_itemsets(Mart.read(spark, data_dir).fact_product)


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order sketches per product and month, and estimate distinct orders for all rollups."""
    mart = Mart(
        load_validated_inputs(spark, data_dir, [*FACT_INPUTS, "bundle_mapping_sheet"])
    )
    store = open_store(spark, output_dir, "sketches")
    with store.change() as transaction:
        transaction.overwrite(
            estimates.ORDER_SKETCHES,
            estimates.build_order_sketches(mart.product_expanded),
        )
    return estimates.estimate_distinct_orders(store.read(estimates.ORDER_SKETCHES))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value quantiles per marketplace and month."""
    return estimates.compute_order_value_quantiles(
        Mart.read(spark, data_dir).fact_order
    )
