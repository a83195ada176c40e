"""Parse Amazon and TikTok exports, which have one row per sales line.

All transformations are stateless and shuffle-free, so they support both batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, money, quantity
from stallbook.functions.catalog import AMAZON, TIKTOK, clean_sku
from stallbook.functions.columns import reusable
from stallbook.functions.states import state_code
from stallbook.functions.text import (
    base_name,
    is_blank,
    or_empty,
    strip,
    full_match_pattern,
)
from stallbook.functions.times import wall_clock
from stallbook.mart.tables import GMV
from stallbook.schemas import ROW_ORDER

# Amazon transaction types for sales and refunds.
SALE, REFUND = "Order", "Refund"


@reusable
def is_amazon_header() -> Column:
    """Match header rows repeated within the Amazon data."""
    return or_empty("order_id").rlike("(?i)" + full_match_pattern("order id"))


@reusable
def is_amazon_order() -> Column:
    """Match Amazon rows that belong to an order, excluding fees, transfers and headers."""
    return ~is_blank("order_id") & ~is_amazon_header()


@reusable
def is_tiktok_order() -> Column:
    """Match TikTok rows that belong to an order, excluding headers and field descriptions."""
    return ~(
        is_blank("order_id")
        | F.col("order_id").rlike("(?i)platform unique|order id")
        | or_empty("seller_sku").rlike("(?i)seller sku input by the seller")
    )


def amazon_lines(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse Amazon order rows into typed sales lines, plus any `extra_columns`.

    Refunds and duplicates are kept. Rebates are exported as negatives, so they are added to sales.
    """
    zero_amount = to_amount(F.lit(0))
    lines = rows.filter(is_amazon_order()).select(
        *_common_sale_columns(AMAZON, time="date_time", state="order_state", sku="sku"),
        to_amount(money("product_sales") + money("promotional_rebates")).alias(
            "gmv_product"
        ),
        money("shipping_credits").alias("shipping_revenue"),
        zero_amount.alias("platform_discount"),
        zero_amount.alias("seller_discount"),
        *extra_columns,
    )
    return _with_gmv(lines)


def tiktok_lines(rows: DataFrame) -> DataFrame:
    """Parse TikTok order rows into typed sales lines, with discounts and sales net of discounts."""
    lines = rows.filter(is_tiktok_order()).select(
        *_common_sale_columns(
            TIKTOK, time="created_time", state="recipient_state", sku="seller_sku"
        ),
        money("subtotal_after_discount").alias("gmv_product"),
        money("shipping_after_discount").alias("shipping_revenue"),
        money("platform_discount").alias("platform_discount"),
        money("seller_discount").alias("seller_discount"),
    )
    return _with_gmv(lines)


def build_direct_lines(amazon_rows: DataFrame, tiktok_rows: DataFrame) -> DataFrame:
    """Return the union of Amazon and TikTok sales lines."""
    return amazon_lines(amazon_rows).unionByName(tiktok_lines(tiktok_rows))


def _common_sale_columns(
    platform: str, *, time: str, state: str, sku: str
) -> list[Column | str]:
    """Return the columns common to both marketplaces, which list items by the seller's ERP SKU."""
    normalized_sku = clean_sku(sku)
    return [
        F.lit(platform).alias("platform"),
        strip("order_id").alias("order_id"),
        wall_clock(time).alias("order_date"),
        state_code(state).alias("state"),
        strip(sku).alias("platform_sku"),
        normalized_sku.alias("clean_platform_sku"),
        normalized_sku.alias("erp_sku"),
        quantity("quantity").alias("quantity"),
        F.lit("").alias("settlement_status"),
        base_name("source_path").alias("source_file"),
        *ROW_ORDER,
    ]


def _with_gmv(lines: DataFrame) -> DataFrame:
    return lines.withColumn(GMV, to_amount(F.expr("gmv_product + shipping_revenue")))
