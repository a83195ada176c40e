"""Parse Temu statements with merged cells and aggregate net amounts per order and file."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import (
    to_amount,
    money,
    quantity,
    sum_columns,
    zero_small,
)
from stallbook.functions.catalog import clean_sku, settlement_status
from stallbook.functions.text import base_name, non_empty, join_sorted, strip
from stallbook.mart.tables import GMV, SALES_AMOUNTS
from stallbook.operators.ordering import forward_fill
from stallbook.schemas import ROW_ORDER, TEMU_MONEY_COLUMNS

# Statements show payouts, not prices; reported sales are net sales payouts times this factor.
SALES_UPLIFT = Decimal("1.25")
# Net amounts are computed separately for each file in which an order appears.
ENTRY_KEY = ("order_id", "source_path")

_LISTING_KEY = (*ENTRY_KEY, "platform_sku", "clean_platform_sku")


def forward_fill_order_ids(rows: DataFrame, block_name: str | None = None) -> DataFrame:
    """Add `order_id`, forward-filled within each file. Rows before the first ID stay null."""
    with_ids = rows.withColumn("order_id", non_empty(strip("po_order_id")))
    return forward_fill(
        with_ids, ["order_id"], ["source_path"], "row_no", block_name=block_name
    )


def parse_statement_lines(filled_rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse `forward_fill_order_ids` output into typed lines, dropping rows with no order ID."""
    return filled_rows.filter("order_id IS NOT NULL").select(
        *ROW_ORDER,
        "order_id",
        strip("platform_sku").alias("platform_sku"),
        clean_sku("platform_sku").alias("clean_platform_sku"),
        quantity("quantity").alias("quantity"),
        *(money(column).alias(column) for column in TEMU_MONEY_COLUMNS),
        *extra_columns,
    )


def with_net_amounts(totals: DataFrame, uplift: Decimal = SALES_UPLIFT) -> DataFrame:
    """Add net sales amounts and settlement status to payout and reversal totals per order and file.

    Reversals are exported with either sign, so the absolute value of their sum is subtracted.
    """
    sales = F.expr("sales_payout - abs(sales_reversal)") * F.lit(uplift)
    shipping = F.expr("shipping_payout - abs(shipping_reversal)")
    return totals.withColumns(
        {
            "gmv_product": zero_small(to_amount(sales)),
            "shipping_revenue": zero_small(to_amount(shipping)),
            "settlement_status": settlement_status("source_path"),
        }
    ).withColumn(GMV, zero_small(to_amount(F.expr("gmv_product + shipping_revenue"))))


def aggregate_net_entries(
    lines: DataFrame, uplift: Decimal = SALES_UPLIFT, block: str | None = None
) -> DataFrame:
    """Aggregate lines to one row per file and order, with net amounts and a `listings` array.

    Lines are summed per listing first, so the array size depends on an order's distinct listings
    rather than its line count. The sums are repartitioned by `order_id`, the join key for
    shipments. If `block` names the forward-fill block column, lines are pre-aggregated per block
    within their existing partitions, which avoids a shuffle.
    """
    if block:
        listings = _sum_by_listing(
            _sum_by_listing(lines, block).repartition("order_id")
        )
    else:
        listings = _sum_by_listing(lines).repartition("order_id")
    listing = F.struct("platform_sku", "clean_platform_sku", "quantity")
    entries = listings.groupBy(*ENTRY_KEY).agg(
        *sum_columns("quantity", *TEMU_MONEY_COLUMNS),
        F.collect_list(listing).alias("listings"),
    )
    return with_net_amounts(entries, uplift).select(
        "source_path",
        "order_id",
        _format_sku_list("platform_sku"),
        _format_sku_list("clean_platform_sku"),
        "quantity",
        *SALES_AMOUNTS,
        "settlement_status",
        base_name("source_path").alias("source_file"),
        "listings",
    )


def _sum_by_listing(lines: DataFrame, *extra_keys: str) -> DataFrame:
    return lines.groupBy(*_LISTING_KEY, *extra_keys).agg(
        *sum_columns("quantity", *TEMU_MONEY_COLUMNS)
    )


def _format_sku_list(field: str) -> Column:
    skus = F.array_except(f"listings.{field}", F.lit(["", "nan"]))
    return join_sorted(skus, " + ").alias(field)
