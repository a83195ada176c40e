"""Match Amazon refunds to their original sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import or_zero, ratio
from stallbook.functions.times import epoch_seconds, month_of
from stallbook.mart.marketplaces import REFUND, SALE
from stallbook.operators.joins import semi_join, union_all
from stallbook.operators.ordering import forward_fill
from stallbook.storage.scratch import materialize

_ORDER_ITEM_KEY = ("order_id", "clean_platform_sku")
_SECONDS_PER_DAY = 86_400


def compute_refund_rates(transactions: DataFrame) -> DataFrame:
    """Compute the refund rate and mean days to refund per product and month of sale.

    Each sale matches the first refund at or after it with the same order and platform SKU. Refund
    times are backfilled along the timeline, which avoids a many-to-many join of sales and refunds.
    """
    group_cols = ["master_sku", "month"]
    events = _aggregate_sale_refund_events(transactions)
    # Order by time descending; within the same second, refunds sort before sales.
    timeline = semi_join(
        events, events.filter("is_refund"), _ORDER_ITEM_KEY
    ).withColumns(
        {
            "position": F.expr("-2 * second - int(is_refund)"),
            "refunded_at": F.expr("if(is_refund, second, NULL)"),
        }
    )
    refunded_sales = (
        forward_fill(
            timeline, ["refunded_at"], within=_ORDER_ITEM_KEY, position="position"
        )
        .filter("NOT is_refund AND refunded_at IS NOT NULL")
        .selectExpr(
            *group_cols,
            "lines AS refunded",
            "lines * double(refunded_at - second) AS delays",
        )
    )
    sales = events.filter("NOT is_refund").selectExpr(*group_cols, "lines AS sold")
    refunded_lines = or_zero(F.sum("refunded"))
    return (
        union_all([sales, refunded_sales])
        .groupBy(*group_cols)
        .agg(
            F.sum("sold").alias("sold_lines"),
            refunded_lines.alias("refunded_lines"),
            ratio(refunded_lines, F.sum("sold")).alias("refund_rate"),
            ratio(F.sum("delays"), refunded_lines * _SECONDS_PER_DAY).alias(
                "mean_delay_days"
            ),
        )
    )


def _aggregate_sale_refund_events(transactions: DataFrame) -> DataFrame:
    """Count `lines` per sale or refund event so that duplicates collapse to one timeline row."""
    is_refund = F.col("transaction_type") == REFUND
    event_counts = (
        transactions.filter(F.col("transaction_type").isin(SALE, REFUND))
        .groupBy(
            *_ORDER_ITEM_KEY, "master_sku", "order_date", is_refund.alias("is_refund")
        )
        .agg(F.count("*").alias("lines"))
    )
    return (
        materialize(event_counts, "sales-and-refunds")
        .filter("order_date IS NOT NULL")
        .withColumns(
            {"month": month_of("order_date"), "second": epoch_seconds("order_date")}
        )
    )
