"""The overview page: sales and orders against target, in total and per marketplace."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.amounts import or_zero, ratio, total, sum_columns
from stallbook.functions.catalog import PLATFORMS, platform_sort_order
from stallbook.mart.tables import GMV
from stallbook.reports.selection import active_month
from stallbook.schemas import constant_table

_METRIC_COLUMNS = (
    "platform",
    "month",
    "gmv",
    "orders",
    "aov",
    "target_gmv",
    "achievement",
)


def monthly_sales(fact_order: DataFrame) -> DataFrame:
    """Aggregate sales and orders per platform and month, including the null month.

    The result is small: only a few rows per calendar month.
    """
    return fact_order.groupBy("platform", "month").agg(
        total(GMV).alias("gmv"), F.count("*").alias("orders")
    )


def with_targets(
    sales: DataFrame, targets: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add `target_gmv`: the sum of the targets matching on `join_keys`, or 0 if none match."""
    target_totals = targets.groupBy(*join_keys).agg(*sum_columns("target_gmv"))
    return sales.join(target_totals, join_keys, "left").withColumn(
        "target_gmv", or_zero("target_gmv")
    )


def progress_fraction(achievement_col: str) -> Column:
    """Clamp the achievement to [0, 1] for a progress bar, using 0 if there is no target."""
    return F.greatest(F.lit(0.0), F.least(or_zero(achievement_col), F.lit(1.0)))


def business_overview(
    fact_order: DataFrame, targets: DataFrame, today: date
) -> DataFrame:
    """Compare total sales with the active month's all-channel target; empty without orders."""
    overall = fact_order.select(
        active_month(F.max("order_date"), today).alias("month"),
        total(GMV).alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
    ).filter("orders > 0")
    return (
        with_targets(overall, targets, ["month"])
        .withColumn("achievement", ratio("gmv", "target_gmv"))
        .withColumn("progress", progress_fraction("achievement"))
    )


def platform_mix(fact_order: DataFrame) -> DataFrame:
    """Return each platform's sales and share of total sales."""
    per_platform = fact_order.groupBy("platform").agg(total(GMV).alias("gmv"))
    return per_platform.withColumn(
        "share", ratio("gmv", F.sum("gmv").over(Window.partitionBy()))
    )


def platform_summary(
    fact_order: DataFrame, targets: DataFrame, today: date
) -> DataFrame:
    """Return metrics for each platform with orders in the active month, counting undated orders."""
    active_sales = _with_active_month(monthly_sales(fact_order), today).filter(
        "month IS NULL OR month = active_month"
    )
    position = F.row_number().over(
        Window.orderBy(platform_sort_order("platform"), "platform")
    )
    return _compute_platform_metrics(active_sales, targets).select(
        *_METRIC_COLUMNS, position.alias("list_position")
    )


def platform_pillars(
    fact_order: DataFrame, targets: DataFrame, today: date
) -> DataFrame:
    """Return the three marketplace KPI cards over all given orders, with zeros for empty cards."""
    default_rows = constant_table(
        fact_order.sparkSession,
        ["platform", "orders"],
        [(name, 0) for name in PLATFORMS],
    )
    sales = monthly_sales(fact_order).unionByName(
        default_rows, allowMissingColumns=True
    )
    return _compute_platform_metrics(_with_active_month(sales, today), targets).select(
        *_METRIC_COLUMNS,
        progress_fraction("achievement").alias("progress"),
        platform_sort_order("platform").alias("list_position"),
    )


def _with_active_month(sales_by_month: DataFrame, today: date) -> DataFrame:
    """Add `active_month`, derived from the monthly totals to avoid a second scan of the orders."""
    latest_month = F.max("month").over(Window.partitionBy())
    return sales_by_month.withColumn("active_month", active_month(latest_month, today))


def _compute_platform_metrics(
    sales_by_month: DataFrame, targets: DataFrame
) -> DataFrame:
    per_platform = sales_by_month.groupBy(
        "platform", F.col("active_month").alias("month")
    ).agg(*sum_columns("gmv"), F.sum("orders").alias("orders"))
    return (
        with_targets(per_platform, targets, ["platform", "month"])
        .withColumn("target_gmv", F.expr("if(orders > 0, target_gmv, 0)"))
        .withColumn("aov", or_zero(ratio("gmv", "orders")))
        .withColumn("achievement", ratio("gmv", "target_gmv"))
    )
