"""Product revenue: hierarchy rollups, bundle allocation, ABC classes, margins and discounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, ratio, total, sum_columns
from stallbook.functions.catalog import PLATFORMS
from stallbook.mart.tables import GMV

_HIERARCHY = {"category": "category", "family": "product_family", "sku": "master_sku"}


def rollup_product_hierarchy(product_lines: DataFrame) -> DataFrame:
    """Roll up total GMV, per-platform GMV and distinct orders at each hierarchy level."""
    level_labels = (
        F.when(F.grouping(column) == 0, level)
        for level, column in reversed(_HIERARCHY.items())
    )
    platform_totals = [
        total(F.when(F.col("platform") == name, F.col(GMV))).alias(
            f"{name.lower()}_gmv"
        )
        for name in PLATFORMS
    ]
    rollup_df = product_lines.rollup(*_HIERARCHY.values()).agg(
        total(GMV).alias("gmv"),
        *platform_totals,
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(*level_labels, F.lit("total")).alias("level"),
    )
    return rollup_df.select("level", *rollup_df.columns[:-1])


def aggregate_allocated_sales(allocated_lines: DataFrame) -> DataFrame:
    """Sum units and sales per platform, month and product after bundle revenue allocation."""
    return allocated_lines.groupBy("platform", "month", "master_sku").agg(
        total("analysis_quantity").alias("quantity"),
        total("gmv_product").alias("gmv_product"),
        total(GMV).alias("gmv"),
        total(F.when(F.col("is_bundle"), F.col(GMV))).alias("bundle_gmv"),
    )


def assign_abc_classes(
    allocated_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each platform's products by cumulative GMV share.

    Products are class A until `a_percent` is reached, B until `b_percent`, and C after that.
    Each window partition is bounded to one row per product in the master sheet.
    """
    products = (
        allocated_lines.filter("master_sku IS NOT NULL")
        .groupBy("platform", "master_sku")
        .agg(total(GMV).alias("gmv"))
        .filter("gmv > 0")
    )
    platform_window = Window.partitionBy("platform")
    rank_window = platform_window.orderBy(F.desc("gmv"), "master_sku")
    cumulative_gmv = F.sum("gmv").over(rank_window)
    total_gmv = F.sum("gmv").over(platform_window)
    scaled_prior_gmv = (cumulative_gmv - F.col("gmv")) * 100
    return products.withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "cumulative_share": ratio(cumulative_gmv, total_gmv),
            "abc_class": F.when(scaled_prior_gmv < total_gmv * a_percent, "A")
            .when(scaled_prior_gmv < total_gmv * b_percent, "B")
            .otherwise("C"),
        }
    )


def compute_monthly_profit(product_sales: DataFrame, margins: DataFrame) -> DataFrame:
    """Compute profit per platform and month from `aggregate_allocated_sales` output.

    Only products with a known margin contribute to profit.
    """
    sales = F.col("gmv_product")
    margin = F.col("profit_margin")
    return (
        product_sales.join(margins, "master_sku", "left")
        .groupBy("platform", "month")
        .agg(
            total(sales).alias("gmv_product"),
            total(F.when(margin.isNotNull(), sales)).alias("covered_gmv"),
            total(to_amount(sales * margin)).alias("profit"),
        )
        .withColumn("blended_margin", ratio("profit", "covered_gmv"))
    )


def compute_discount_depth(product_lines: DataFrame) -> DataFrame:
    """Compute the discount rate off list value and seller-funded share per month and family."""
    discount = F.expr("platform_discount + seller_discount")
    return (
        product_lines.groupBy("month", "product_family")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(discount > 0).alias("discounted_lines"),
            *sum_columns("gmv_product", "platform_discount", "seller_discount"),
        )
        .withColumns(
            {
                "discount_rate": ratio(discount, F.col("gmv_product") + discount),
                "seller_funded_share": ratio("seller_discount", discount),
            }
        )
    )
