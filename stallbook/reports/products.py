"""The product, listing and quadrant pages.

Every product in the expanded fact comes from the product master. After aggregating per product,
the data is no larger than that sheet, so titles, ranks and means are cheap to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.amounts import ratio, total, sum_columns
from stallbook.functions.catalog import mix_label, sku_title
from stallbook.functions.text import or_empty
from stallbook.mart.tables import GMV
from stallbook.operators.ordering import top_n

# Maximum number of labels per chart.
OVERALL_MIX_LIMITS = {"sku_title": 10, "flavor": 8}
PLATFORM_MIX_LIMITS = {"sku_title": 8, "flavor": 8, "pack_size": 10}

_TITLE_COLUMNS = ("master_sku", "flavor", "pack_size")


def sku_titles(expanded: DataFrame) -> DataFrame:
    """Return each sold product with its display title and line count."""
    return (
        expanded.groupBy(*(or_empty(column).alias(column) for column in _TITLE_COLUMNS))
        .agg(F.count("*").alias("line_count"))
        .select(
            *_TITLE_COLUMNS, sku_title(*_TITLE_COLUMNS).alias("sku_title"), "line_count"
        )
    )


def _aggregate_with_titles(expanded: DataFrame, within: Sequence[str]) -> DataFrame:
    return (
        expanded.groupBy(
            *within, "master_sku", or_empty("flavor").alias("flavor"), "pack_size"
        )
        .agg(
            total(GMV).alias("gmv"),
            total("gmv_product").alias("gmv_product"),
            total("analysis_quantity").alias("quantity"),
        )
        .withColumn("sku_title", sku_title(*_TITLE_COLUMNS))
    )


def product_mix(
    expanded: DataFrame,
    limits: Mapping[str, int] = OVERALL_MIX_LIMITS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the best-selling labels per dimension, with shares relative to those labels only."""
    labels = [
        F.struct(F.lit(name), F.lit(n), mix_label(name)) for name, n in limits.items()
    ]
    chart_keys = [*within, "dimension"]
    per_label = (
        _aggregate_with_titles(expanded, within)
        .select(
            *within, "gmv", F.inline(F.array(*labels)).alias("dimension", "n", "label")
        )
        .groupBy(*chart_keys, "n", "label")
        .agg(*sum_columns("gmv"))
    )
    share = ratio("gmv", F.sum("gmv").over(Window.partitionBy(*chart_keys)))
    return (
        top_n(
            per_label, max(limits.values()), [F.desc("gmv"), "label"], within=chart_keys
        )
        .filter("rank <= n")
        .select(*chart_keys, "rank", "label", "gmv", share.alias("share"))
    )


def platform_product_mix(
    expanded: DataFrame, limits: Mapping[str, int] = PLATFORM_MIX_LIMITS
) -> DataFrame:
    """Return the `product_mix` for each platform."""
    return product_mix(expanded, limits, within=["platform"])


def sku_leaderboard(expanded: DataFrame, limit: int = 3) -> DataFrame:
    """Return each platform's best-selling products."""
    product_cols = ("master_sku", "sku_title", "flavor", "pack_size")
    order_by = [F.desc("gmv"), *map(F.asc_nulls_last, product_cols)]
    return top_n(
        _aggregate_with_titles(expanded, ["platform"]),
        limit,
        order_by,
        within=["platform"],
    ).select("platform", "rank", *product_cols, "gmv", "gmv_product", "quantity")


def bundle_performance(
    lines: DataFrame, bundles: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the best-selling listings, bundles or not. The result is empty if `bundles` is."""
    listings = (
        lines.groupBy("platform", "platform_sku")
        .agg(
            total(GMV).alias("gmv"),
            F.count_distinct("order_id").alias("orders"),
            total("quantity").alias("quantity"),
        )
        .filter(bundles.exists())
    )
    return top_n(listings, limit, [F.desc("gmv"), "platform", "platform_sku"]).select(
        "rank",
        "platform",
        "platform_sku",
        F.col("platform_sku").alias("bundle_name"),
        "gmv",
        "orders",
        "quantity",
        ratio("gmv", "orders").alias("aov"),
    )


def product_quadrant(expanded: DataFrame, margins: DataFrame) -> DataFrame:
    """Classify each product as high or low in sales and margin, relative to the overall means.

    Falls back to quantity if no product has a margin. `margins` must have one row per product.
    """
    global_window = Window.partitionBy()

    def mean(measure: str) -> Column:
        return ratio(
            F.sum(measure).over(global_window), F.count(measure).over(global_window)
        )

    def classify(measure: str) -> Column:
        """Compare with the mean without dividing, so rounding cannot misclassify an equal value."""
        scaled = F.col(measure) * F.count(measure).over(global_window)
        is_high = scaled >= F.sum(measure).over(global_window)
        return F.when(is_high, "high").when(~is_high, "low")

    has_margins = F.count("profit_margin").over(global_window) > 0
    products = (
        expanded.groupBy("master_sku")
        .agg(
            total("gmv_product").alias("gmv_product"),
            total("analysis_quantity").alias("quantity"),
            F.count_distinct("order_id").alias("orders"),
        )
        .join(margins, "master_sku", "left")
        .withColumn(
            "y_measure", F.when(has_margins, "profit_margin").otherwise("quantity")
        )
        .withColumn("y", F.expr("if(y_measure = 'quantity', quantity, profit_margin)"))
    )
    return products.select(
        "master_sku",
        "gmv_product",
        "quantity",
        "orders",
        F.col("profit_margin").cast("double"),
        "y_measure",
        mean("gmv_product").alias("x_mean"),
        mean("y").alias("y_mean"),
        F.concat(classify("gmv_product"), F.lit("_"), classify("y")).alias("quadrant"),
    )
