"""Market basket analysis: find products bought together as candidates for new bundles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.text import join_sorted
from stallbook.mart.tables import ORDER_KEY
from stallbook.operators.itemsets import frequent_sets
from stallbook.operators.sizing import broadcast_if_small
from stallbook.storage.scratch import materialize


def find_frequent_itemsets(
    product_lines: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    support_divisor: int = 5000,
) -> DataFrame:
    """Find itemsets in at least `min_baskets` orders with support of at least 1/`support_divisor`.

    `lift` is the ratio of observed support to the support expected if products were independent.
    """
    mapped_lines = product_lines.filter("master_sku != ''")
    order_items = materialize(
        mapped_lines.select(*ORDER_KEY, "master_sku").distinct(), "bought"
    )
    basket_count = order_items.select(*ORDER_KEY).distinct().count()
    threshold = max(min_baskets, -(-basket_count // support_divisor))

    # The global window is bounded: at most `support_divisor` * mean basket size products qualify.
    frequency_rank = F.row_number().over(Window.orderBy("count", "master_sku"))
    frequent_skus = (
        order_items.groupBy("master_sku").count().filter(F.col("count") >= threshold)
    )
    items = broadcast_if_small(
        materialize(frequent_skus.withColumn("item", frequency_rank), "items")
    )
    baskets = (
        order_items.join(items, "master_sku")
        .groupBy(*ORDER_KEY)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )

    support = F.col("baskets") / basket_count
    expected_support = F.aggregate(
        F.sort_array(F.collect_list("count")),
        F.lit(1.0),
        lambda acc, count: acc * (count / basket_count),
    )
    return (
        frequent_sets(baskets, threshold, max_size)
        .withColumn("item", F.explode("members"))
        .join(items, "item")
        .groupBy("members", "baskets")
        .agg(
            join_sorted(F.collect_list("master_sku"), " + ").alias("products"),
            expected_support.alias("by_chance"),
        )
        .select(
            "products",
            F.size("members").alias("set_size"),
            "baskets",
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )
