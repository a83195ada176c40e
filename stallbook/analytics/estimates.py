"""Approximate distinct counts and quantiles, using sketches to avoid shuffling orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stallbook.functions.text import or_empty
from stallbook.mart.tables import GMV
from stallbook.schemas import LONG, schema
from stallbook.storage.store import Table

ORDER_SKETCHES = Table(
    "order_sketches",
    schema("master_sku", "month", ("line_count", LONG), ("orders", BinaryType())),
)
PERCENTILES = (25, 50, 90, 99)
# Indexed by the grouping id of the cube over product and month.
_AGGREGATION_LEVELS = ["sku_month", "sku", "month", "total"]


def build_order_sketches(expanded_lines: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of order ids per product and month.

    At precision 14 a sketch takes at most 16 KB and its standard error is 0.8%.
    """
    return (
        expanded_lines.groupBy("master_sku", "month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("order_id", precision).alias("orders"),
        )
        .dropna(subset=["master_sku", "month"])
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders by product and month, by each, and overall."""
    return (
        sketches.cube("master_sku", "month")
        .agg(
            F.get(F.lit(_AGGREGATION_LEVELS), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate"),
        )
        .select(
            "level",
            or_empty("master_sku").alias("master_sku"),
            or_empty("month").alias("month"),
            "line_count",
            "orders_estimate",
        )
    )


def compute_order_value_quantiles(
    fact_order: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate order value percentiles per platform and month, within 1/`accuracy` rank error."""
    estimates = F.percentile_approx(
        GMV, [percent / 100 for percent in PERCENTILES], accuracy
    )
    # Clamp to min/max: the sketch stores doubles, which can lose the last digit of a long decimal.
    clamped = (
        F.least(F.greatest(estimates[index], F.min(GMV)), F.max(GMV)).alias(
            f"p{percent}"
        )
        for index, percent in enumerate(PERCENTILES)
    )
    return fact_order.groupBy("platform", "month").agg(
        F.count("*").alias("orders"), *clamped
    )
