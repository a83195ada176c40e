"""Multiplicative hazard model for the refund probability of Amazon orders.

Each sales line has a hazard, the product of one factor per feature, and an order is refunded with
probability 1 - exp(-sum of its hazards). Factors are fitted from general to specific, each as the
ratio of observed refunds to those expected under the preceding factors, and shrink toward 1 where
data is sparse. Fitting needs only counts, so it takes a single pass and is deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stallbook.functions.amounts import total
from stallbook.functions.times import start_of_day
from stallbook.mart.marketplaces import REFUND, SALE
from stallbook.mart.tables import GMV
from stallbook.operators.joins import look_up
from stallbook.operators.sizing import broadcast_if_small
from stallbook.schemas import schema
from stallbook.storage.store import Table

REFUND_MODEL = Table(
    "refund_model", schema("feature", "value", ("factor", DoubleType()))
)

# Each feature's cardinality is bounded by the row count of the SKU master.
_FEATURES = ("overall", "shipper", "category", "product_family")
_INITIAL_HAZARD = 0.03
# Prior strength, as a pseudo-count of refunds that shrinks each factor toward 1.
_PRIOR_REFUNDS = {"overall": 1, "shipper": 5, "category": 10, "product_family": 40}
_HIGH_PRECISION_DECIMAL = "decimal(28,12)"


def build_order_features(transactions: DataFrame) -> DataFrame:
    """Aggregate dated sales and a refund flag per order and feature combination."""
    is_sale = (F.col("transaction_type") == SALE) & F.isnotnull("order_date")
    shipper = F.when(
        F.col("fulfillment").isin("Amazon", "Seller"), F.col("fulfillment")
    )
    return (
        transactions.withColumns(
            {"overall": F.lit(""), "shipper": shipper.otherwise("")}
        )
        .groupBy("order_id", *_FEATURES)
        .agg(
            F.count_if(is_sale).alias("lines"),
            F.min(F.when(is_sale, F.col("order_date"))).alias("first_sold"),
            total(F.when(is_sale, F.col(GMV))).alias("sales"),
            F.bool_or(F.col("transaction_type") == REFUND).alias("has_refund"),
        )
    )


def _aggregate_orders(features: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        features.groupBy("order_id")
        .agg(
            F.min("first_sold").alias("order_date"),
            total("sales").alias("gmv"),
            F.bool_or("has_refund").alias("refunded"),
            *extra_aggs,
        )
        .filter("order_date IS NOT NULL")
    )


def fit(features: DataFrame, before: date) -> DataFrame:
    """Fit one factor per feature value, training on orders dated earlier than `before`."""
    training_orders = _aggregate_orders(
        features, F.sum("lines").alias("order_lines")
    ).filter(F.col("order_date") < start_of_day(before))
    # A refunded order counts as one refund, attributed equally across its lines.
    refund_share = F.expr("if(refunded, lines / order_lines, 0)").cast(
        _HIGH_PRECISION_DECIMAL
    )
    segments = (
        look_up(features.filter("lines > 0"), training_orders, ["order_id"], "inner")
        .groupBy(*_FEATURES)
        .agg(
            F.sum(refund_share).alias("observed"),
            (F.sum("lines") * _INITIAL_HAZARD).alias("expected"),
        )
    )
    for feature, prior in _PRIOR_REFUNDS.items():
        feature_window = Window.partitionBy("overall", feature)
        observed = F.sum("observed").over(feature_window).cast("double")
        expected = (
            F.sum(F.col("expected").cast(_HIGH_PRECISION_DECIMAL))
            .over(feature_window)
            .cast("double")
        )
        segments = segments.withColumn(
            f"{feature}_factor", (observed + prior) / (expected + prior)
        )
        segments = segments.withColumn(
            "expected", F.expr(f"expected * {feature}_factor")
        )
    factors = [
        F.expr(f"struct('{name}' AS feature, {name} AS value, {name}_factor AS factor)")
        for name in _FEATURES
    ]
    return segments.select(F.inline(F.array(*factors))).distinct()


def score(features: DataFrame, model: DataFrame, since: date) -> DataFrame:
    """Predict refund probability for orders dated on or after `since`, using only sales lines."""
    hazards = features.withColumn("hazard", F.col("lines") * _INITIAL_HAZARD)
    for feature in _FEATURES:
        factors = model.filter(F.col("feature") == feature)
        factors = factors.selectExpr(f"value AS {feature}", "factor")
        hazards = (
            hazards.join(broadcast_if_small(factors), feature, "left")
            .withColumn("hazard", F.expr("hazard * coalesce(factor, 1)"))
            .drop("factor")
        )
    probability = -F.expm1(-F.sum(F.col("hazard").cast(_HIGH_PRECISION_DECIMAL)))
    orders = _aggregate_orders(hazards, probability.alias("refund_probability"))
    return orders.filter(F.col("order_date") >= start_of_day(since))
