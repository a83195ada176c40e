"""The geography page: sales and best sellers per state, overall and per platform."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import ratio, total, sum_columns
from stallbook.functions.catalog import TEMU
from stallbook.mart.tables import GMV
from stallbook.operators.ordering import top_n

ALL_PLATFORMS = "All"
# Business rule: these (platform, state) pairs are excluded from the map.
MAP_EXCLUSIONS = ((TEMU, "MA"),)

Exclusions = Iterable[tuple[str, str]]


def filter_mappable_rows(
    fact: DataFrame, exclusions: Exclusions = MAP_EXCLUSIONS
) -> DataFrame:
    """Keep rows that have a state, dropping the excluded (platform, state) pairs."""
    df = fact.filter("state != ''")
    for platform, state in exclusions:
        df = df.filter((F.col("platform") != platform) | (F.col("state") != state))
    return df


def _explode_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("scope", F.explode(F.array(F.lit(ALL_PLATFORMS), "platform")))


def state_summary(
    fact_order: DataFrame, exclusions: Exclusions = MAP_EXCLUSIONS
) -> DataFrame:
    """Return sales, distinct order count and average order value per scope and state."""
    return (
        _explode_scopes(filter_mappable_rows(fact_order, exclusions))
        .groupBy("scope", "state")
        .agg(total(GMV).alias("gmv"), F.count_distinct("order_id").alias("orders"))
        .withColumn("aov", ratio("gmv", "orders"))
    )


def state_top_sku(
    expanded: DataFrame, limit: int = 3, exclusions: Exclusions = MAP_EXCLUSIONS
) -> DataFrame:
    """Return the top products by sales, excluding shipping, per scope and state."""
    return _rank_by_state(expanded, "master_sku", limit, exclusions)


def state_top_flavor(
    expanded: DataFrame, limit: int = 3, exclusions: Exclusions = MAP_EXCLUSIONS
) -> DataFrame:
    """Return the top flavors by sales, excluding shipping, per scope and state."""
    return _rank_by_state(expanded.fillna("", "flavor"), "flavor", limit, exclusions)


def _rank_by_state(
    expanded: DataFrame, dimension: str, limit: int, exclusions: Exclusions
) -> DataFrame:
    per_platform = (
        filter_mappable_rows(expanded, exclusions)
        .groupBy("platform", "state", dimension)
        .agg(*sum_columns("gmv_product"), total("analysis_quantity").alias("quantity"))
    )
    per_scope = (
        _explode_scopes(per_platform)
        .groupBy("scope", "state", dimension)
        .agg(*sum_columns("gmv_product", "quantity"))
    )
    order_by = [F.desc("gmv_product"), F.asc_nulls_last(dimension)]
    return top_n(per_scope, limit, order_by, within=["scope", "state"]).select(
        "scope", "state", "rank", dimension, "gmv_product", "quantity"
    )
