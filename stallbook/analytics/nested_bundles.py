"""Item-level demand, computed by flattening bundles nested to any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.storage.scratch import materialize

_BUNDLE_KEY = ["platform", "erp_sku"]


def flatten_bundles(bundles: DataFrame) -> DataFrame:
    """Return each leaf `part` per platform and bundle, with its `units` and maximum `depth`.

    Each iteration replaces nested bundles with their current expansion, doubling the depth
    covered, and aggregates paths to the same part instead of enumerating them. Once an iteration
    resolves no more bundles, the rest lead to a cycle: each is flagged `cyclic` and returned as
    its own part.
    """
    components = (
        bundles.filter("erp_sku != '' AND component_erp_sku != ''")
        .groupBy(*_BUNDLE_KEY, F.col("component_erp_sku").alias("part"))
        .agg(
            F.sum("component_qty").cast("double").alias("units"),
            F.lit(1).alias("depth"),
        )
    )
    bundle_skus = components.selectExpr(
        "platform", "erp_sku AS part", "true AS nested"
    ).distinct()
    contents = components.join(bundle_skus, ["platform", "part"], "left").fillna(
        False, "nested"
    )
    previous_count = None
    while True:
        contents = materialize(contents, "bundle-contents")
        unresolved = contents.filter("nested").select(*_BUNDLE_KEY).distinct()
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            break
        contents = _expand_one_level(contents)
        previous_count = unresolved_count

    resolved = contents.join(unresolved, _BUNDLE_KEY, "left_anti").withColumnRenamed(
        "nested", "cyclic"
    )
    return resolved.unionByName(
        unresolved.selectExpr(
            "*", "erp_sku AS part", "1d AS units", "0 AS depth", "true AS cyclic"
        )
    )


def _expand_one_level(contents: DataFrame) -> DataFrame:
    children = contents.selectExpr(
        "platform", "erp_sku AS part", "struct(part, units, depth, nested) AS deeper"
    )
    return (
        contents.join(children, ["platform", "part"], "left")
        .groupBy(*_BUNDLE_KEY, F.coalesce("deeper.part", "part").alias("part"))
        .agg(
            F.expr("sum(units * coalesce(deeper.units, 1)) AS units"),
            F.expr("max(depth + coalesce(deeper.depth, 0)) AS depth"),
            F.expr("bool_or(deeper.nested IS TRUE) AS nested"),
        )
    )


def compute_units_sold(product_lines: DataFrame) -> DataFrame:
    """Sum the quantity `sold` per platform and ERP SKU, for both items and bundles."""
    return (
        product_lines.filter("erp_sku != ''")
        .groupBy(*_BUNDLE_KEY)
        .agg(total("quantity").cast("double").alias("sold"))
    )


def compute_item_demand(units_sold: DataFrame, bundle_contents: DataFrame) -> DataFrame:
    """Sum units per platform and item from `compute_units_sold` and `flatten_bundles` output."""
    return (
        units_sold.join(bundle_contents, _BUNDLE_KEY, "left")
        .groupBy("platform", F.coalesce("part", "erp_sku").alias("erp_sku"))
        .agg(
            F.expr("sum(sold * coalesce(units, 1)) AS units"),
            F.expr("max(coalesce(depth, 0)) AS max_depth"),
            F.expr("bool_or(cyclic IS TRUE) AS cyclic"),
        )
    )
