"""Expand bundle sales lines into their components, one level deep."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, share_of, zero_small
from stallbook.functions.text import first_non_empty, or_empty
from stallbook.mart.tables import PRODUCT_ATTRIBUTES, PRODUCT_EXPANDED, SALES_AMOUNTS
from stallbook.operators.sizing import broadcast_if_small

_BUNDLE_KEY = ["platform", "clean_platform_sku", "erp_sku"]
_MASTER_COLUMNS = ("master_sku", *PRODUCT_ATTRIBUTES, "unit_size", "case_pack")


def expand_bundles(
    lines: DataFrame, bundles: DataFrame, master: DataFrame
) -> DataFrame:
    """Return one row per line and component, or a single row for a non-bundle line.

    Product attributes come from the component's SKU master record and are null if it has none.
    Each component repeats its line's full amounts; use `allocate_bundles` to prorate them instead.
    """
    return _join_components(lines, bundles, master).select(*PRODUCT_EXPANDED.columns)


def allocate_bundles(
    lines: DataFrame,
    bundles: DataFrame,
    master: DataFrame,
    amount_cols: Sequence[str] = SALES_AMOUNTS,
) -> DataFrame:
    """Like `expand_bundles`, but prorate each line's amounts over its rows by `analysis_quantity`.

    Lines have no unique key to group their components by. Instead, each bundle mapping row carries
    all of its bundle's component quantities, so amounts are allocated without shuffling the lines.
    """
    component_quantities = F.collect_list("component_qty").over(
        Window.partitionBy(*_BUNDLE_KEY)
    )
    line_units = F.aggregate(
        "recipe",
        to_amount(F.lit(0)),
        lambda acc, qty: to_amount(acc + _component_quantity(qty)),
    )
    component_count = F.greatest(F.size("recipe"), F.lit(1))
    allocated_amounts = {
        name: share_of(name, "analysis_quantity", "line_units", "parts")
        for name in amount_cols
    }
    is_split = F.col("parts") > 1
    cleaned_amounts = {
        name: F.when(is_split, zero_small(name)).otherwise(F.col(name))
        for name in amount_cols
    }
    return (
        _join_components(
            lines, bundles.withColumn("recipe", component_quantities), master
        )
        .withColumns({"line_units": line_units, "parts": component_count})
        .withColumns(allocated_amounts)
        .withColumns(cleaned_amounts)
        .select(*PRODUCT_EXPANDED.columns)
    )


def _component_quantity(qty_per_bundle: Column) -> Column:
    return to_amount(F.col("quantity") * qty_per_bundle)


def _join_components(
    lines: DataFrame, bundles: DataFrame, master: DataFrame
) -> DataFrame:
    components = bundles.drop("row_no", "platform_sku")
    master_lookup = master.selectExpr("erp_sku AS analysis_erp_sku", *_MASTER_COLUMNS)
    return (
        lines.drop(*_MASTER_COLUMNS)
        .join(broadcast_if_small(components), _BUNDLE_KEY, "left")
        .withColumns(
            {
                "is_bundle": or_empty("component_erp_sku") != "",
                "analysis_erp_sku": first_non_empty("component_erp_sku", "erp_sku"),
                "analysis_quantity": F.coalesce(
                    _component_quantity(F.col("component_qty")), "quantity"
                ),
            }
        )
        .join(broadcast_if_small(master_lookup), "analysis_erp_sku", "left")
    )
