"""Audit sales whose SKUs are missing or ambiguous in the manually maintained sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.functions.text import first_non_empty
from stallbook.mart.dimensions import parse_mapping_entries, sku_mapping
from stallbook.mart.tables import GMV
from stallbook.operators.ordering import top_n
from stallbook.operators.similarity import edit_distance_join
from stallbook.operators.sizing import broadcast_if_small


def summarize_unknown_skus(
    product_lines: DataFrame, sku_master: DataFrame
) -> DataFrame:
    """Summarize sales per platform and unknown ERP SKU, using the platform SKU if it is empty."""
    return (
        product_lines.join(
            broadcast_if_small(sku_master.select("erp_sku")), "erp_sku", "left_anti"
        )
        .groupBy(
            "platform",
            first_non_empty("erp_sku", "clean_platform_sku").alias("unknown_sku"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("orders"),
            total(GMV).alias("gmv"),
            F.min("order_date").alias("first_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )


def suggest_matches(
    unknown_skus: DataFrame,
    sku_master: DataFrame,
    max_distance: int = 2,
    max_suggestions: int = 3,
) -> DataFrame:
    """Fuzzy-match `summarize_unknown_skus` output to the master's ERP SKUs by edit distance.

    Matches are suggestions only and are never applied.
    """
    sku_counts = (
        unknown_skus.filter("unknown_sku != ''")
        .groupBy("unknown_sku")
        .agg(F.sum("line_count").alias("line_count"))
    )
    candidates = edit_distance_join(
        sku_counts,
        "unknown_sku",
        sku_master.select("erp_sku", "master_sku"),
        "erp_sku",
        max_distance,
    )
    return top_n(
        candidates, max_suggestions, ["distance", "erp_sku"], within=["unknown_sku"]
    ).select("unknown_sku", "rank", "erp_sku", "master_sku", "distance", "line_count")


def find_mapping_conflicts(lines: DataFrame, mapping_sheet: DataFrame) -> DataFrame:
    """Find mapping rows that conflict with a sold listing's first row, which takes precedence."""
    listing_key = ["platform", "clean_platform_sku"]
    mapping_entries = parse_mapping_entries(mapping_sheet).selectExpr(
        *listing_key,
        *(f"{name} AS ignored_{name}" for name in ("row_no", "erp_sku", "master_sku")),
    )
    sales = lines.groupBy(*listing_key).agg(
        F.count("*").alias("line_count"), total(GMV).alias("gmv")
    )
    return (
        sku_mapping(mapping_sheet)
        .select(*listing_key, "erp_sku", "master_sku")
        .join(mapping_entries, listing_key)
        .filter(
            "ignored_erp_sku NOT IN ('', erp_sku) OR ignored_master_sku NOT IN ('', master_sku)"
        )
        .join(sales, listing_key)
    )
