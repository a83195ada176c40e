"""Build dimension tables from manually maintained sheets and resolve SKUs against them."""

from pyspark.sql import DataFrame

from stallbook.functions.amounts import or_zero, quantity, try_number
from stallbook.functions.catalog import (
    channel_name,
    clean_sku,
    item_code,
    platform_name,
)
from stallbook.functions.text import (
    first_non_empty,
    is_blank,
    non_empty,
    or_empty,
    strip,
)
from stallbook.functions.times import month_in
from stallbook.mart.tables import PRODUCT_ATTRIBUTES, SKU_MAPPING, SKU_MASTER
from stallbook.operators.ordering import forward_fill, deduplicate_by_key
from stallbook.operators.sizing import broadcast_if_small


def sku_master(sheet: DataFrame) -> DataFrame:
    """Clean the SKU master sheet and keep the first row for each item code.

    Family and category appear only on the first row of a block, so they are forward-filled before
    deduplication.
    """
    fill_cols = ("product_family", "category")
    cleaned_cols = {
        "erp_sku": item_code("erp_sku"),
        **{name: non_empty(name) for name in fill_cols},
    }
    valid_rows = sheet.withColumns(cleaned_cols).filter("erp_sku != ''")
    items = forward_fill(valid_rows, fill_cols, within=[], position="row_no").select(
        "row_no",
        "erp_sku",
        first_non_empty(item_code("master_sku"), "erp_sku").alias("master_sku"),
        *(or_empty(column).alias(column) for column in fill_cols),
        *(
            strip(name).alias(name)
            for name in ("flavor", "pack_size", "unit_size", "case_pack")
        ),
        strip("item_status").alias("status"),
    )
    return deduplicate_by_key(items, ["erp_sku"], ["row_no"]).select(
        *SKU_MASTER.columns
    )


def parse_mapping_entries(sheet: DataFrame) -> DataFrame:
    """Return all rows of the mapping sheet with normalized keys for joining to sales lines."""
    clean_platform_sku = first_non_empty(
        clean_sku("clean_platform_sku"), clean_sku("platform_sku")
    )
    return sheet.fillna("").withColumns(
        {
            "platform": platform_name("platform"),
            "clean_platform_sku": clean_platform_sku,
            "erp_sku": strip("erp_sku"),
            "master_sku": strip("master_sku"),
        }
    )


def sku_mapping(sheet: DataFrame) -> DataFrame:
    """Return the first mapping row for each platform and clean SKU, even if its codes are empty."""
    deduplicated = deduplicate_by_key(
        parse_mapping_entries(sheet), ["clean_platform_sku", "platform"], ["row_no"]
    )
    return deduplicated.select(*SKU_MAPPING.columns)


def bundle_mapping(sheet: DataFrame) -> DataFrame:
    """Return all rows of the bundle sheet with the keys for joining to sales lines."""
    return sheet.fillna("").select(
        "row_no",
        platform_name("platform").alias("platform"),
        "platform_sku",
        clean_sku("platform_sku").alias("clean_platform_sku"),
        "erp_sku",
        "bundle_sku",
        "bundle_name",
        "component_erp_sku",
        quantity("component_qty").alias("component_qty"),
    )


def target_table(sheet: DataFrame) -> DataFrame:
    """Return sales targets that have a channel. Targets for one month and channel are additive."""
    return sheet.filter(~is_blank("platform")).select(
        "row_no",
        month_in("target_month").alias("month"),
        channel_name("platform").alias("platform"),
        or_zero(try_number("target_gmv")).alias("target_gmv"),
    )


def unit_economics(sheet: DataFrame) -> DataFrame:
    """Return the profit margin from each product's first row, or null if it is not numeric."""
    deduplicated = deduplicate_by_key(
        sheet.filter("master_sku IS NOT NULL"), ["master_sku"], ["row_no"]
    )
    return deduplicated.select(
        "master_sku", try_number("profit_margin").alias("profit_margin")
    )


def resolve_skus(lines: DataFrame, mapping: DataFrame, master: DataFrame) -> DataFrame:
    """Enrich lines with their item code, product key and attributes, preserving the row count.

    A line's own `erp_sku` takes precedence over the mapping's. The product key comes from the
    mapping, falling back to the master and then to the item code. Attributes are '' for codes
    missing from the master.
    """
    mapping_lookup = mapping.selectExpr(
        "platform",
        "clean_platform_sku",
        "erp_sku AS mapped_code",
        "master_sku AS mapped_product",
    )
    master_lookup = master.select("erp_sku", "master_sku", *PRODUCT_ATTRIBUTES)
    product_cols = {
        "master_sku": first_non_empty("mapped_product", "master_sku", "erp_sku"),
        **{attribute: or_empty(attribute) for attribute in PRODUCT_ATTRIBUTES},
    }
    return (
        lines.drop(*product_cols)
        .join(
            broadcast_if_small(mapping_lookup),
            ["platform", "clean_platform_sku"],
            "left",
        )
        .withColumn("erp_sku", first_non_empty(strip("erp_sku"), "mapped_code"))
        .join(broadcast_if_small(master_lookup), "erp_sku", "left")
        .withColumns(product_cols)
        .drop("mapped_code", "mapped_product")
    )
