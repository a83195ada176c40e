"""Build Temu sales lines by allocating each order's net amounts across its items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, share_of, zero_small
from stallbook.functions.catalog import TEMU
from stallbook.functions.text import or_empty
from stallbook.mart.tables import SALES_AMOUNTS
from stallbook.operators.sizing import broadcast_if_small

COMPONENT_COLUMNS = (
    "source_path",
    "order_id",
    "platform_sku",
    "clean_platform_sku",
    "erp_sku",
    "quantity",
)


def build_order_components(
    entries: DataFrame, shipments: DataFrame, master: DataFrame
) -> DataFrame:
    """Explode each statement entry into its warehouse items, falling back to its listings.

    A listing's SKU is used as the ERP SKU only if it is in the SKU master. Every row also carries
    its entry's amounts, `parts` count and `total_quantity`, so allocation needs no further shuffle.
    """
    shipped_or_listed = F.arrays_zip(
        F.expr("coalesce(items, array())"),
        F.expr("if(size(items) > 0, array(), listings)"),
    )
    components = (
        entries.join(shipments, "order_id", "left")
        .withColumn("contents", shipped_or_listed)
        .withColumn("parts", F.size("contents"))
        .select("*", F.inline_outer("contents").alias("item", "listing"))
        .selectExpr(
            "source_path",
            "order_id",
            "coalesce(listing.platform_sku, platform_sku) AS platform_sku",
            "coalesce(listing.clean_platform_sku, clean_platform_sku) AS clean_platform_sku",
            "item.erp_sku AS shipped_code",
            "listing.clean_platform_sku AS listed_sku",
            "coalesce(listing.quantity, item.quantity) AS quantity",
            "if(item IS NULL, 'statement', 'warehouse') AS origin",
            "if(item IS NULL, quantity, item_quantity) AS total_quantity",
            "parts",
            *SALES_AMOUNTS,
            "order_date",
            "state",
            "settlement_status",
            "source_file",
        )
    )
    known_skus = broadcast_if_small(master.selectExpr("erp_sku AS listed_code"))
    erp_sku = or_empty(F.coalesce("shipped_code", "listed_code"))
    return (
        components.join(known_skus, F.expr("listed_sku = listed_code"), "left")
        .withColumn("erp_sku", erp_sku)
        .drop("shipped_code", "listed_sku", "listed_code")
    )


def allocate_sales_lines(components: DataFrame) -> DataFrame:
    """Convert components to sales lines, allocating each entry's amounts pro rata by quantity."""
    zero_amount = to_amount(F.lit(0))
    allocated = components.select(
        F.lit(TEMU).alias("platform"),
        *COMPONENT_COLUMNS,
        "order_date",
        or_empty("state").alias("state"),
        *(
            share_of(column, "quantity", "total_quantity", "parts").alias(column)
            for column in SALES_AMOUNTS
        ),
        zero_amount.alias("platform_discount"),
        zero_amount.alias("seller_discount"),
        "settlement_status",
        "source_file",
        F.lit(None).cast("long").alias("row_no"),
    )
    return allocated.withColumns(
        {column: zero_small(column) for column in SALES_AMOUNTS}
    )
