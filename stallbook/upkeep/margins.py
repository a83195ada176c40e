"""Update the manually maintained product margins in the stored mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.mart.dimensions import unit_economics
from stallbook.mart.tables import PRODUCT_EXPANDED, UNIT_ECONOMICS
from stallbook.reports.products import product_quadrant
from stallbook.sources.sheets import to_margin_sheet
from stallbook.storage.store import Store


def replace_margins(store: Store, sheet: DataFrame) -> DataFrame:
    """Overwrite the stored margins with those in `sheet`, leaving all other tables unchanged.

    Returns each product that is `listed` in the sheet or `sold`, with its margin and its quadrant
    before and after the update.
    """
    expanded = store.read(PRODUCT_EXPANDED)

    def compute_quadrants(output_col: str) -> DataFrame:
        quadrants = product_quadrant(expanded, store.read(UNIT_ECONOMICS))
        return quadrants.select("master_sku", F.col("quadrant").alias(output_col))

    quadrants_before = compute_quadrants("quadrant_before")
    with store.change() as txn:
        margins = txn.overwrite(UNIT_ECONOMICS, unit_economics(to_margin_sheet(sheet)))
    sold_products = quadrants_before.join(
        compute_quadrants("quadrant_after"), "master_sku"
    ).withColumn("sold", F.lit(True))
    return (
        margins.withColumn("listed", F.lit(True))
        .join(sold_products, "master_sku", "full")
        .fillna(False)
        .select(
            "master_sku",
            "listed",
            "sold",
            F.col("profit_margin").cast("double"),
            "quadrant_before",
            "quadrant_after",
        )
    )
