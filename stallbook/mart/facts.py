"""Build the product and order fact tables, the unmatched SKU report and the source notes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import sum_columns, zero_small
from stallbook.functions.catalog import AMAZON, SETTLED, TEMU, TIKTOK, UNSETTLED
from stallbook.functions.text import (
    base_name,
    or_empty,
    join_sorted,
    strip,
    full_match_pattern,
)
from stallbook.functions.times import month_of
from stallbook.mart.dimensions import resolve_skus
from stallbook.mart.tables import (
    FACT_ORDER,
    FACT_PRODUCT,
    GMV,
    ORDER_KEY,
    SALES_AMOUNTS,
    SOURCE_NOTES,
)
from stallbook.operators.joins import union_all
from stallbook.operators.ordering import first_non_empty, add_global_row_number
from stallbook.schemas import ROW_ORDER, constant_table

# Source table for each marketplace's sales.
SALES_TABLES = {
    AMAZON: "amazon_settlement",
    TIKTOK: "tiktok_orders",
    TEMU: "temu_settlement",
}

_LISTING_COLUMNS = ("platform_sku", "clean_platform_sku", "source_file")
_SALES_RULES = {
    AMAZON: "Sales are product sales net of promotional rebates; shipping credits come on top.",
    TIKTOK: "Sales and shipping are taken after discounts; the seller SKU is the item code.",
    TEMU: "Payouts less reversals, settled or not, are split over the items the warehouse shipped.",
}
_OTHER_NOTES = [
    (
        "Config",
        0,
        "config",
        "The first row per key of a sheet applies; an absent sheet is empty.",
    ),
    (
        "Unmatched SKU",
        0,
        "unmatched_sku",
        "Listings without an item code await a mapping by hand.",
    ),
]


def fact_product(
    lines: DataFrame, mapping: DataFrame, master: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich sales lines with product attributes and the order month, without deduplicating."""
    enriched = resolve_skus(lines, mapping, master).withColumn(
        "month", month_of("order_date")
    )
    return enriched.select(*FACT_PRODUCT.columns, *extra_columns)


def stored_lines(lines: DataFrame, mapping: DataFrame, master: DataFrame) -> DataFrame:
    """Build the product fact for storage, keeping each line's source ERP SKU in `own_erp_sku`."""
    with_source_sku = lines.withColumn("own_erp_sku", F.col("erp_sku"))
    return fact_product(with_source_sku, mapping, master, "own_erp_sku")


def restore_source_skus(stored: DataFrame) -> DataFrame:
    """Reset `erp_sku` to its pre-mapping value so that stored lines can be resolved again."""
    return stored.withColumn("erp_sku", F.col("own_erp_sku"))


def fact_order(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate lines from all files to one row per platform and order, plus any `extra_aggs`.

    Supports both batch and streaming DataFrames.
    """
    statuses = (
        F.when(F.bool_or(F.col("settlement_status") == status), status)
        for status in (SETTLED, UNSETTLED)
    )
    orders = lines.groupBy(*ORDER_KEY).agg(
        F.min("order_date").alias("order_date"),
        or_empty(first_non_empty("state", ROW_ORDER)["state"]).alias("state"),
        *sum_columns("quantity", *SALES_AMOUNTS),
        F.concat_ws("/", *statuses).alias("settlement_status"),
        join_distinct_values("source_file", "; ").alias("source_file"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return (
        orders.withColumns({column: zero_small(column) for column in SALES_AMOUNTS})
        .withColumns({"aov": F.col(GMV), "month": month_of("order_date")})
        .select(*FACT_ORDER.columns, *extra_aggs)
    )


def join_distinct_values(column: str, separator: str) -> Column:
    """Concatenate a group's sorted, distinct, trimmed values, skipping blanks and null markers."""
    is_missing = F.rlike(column, F.lit("(?i)" + full_match_pattern("|nan|none|null")))
    return join_sorted(F.collect_set(F.when(~is_missing, strip(column))), separator)


def unmatched_skus(product_lines: DataFrame) -> DataFrame:
    """Count lines with no ERP SKU per listing and file, ranked by platform and descending count."""
    return _aggregate_unmatched_counts([_select_unmatched_lines(product_lines, 1)])


def update_unmatched_skus(
    existing: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update an `unmatched_skus` result with added and removed fact lines."""
    deltas = [_select_unmatched_lines(added, 1), _select_unmatched_lines(removed, -1)]
    return _aggregate_unmatched_counts([existing.drop("list_position"), *deltas])


def _select_unmatched_lines(product_lines: DataFrame, count: int) -> DataFrame:
    unmatched = product_lines.filter("erp_sku = ''")
    return unmatched.select(
        "platform", *_LISTING_COLUMNS, F.lit(count).alias("row_count")
    )


def _aggregate_unmatched_counts(counts: list[DataFrame]) -> DataFrame:
    grouped = union_all(counts).groupBy("platform", *_LISTING_COLUMNS)
    totals = grouped.agg(F.sum("row_count").alias("row_count"))
    sort_keys = ["platform", F.desc("row_count"), *_LISTING_COLUMNS]
    return add_global_row_number(
        totals.filter("row_count > 0"), sort_keys, "list_position"
    )


def get_latest_export_times(rows: DataFrame) -> DataFrame:
    """Return the latest `exported_at` for each source file of an export table."""
    return rows.groupBy("source_path").agg(F.max("exported_at").alias("exported_at"))


def source_notes(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """List the source files (sorted by path) and the business rule for each area of the mart."""
    paths = F.sort_array(F.collect_list("source_path"))
    notes = [
        inputs[table]
        .select("source_path")
        .distinct()
        .select(
            F.lit(area).alias("area"),
            F.count("*").alias("file_count"),
            F.array_join(F.transform(paths, base_name), "; ").alias("files"),
            F.lit(_SALES_RULES[area]).alias("rule"),
        )
        for area, table in SALES_TABLES.items()
    ]
    static_notes = constant_table(
        notes[0].sparkSession, SOURCE_NOTES.columns, _OTHER_NOTES
    )
    return union_all([*notes, static_notes])
