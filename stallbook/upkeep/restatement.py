"""Restate the stored product fact after a business rule or the listing mapping changes.

Any stored tables derived from that fact are updated in the same transaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.mart import facts, tables
from stallbook.mart.build import expand_with_stored_dimensions, write_unmatched_csv
from stallbook.mart.dimensions import resolve_skus
from stallbook.mart.tables import (
    APPLIED_EXPORTS,
    GMV,
    ORDER_KEY,
    PRODUCT_ATTRIBUTES,
    STORED_LINES,
)
from stallbook.operators.joins import semi_join
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Transaction, Store

_PARTITION_COLUMNS = STORED_LINES.partition_by


def restate_month(
    store: Store, recomputed_lines: DataFrame, platform: str, month: str
) -> DataFrame:
    """Overwrite one (platform, month) partition with the matching rows of `recomputed_lines`.

    Returns the new line count and the GMV before and after for every stored platform and month.
    """
    if store.holds(APPLIED_EXPORTS):
        raise ValueError(
            f"{store.root.path} is kept by loads, which would undo a restated month"
        )
    lines_before = store.read(STORED_LINES)
    partition_filter = (F.col("platform") == platform) & (F.col("month") == month)
    with store.change() as txn:
        stale_lines = txn.take_partitions(
            STORED_LINES, lines_before.filter(partition_filter)
        )
        new_lines = txn.append(STORED_LINES, recomputed_lines.filter(partition_filter))
        if txn.holds(tables.PRODUCT_EXPANDED):
            _rebuild_expanded_rows(txn, stale_lines, new_lines)
        if txn.holds(tables.FACT_ORDER):
            affected_lines = stale_lines.unionByName(new_lines)
            orders = facts.fact_order(
                semi_join(txn.read(STORED_LINES), affected_lines, ORDER_KEY)
            )
            txn.remove(tables.FACT_ORDER, affected_lines, ORDER_KEY)
            txn.append(tables.FACT_ORDER, orders)
    lines_after = store.read(STORED_LINES)
    return (
        lines_before.select(*_PARTITION_COLUMNS, F.col(GMV).alias("before"))
        .unionByName(
            lines_after.select(*_PARTITION_COLUMNS, F.col(GMV).alias("after")),
            allowMissingColumns=True,
        )
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("after").alias("line_count"),
            total("before").alias("gmv_before"),
            total("after").alias("gmv_after"),
        )
    )


def restate_mapping(store: Store, mapping: DataFrame, master: DataFrame) -> DataFrame:
    """Apply a listing mapping to the stored lines and return a summary of the remapped SKUs.

    The mapping fully replaces the previous one: a line keeps its source ERP SKU but loses any
    values that came only from the old mapping. Unchanged partitions are not rewritten. Expanded
    rows get their attributes from the ERP SKU alone, so their partitions are rebuilt only when an
    ERP SKU changes.
    """
    product = F.struct("erp_sku", "master_sku", *PRODUCT_ATTRIBUTES)
    stored_lines = facts.restore_source_skus(
        store.read(STORED_LINES).withColumn("old", product)
    )
    with store.change() as txn:
        mapping = txn.overwrite(tables.SKU_MAPPING, mapping)
        changed_lines = resolve_skus(stored_lines, mapping, master).filter(
            product != F.col("old")
        )
        erp_sku_changed = F.expr("bool_or(old.erp_sku != erp_sku) AS recoded")
        changed_partitions = materialize(
            changed_lines.groupBy(*_PARTITION_COLUMNS).agg(erp_sku_changed),
            "changed-months",
        )
        stale_lines = facts.restore_source_skus(
            txn.take_partitions(STORED_LINES, changed_partitions)
        )
        txn.append(
            STORED_LINES, resolve_skus(stale_lines, mapping, master), clustered=True
        )
        if txn.holds(tables.PRODUCT_EXPANDED):
            partitions_to_rebuild = changed_partitions.filter("recoded")
            _rebuild_expanded_rows(
                txn,
                partitions_to_rebuild,
                txn.read_partitions(STORED_LINES, partitions_to_rebuild),
            )
        txn.overwrite(
            tables.UNMATCHED_SKU, facts.unmatched_skus(txn.read(STORED_LINES))
        )
    return (
        changed_lines.filter("old.erp_sku != erp_sku OR old.master_sku != master_sku")
        .groupBy(
            "platform",
            "clean_platform_sku",
            F.col("old.erp_sku").alias("old_erp_sku"),
            F.col("old.master_sku").alias("old_master_sku"),
            F.col("old.flavor").alias("old_flavor"),
            F.col("erp_sku").alias("new_erp_sku"),
            F.col("master_sku").alias("new_master_sku"),
            F.col("flavor").alias("new_flavor"),
        )
        .agg(F.count("*").alias("line_count"), total(GMV).alias("gmv"))
    )


def replace_mapping(store: Store, mapping: DataFrame) -> DataFrame:
    """Replace the mapping of a complete stored mart and rewrite its unmatched SKU CSV.

    The original exports are not required. Returns the remapped SKUs and whether each listing's
    mapping entry was 'added', 'deleted' or 'changed'.
    """
    if not store.holds(*tables.MART_TABLES):
        raise FileNotFoundError(f"There is no complete mart at {store.root.path}")
    listing_key = ["platform", "clean_platform_sku"]
    old_mapping = store.read(tables.SKU_MAPPING)
    remapped_skus = restate_mapping(store, mapping, store.read(tables.SKU_MASTER))
    write_unmatched_csv(store)
    change_type = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("is"), "deleted")
        .otherwise("changed")
    )
    return (
        remapped_skus.join(
            old_mapping.selectExpr(*listing_key, "true AS was"), listing_key, "left"
        )
        .join(
            store.read(tables.SKU_MAPPING).selectExpr(*listing_key, "true AS `is`"),
            listing_key,
            "left",
        )
        .select(
            *listing_key,
            change_type.alias("mapping_change"),
            *remapped_skus.columns[len(listing_key) :],
        )
    )


def _rebuild_expanded_rows(
    txn: Transaction, stale_partitions: DataFrame, lines: DataFrame
) -> None:
    txn.take_partitions(tables.PRODUCT_EXPANDED, stale_partitions)
    txn.append(
        tables.PRODUCT_EXPANDED,
        expand_with_stored_dimensions(txn, lines),
        clustered=True,
    )
