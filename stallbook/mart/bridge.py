"""The trail from a Temu order, through its batches and warehouse orders, to the items shipped.

Temu statements carry neither dates, states nor reliable item codes; all three come from here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import quantity, total, sum_columns
from stallbook.functions.catalog import batch_numbers, item_code
from stallbook.functions.states import state_code
from stallbook.functions.text import or_empty, strip
from stallbook.functions.times import wall_clock
from stallbook.operators.joins import look_up, anti_join, union_all
from stallbook.operators.ordering import first_non_empty, deduplicate_by_key
from stallbook.operators.sizing import should_repartition_by_key
from stallbook.schemas import ROW_ORDER
from stallbook.storage.scratch import materialize


def order_batches(order_info: DataFrame, *extra: str) -> DataFrame:
    """One row per batch number that an order's row lists, or one with a null if it lists none."""
    listed = order_info.select(
        *ROW_ORDER,
        strip("po_order_id").alias("order_id"),
        batch_numbers("batch_numbers").alias("batches"),
        state_code("recipient_state").alias("state"),
        wall_clock("created_time").alias("order_date"),
        *extra,
    ).filter("order_id != ''")
    return listed.select(
        "*", F.posexplode_outer("batches").alias("index", "batch_no")
    ).selectExpr(
        *ROW_ORDER,
        "coalesce(index, 0) + 1 AS batch_position",
        "order_id",
        "batch_no",
        "state",
        "order_date",
        *extra,
    )


def warehouse_links(warehouse_orders: DataFrame, *extra: str) -> DataFrame:
    """The rows that tie an order reference to a warehouse order, repeats included."""
    return warehouse_orders.select(
        strip("order_reference_no").alias("order_reference_no"),
        strip("warehouse_order_id").alias("warehouse_order_id"),
        *extra,
    ).filter("order_reference_no != '' AND warehouse_order_id != ''")


def warehouse_items(warehouse_products: DataFrame) -> DataFrame:
    """The rows that name an item of a warehouse order, repeats included."""
    return warehouse_products.select(
        *ROW_ORDER,
        strip("warehouse_order_id").alias("warehouse_order_id"),
        item_code("erp_sku").alias("erp_sku"),
        quantity("quantity").alias("quantity"),
    ).filter("warehouse_order_id != '' AND erp_sku != ''")


def warehouse_lines(links: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct items under each order reference; `erp_sku` is '' for a link without items.

    Warehouse exports overlap, so an item that is listed again is dropped rather than added.
    """
    if all(
        should_repartition_by_key(rows, "warehouse_order_id") for rows in (links, items)
    ):
        links, items = (
            rows.repartition("warehouse_order_id") for rows in (links, items)
        )
    firsts = deduplicate_by_key(items, ["warehouse_order_id", "erp_sku"], ROW_ORDER)
    return (
        links.distinct()
        .join(firsts, "warehouse_order_id", "left")
        .select(
            "order_reference_no",
            "warehouse_order_id",
            or_empty("erp_sku").alias("erp_sku"),
            "quantity",
        )
    )


def with_batch_progress(batches: DataFrame, shipped: DataFrame) -> DataFrame:
    """Add whether a batch `has_items` in the `warehouse_lines`; null if it isn't in them at all."""
    progress = (
        _key_by_batch_no(shipped)
        .groupBy("batch_no")
        .agg(F.expr("max(erp_sku != '') AS has_items"))
    )
    return look_up(batches, progress, ["batch_no"])


def build_order_sku_bridge(batches: DataFrame, shipped: DataFrame) -> DataFrame:
    """Each distinct batch of each order with its `warehouse_lines`, and '' where the trail ends.

    Dead ends are kept only for orders that reach no item at all. They are found apart from the
    matches, because only an inner join can be split when a batch is hot on the warehouse's side.
    """
    listed = materialize(
        with_batch_progress(_deduplicate_order_batches(batches), shipped), "batches"
    )
    with_items = listed.filter("has_items")
    stranded = anti_join(
        listed.filter("has_items IS NOT TRUE"), with_items, ["order_id"]
    )
    traced = (
        with_items.unionByName(stranded.filter("NOT has_items"))
        .join(_key_by_batch_no(shipped), "batch_no")
        .filter("has_items = (erp_sku != '')")
    )
    trail = ["batch_no", "warehouse_order_id", "erp_sku"]
    return (
        union_all([traced, stranded.filter("has_items IS NULL")])
        .fillna("", trail)
        .select("order_id", *trail, "quantity", "state", "order_date")
    )


def order_shipments(batches: DataFrame, shipped: DataFrame) -> DataFrame:
    """One row per order: its state and date, its distinct shipped `items` and their quantity.

    State and date are the first and the earliest among the order's `order_sku_bridge` rows. That
    bridge isn't built: items are summed per batch first, so a batch with any number of warehouse
    orders meets its orders as one row per item.
    """
    is_item = F.isnotnull("erp_sku")

    def least_on_bridge(column: str) -> Column:
        on_items = F.min(F.when(is_item, F.col(column)))
        return F.when(F.bool_or(is_item), on_items).otherwise(F.min(column))

    def per_item(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id", "erp_sku").agg(
            *sum_columns("quantity"),
            F.min("order_date").alias("order_date"),
            first_non_empty("state", ROW_ORDER).alias("first_state"),
        )

    batch_items = (
        _key_by_batch_no(shipped)
        .filter("quantity IS NOT NULL")
        .groupBy("batch_no", "erp_sku")
        .agg(*sum_columns("quantity"))
    )
    # Rows without a batch travel by their order, or they would all meet in one task.
    routed = batches.withColumns(
        {
            "route": F.coalesce("batch_no", "order_id"),
            "has_batch": F.isnotnull("batch_no"),
        }
    )
    if should_repartition_by_key(routed, "route"):
        routed = routed.repartition("route")
        same_batch = F.expr("route = batch_no")
    else:
        # Null-safe keys get a shuffle of their own, at which a hot batch can be split.
        same_batch = F.equal_null("route", "batch_no")
    mentions = _deduplicate_order_batches(routed, ["route", "has_batch"])
    traced = mentions.join(batch_items, F.col("has_batch") & same_batch, "left")
    if should_repartition_by_key(batches, "order_id"):
        order_items = per_item(traced.repartition("order_id"))
    else:
        # These sums are all kept, so listing them ahead of the shuffle would only make them wider.
        order_items = per_item(traced).repartition("order_id")
    return order_items.groupBy("order_id").agg(
        or_empty(least_on_bridge("first_state")["state"]).alias("state"),
        least_on_bridge("order_date").alias("order_date"),
        F.collect_list(F.when(is_item, F.struct("erp_sku", "quantity"))).alias("items"),
        total("quantity").alias("item_quantity"),
    )


def _deduplicate_order_batches(
    batches: DataFrame, batch_key: Sequence[str] = ("batch_no",)
) -> DataFrame:
    """The first row per order and batch. As one struct, its path is shuffled only once."""
    first = F.min(F.struct(*ROW_ORDER, "state", "order_date")).alias("first")
    key = (*batch_key, "order_id")
    return batches.groupBy(*key).agg(first).select(*key, "first.*")


def _key_by_batch_no(shipped: DataFrame) -> DataFrame:
    return shipped.withColumnRenamed("order_reference_no", "batch_no")
