"""Audit the joins from Temu orders to shipped items for missing matches and double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.mart.tables import GMV
from stallbook.operators.components import connected_components
from stallbook.operators.joins import look_up, union_all
from stallbook.storage.scratch import materialize

# Order match stages, from unmatched to fully resolved.
STAGES = ("no_order_info", "no_batch", "no_warehouse_order", "no_items", "resolved")


def compute_shipment_coverage(entries: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each order's furthest match stage, statement count and GMV.

    `batches` is the output of `with_batch_progress`.
    """
    stage_index = F.expr(
        "CASE WHEN has_items THEN 4 WHEN NOT has_items THEN 3"
        " WHEN batch_no IS NOT NULL THEN 2 ELSE 1 END"
    )
    order_stages = union_all(
        [
            entries.select("order_id", F.lit(0).alias("steps"), GMV),
            batches.select("order_id", stage_index.alias("steps")),
        ]
    )
    return order_stages.groupBy("order_id").agg(
        F.get(F.lit(list(STAGES)), F.max("steps")).alias("stage"),
        F.count(GMV).alias("statement_count"),
        total(GMV).alias("gmv"),
    )


def find_linked_order_groups(
    batches: DataFrame, warehouse_links: DataFrame
) -> DataFrame:
    """Label each order with the smallest order id and the size of its connected component.

    Orders are connected if they share a batch or a warehouse order, directly or transitively.
    """
    order_batches = materialize(
        batches.select("order_id", "batch_no").distinct(), "packed"
    )
    batched_orders = order_batches.filter("batch_no IS NOT NULL")
    batch_representatives = _find_group_representatives(batched_orders, "batch_no")
    # Orders in a batch are already connected, so the warehouse join needs only one representative.
    warehouse_orders = look_up(
        warehouse_links.withColumnRenamed("order_reference_no", "batch_no"),
        batch_representatives.selectExpr("batch_no", "leader AS order_id"),
        ["batch_no"],
        "inner",
    )
    edges = _build_star_edges(
        batched_orders, batch_representatives, "batch_no"
    ).unionByName(
        _build_star_edges(
            warehouse_orders,
            _find_group_representatives(warehouse_orders, "warehouse_order_id"),
            "warehouse_order_id",
        )
    )
    order_components = connected_components(edges).withColumnRenamed("node", "order_id")
    groups = order_components.groupBy("component").agg(
        F.min("order_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        order_batches.select("order_id")
        .distinct()
        .join(look_up(order_components, groups, ["component"]), "order_id", "left")
        .selectExpr(
            "order_id",
            "coalesce(group_id, order_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _find_group_representatives(orders: DataFrame, group_key: str) -> DataFrame:
    return orders.groupBy(group_key).agg(
        F.min("order_id").alias("leader"), F.count("*").alias("rows")
    )


def _build_star_edges(
    orders: DataFrame, representatives: DataFrame, group_key: str
) -> DataFrame:
    """Link each order to its group's representative: one edge per order instead of all pairs."""
    return (
        look_up(orders, representatives.filter("rows > 1"), [group_key], "inner")
        .filter("order_id != leader")
        .selectExpr("leader AS a", "order_id AS b")
    )
