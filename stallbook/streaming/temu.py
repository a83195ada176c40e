"""Streaming writers for Temu statements and shipments.

State is persisted in tables and joined with each micro-batch. A keyed stateful operator would
route all rows of a large file, or of a shared shipment batch, through a single task.
"""

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stallbook.functions.amounts import sum_columns
from stallbook.functions.text import is_blank
from stallbook.functions.times import month_of
from stallbook.mart import bridge, statements
from stallbook.mart.statements import ENTRY_KEY, SALES_UPLIFT
from stallbook.mart.tables import SALES_AMOUNTS
from stallbook.operators.joins import semi_join, look_up, union_all
from stallbook.schemas import LONG, TEMU_MONEY_COLUMNS, TIME, decimal_fields, schema
from stallbook.storage.store import Transaction, Table
from stallbook.streaming.sink import store_writer

_MATCH_KEY = ("order_id", "batch_no", "warehouse_order_id")

# Stores raw sums alongside net amounts, because netting only applies to an order's full totals.
NETTED_ORDERS = Table(
    "netted_orders",
    schema(
        "source_path",
        "order_id",
        *decimal_fields("quantity", *SALES_AMOUNTS),
        "settlement_status",
        *decimal_fields(*TEMU_MONEY_COLUMNS),
        "export_month",
    ),
    partition_by=("export_month",),
)
# Per-file state: the latest row with an order ID, and the month partition of the file's orders.
_OPEN_ORDERS = Table(
    "open_orders",
    schema("source_path", ("row_no", LONG), "po_order_id", "export_month"),
)

WAREHOUSE_MATCHES = Table(
    "warehouse_matches",
    schema(*_MATCH_KEY, ("matched_at", TIME), "month"),
    partition_by=("month",),
)
# Every reference to a shipment batch seen so far, from either an order or a warehouse order.
_BATCH_REFERENCES = Table(
    "batch_mentions",
    schema(*_MATCH_KEY, ("exported_at", TIME), "month"),
    partition_by=("month",),
)


def settlement_writer(
    rows: DataFrame, output_dir: str, uplift: Decimal = SALES_UPLIFT
) -> DataStreamWriter:
    """Return a writer that nets statement rows per order across micro-batches.

    Rows must arrive in order within each file.
    """
    return store_writer(rows, output_dir, partial(_upsert_netted_orders, uplift=uplift))


def _upsert_netted_orders(draft: Transaction, rows: DataFrame, uplift: Decimal) -> None:
    carryover_rows = draft.find(_OPEN_ORDERS, rows, ["source_path"])
    # Carryover rows only seed the order ID forward fill; their amounts are already in the sums.
    with_carryover = union_all(
        [rows, carryover_rows.withColumn("carried", F.lit(True))]
    )
    # A file keeps the month of its first micro-batch, which identifies its orders' partition.
    month = F.coalesce(F.max("export_month"), month_of(F.min("exported_at")))
    file_state = draft.upsert(
        _OPEN_ORDERS,
        with_carryover.filter(~is_blank("po_order_id"))
        .groupBy("source_path")
        .agg(
            F.max(F.struct("row_no", "po_order_id")).alias("last"),
            month.alias("export_month"),
        )
        .select("source_path", "last.*", "export_month"),
        ["source_path"],
    )

    key = (*ENTRY_KEY, "export_month")
    sum_exprs = sum_columns("quantity", *TEMU_MONEY_COLUMNS)
    lines = statements.parse_statement_lines(
        statements.forward_fill_order_ids(with_carryover).filter("carried IS NULL")
    )
    batch_totals = look_up(
        lines.groupBy(*ENTRY_KEY).agg(*sum_exprs),
        file_state["source_path", "export_month"],
        ["source_path"],
    )
    stored_totals = semi_join(
        draft.find(NETTED_ORDERS, file_state, ["source_path", "export_month"]),
        batch_totals,
        key,
    )
    updated_totals = (
        union_all([batch_totals, stored_totals]).groupBy(*key).agg(*sum_exprs)
    )
    draft.upsert(
        NETTED_ORDERS, statements.with_net_amounts(updated_totals, uplift), key
    )


def warehouse_match_writer(
    order_info: DataFrame,
    warehouse_orders: DataFrame,
    output_dir: str,
    max_gap: timedelta = timedelta(days=45),
) -> DataStreamWriter:
    """Return a writer that matches orders to warehouse orders in the same shipment batch.

    Their export times must be within `max_gap` of each other. Either side may arrive first or
    arbitrarily late: `max_gap` limits which stored references are read, not which are retained.
    """
    orders = bridge.order_batches(order_info, "exported_at").filter(
        "batch_no IS NOT NULL"
    )
    links = bridge.warehouse_links(warehouse_orders, "exported_at")
    shipments = links.withColumnRenamed("order_reference_no", "batch_no")
    batch_refs = union_all([orders, shipments]).select(
        *_MATCH_KEY, "exported_at", month_of("exported_at").alias("month")
    )
    return store_writer(
        batch_refs, output_dir, partial(_upsert_warehouse_matches, max_gap=max_gap)
    )


def _upsert_warehouse_matches(
    draft: Transaction, mentions: DataFrame, max_gap: timedelta
) -> None:
    snapshot = draft.frozen()
    new_refs = draft.append(_BATCH_REFERENCES, mentions.distinct())
    gap = F.make_dt_interval(secs=F.lit(max_gap.total_seconds()))
    month_range = new_refs.select(
        month_of(F.min("exported_at") - gap), month_of(F.max("exported_at") + gap)
    )
    partition_filter = F.col("month").between(*month_range.first())
    stored_refs = snapshot.find(
        _BATCH_REFERENCES, new_refs, ["batch_no"], within=partition_filter
    )
    stored_matches = snapshot.find(WAREHOUSE_MATCHES, new_refs, ["batch_no"])
    stored_match_times = stored_matches.selectExpr(
        *_MATCH_KEY, "matched_at AS known_at"
    )

    pairs = _join_match_pairs(new_refs, new_refs.union(stored_refs), gap).union(
        _join_match_pairs(stored_refs, new_refs, gap)
    )
    matches = (
        pairs.groupBy(*_MATCH_KEY).agg(F.min("matched_at").alias("matched_at")).dropna()
    )
    updates = look_up(matches, stored_match_times, _MATCH_KEY).filter(
        "known_at IS NULL OR matched_at < known_at"
    )
    draft.upsert(
        WAREHOUSE_MATCHES,
        updates.withColumn("month", month_of("matched_at")),
        _MATCH_KEY,
    )


def _join_match_pairs(
    order_refs: DataFrame, warehouse_refs: DataFrame, max_gap: Column
) -> DataFrame:
    """Return each batch's (order, warehouse order) pairs with the earliest match time, or null."""

    def collect_export_times(mentions: DataFrame, id_col: str) -> DataFrame:
        grouped = mentions.filter(F.isnotnull(id_col)).groupBy("batch_no", id_col)
        return grouped.agg(F.collect_set("exported_at").alias(f"{id_col}_times"))

    def earliest_match_time(order_time: Column) -> Column:
        times_within_gap = F.filter(
            "warehouse_order_id_times", lambda time: F.abs(time - order_time) <= max_gap
        )
        return F.array_min(
            F.transform(times_within_gap, lambda time: F.greatest(time, order_time))
        )

    matched_at = F.array_min(F.transform("order_id_times", earliest_match_time))
    return (
        collect_export_times(order_refs, "order_id")
        .join(collect_export_times(warehouse_refs, "warehouse_order_id"), "batch_no")
        .select(*_MATCH_KEY, matched_at.alias("matched_at"))
    )
