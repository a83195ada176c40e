"""Incrementally refresh stored facts to match a full rebuild as exports and sheets change.

Amazon and TikTok rows are append-only. A Temu line depends on four feeds that arrive at different
times, so their cleaned rows are persisted and each load recomputes the affected orders. A load
reads only the marketplace and month partitions of the stored lines that contain those orders.

Facts are built using the sheets stored alongside them. If those include a bundle mapping, all nine
mart tables are maintained; otherwise only the product and order facts are.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from stallbook.functions.catalog import TEMU
from stallbook.functions.text import non_empty, or_empty
from stallbook.functions.times import month_of
from stallbook.mart import bridge, facts, statements, tables, temu
from stallbook.mart.build import expand_with_stored_dimensions
from stallbook.mart.marketplaces import build_direct_lines
from stallbook.mart.statements import SALES_UPLIFT
from stallbook.mart.tables import APPLIED_EXPORTS, FACT_ORDER, ORDER_KEY, STORED_LINES
from stallbook.operators.joins import semi_join, anti_join, union_all
from stallbook.operators.sizing import broadcast_if_small
from stallbook.schemas import (
    DECIMAL,
    EXPORT_SCHEMAS,
    LONG,
    TEXT,
    TIME,
    empty_table,
    schema,
)
from stallbook.session import run_concurrently
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Transaction, Snapshot, Store, Table

_EXPORT_KEY = ("source_path", "exported_at")
_ROW_KEY_SCHEMA = schema("source_path", ("row_no", LONG))

TRACKED_ORDERS = Table(
    FACT_ORDER.name,
    schema(
        *FACT_ORDER.schema,
        ("first_load", IntegerType()),
        ("last_changed_load", IntegerType()),
    ),
    FACT_ORDER.partition_by,
)
# Each order also stores the months of its lines ('' if undated) to allow partition pruning.
_STORED_ORDERS = Table(
    FACT_ORDER.name,
    schema(*TRACKED_ORDERS.schema, ("line_months", ArrayType(TEXT))),
    FACT_ORDER.partition_by,
)
_STATEMENT_ROWS = Table(
    "statement_rows",
    schema(*EXPORT_SCHEMAS["temu_settlement"], "order_id", "export_month"),
    partition_by=("export_month",),
)
_ORDER_BATCHES = Table(
    "order_batches",
    schema(*_ROW_KEY_SCHEMA, "order_id", "batch_no", "state", ("order_date", TIME)),
)
_WAREHOUSE_LINKS = Table(
    "warehouse_links", schema("source_path", "order_reference_no", "warehouse_order_id")
)
_WAREHOUSE_ITEMS = Table(
    "warehouse_items",
    schema(*_ROW_KEY_SCHEMA, "warehouse_order_id", "erp_sku", ("quantity", DECIMAL)),
)
_TEMU_TABLES = (_STATEMENT_ROWS, _ORDER_BATCHES, _WAREHOUSE_LINKS, _WAREHOUSE_ITEMS)
_DIRECT_FEEDS = ("amazon_settlement", "tiktok_orders")


class _TemuRows(NamedTuple):
    statements: DataFrame
    batches: DataFrame
    links: DataFrame
    items: DataFrame


def get_last_load_number(store: Snapshot) -> int:
    """Return the number of the last load that applied new exports, or 0 if there is none."""
    return store.read(APPLIED_EXPORTS).select(F.max("load")).first()[0] or 0


def require_ledger(store: Snapshot, ledger: Table) -> None:
    """Raise if another kind of job wrote the stored facts, to avoid double-counting exports."""
    active_ledger = next(
        (table for table in tables.LEDGER_TABLES if store.holds(table)), None
    )
    if store.holds(STORED_LINES) and active_ledger != ledger:
        description = (
            f"facts that go by its {active_ledger.name}"
            if active_ledger
            else "a full build"
        )
        raise ValueError(
            f"{store.root.path} holds {description}, which this job would count again"
        )


def find_unapplied_exports(
    store: Snapshot, exports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `feed`, source path and export time of each export not yet applied."""
    incoming_exports = union_all(
        exports[feed].select(F.lit(feed).alias("feed"), *_EXPORT_KEY)
        for feed in EXPORT_SCHEMAS
    ).distinct()
    return anti_join(
        incoming_exports, store.read(APPLIED_EXPORTS), incoming_exports.columns
    )


def apply_load(
    store: Store,
    exports: Mapping[str, DataFrame],
    load: int,
    uplift: Decimal = SALES_UPLIFT,
) -> None:
    """Atomically apply the exports that have not been applied yet.

    An export is the set of rows sharing a source path and export time, and must arrive complete.
    """
    require_ledger(store, APPLIED_EXPORTS)
    new_exports = materialize(find_unapplied_exports(store, exports), "new-exports")
    export_keys = broadcast_if_small(new_exports)
    incoming_feeds = {
        feed: semi_join(
            exports[feed], export_keys.filter(F.col("feed") == feed), _EXPORT_KEY
        )
        for (feed,) in new_exports.select("feed").distinct().collect()
    }
    if incoming_feeds or not store.holds(STORED_LINES):
        with store.change() as draft:
            draft.append(APPLIED_EXPORTS, new_exports.withColumn("load", F.lit(load)))
            apply_row_changes(draft, incoming_feeds, None, load, uplift)


def apply_sheet_updates(
    draft: Transaction,
    sheets: Mapping[Table, DataFrame],
    uplift: Decimal = SALES_UPLIFT,
) -> None:
    """Store the cleaned sheets that have changed and apply them to all stored lines.

    This does not require the original exports and leaves the order fact unchanged.
    """

    def overwrite_if_changed(table: Table) -> bool:
        incoming = sheets[table].select(*table.columns)
        stored = draft.read(table)
        if (
            draft.holds(table)
            and incoming.exceptAll(stored).union(stored.exceptAll(incoming)).isEmpty()
        ):
            return False
        draft.overwrite(table, incoming)
        return table != tables.TARGET_TABLE

    lines_affected = run_concurrently(
        draft.spark, *(partial(overwrite_if_changed, table) for table in sheets)
    )
    if any(lines_affected) and draft.holds(STORED_LINES):
        direct_lines = facts.restore_source_skus(
            draft.read(STORED_LINES).filter(F.col("platform") != TEMU)
        )
        temu_lines = _build_temu_lines(
            draft, _TemuRows(*map(draft.read, _TEMU_TABLES)), uplift
        )
        enriched_lines = _enrich_with_products(
            draft, union_all([direct_lines, temu_lines])
        )
        lines = draft.overwrite(STORED_LINES, enriched_lines)
        if draft.holds(tables.BUNDLE_MAPPING):
            draft.forget(tables.PRODUCT_EXPANDED, tables.UNMATCHED_SKU)
            _update_derived_tables(draft, lines, lines.limit(0))


def apply_row_changes(
    draft: Transaction,
    incoming_feeds: Mapping[str, DataFrame],
    removed_paths: DataFrame | None,
    load: int,
    uplift: Decimal = SALES_UPLIFT,
) -> None:
    """Delete all rows sourced from `removed_paths` and add the rows in `incoming_feeds`."""
    rows = {
        feed: union_all(
            [
                empty_table(draft.spark, feed_schema),
                *filter(None, [incoming_feeds.get(feed)]),
            ]
        )
        for feed, feed_schema in EXPORT_SCHEMAS.items()
    }

    def remove_by_path(table: Table) -> DataFrame:
        if removed_paths is None:
            return empty_table(draft.spark, table.schema)
        return draft.remove(table, removed_paths, ["source_path"])

    removed_lines, *removed_temu_rows = run_concurrently(
        draft.spark,
        *(partial(remove_by_path, table) for table in (STORED_LINES, *_TEMU_TABLES)),
    )
    snapshot = draft.frozen()
    empty_lines = empty_table(draft.spark, STORED_LINES.schema)

    def stage_temu_changes() -> tuple[_TemuRows | None, DataFrame]:
        if removed_paths is None and incoming_feeds.keys() <= set(_DIRECT_FEEDS):
            return None, empty_lines
        new_rows = _store_temu_rows(draft, rows)
        changed_rows = _TemuRows(
            *map(union_all, zip(new_rows, removed_temu_rows, strict=True))
        )
        return new_rows, _find_affected_orders(snapshot, changed_rows)

    def find_temu_rows() -> _TemuRows | None:
        return new_temu_rows and _collect_rows_for_orders(
            snapshot, new_temu_rows, temu_orders
        )

    def remove_affected_orders() -> DataFrame:
        orders = draft.remove(_STORED_ORDERS, affected_keys, ORDER_KEY)
        return (
            materialize(orders, "reopened-orders")
            if snapshot.holds(FACT_ORDER)
            else orders
        )

    direct_lines = _enrich_with_products(
        snapshot, build_direct_lines(*(rows[feed] for feed in _DIRECT_FEEDS))
    )
    added_lines, (new_temu_rows, temu_orders) = run_concurrently(
        draft.spark,
        partial(draft.append, STORED_LINES, direct_lines),
        stage_temu_changes,
    )
    affected_keys = union_all([added_lines, removed_lines, temu_orders]).select(
        *ORDER_KEY
    )
    previous_orders, temu_rows = run_concurrently(
        draft.spark, remove_affected_orders, find_temu_rows
    )
    order_months = previous_orders.select(
        *ORDER_KEY, F.explode("line_months").alias("month")
    )
    order_months = order_months.withColumn("month", non_empty("month"))

    def find_retained_lines() -> DataFrame:
        return snapshot.find(
            STORED_LINES,
            order_months.filter(F.col("platform") != TEMU),
            order_months.columns,
        )

    def rebuild_temu_lines() -> tuple[DataFrame, DataFrame]:
        stale_lines = draft.remove(
            STORED_LINES,
            order_months.filter(F.col("platform") == TEMU),
            order_months.columns,
        )
        if temu_rows is None:
            return stale_lines, empty_lines
        lines = _enrich_with_products(
            snapshot, _build_temu_lines(snapshot, temu_rows, uplift)
        )
        return stale_lines, draft.append(STORED_LINES, lines)

    retained_lines, (stale_lines, rebuilt_lines) = run_concurrently(
        draft.spark, find_retained_lines, rebuild_temu_lines
    )

    def update_orders() -> None:
        _store_orders(
            draft,
            union_all([retained_lines, added_lines, rebuilt_lines]),
            previous_orders,
            load,
        )

    def update_other_tables() -> None:
        if draft.holds(tables.BUNDLE_MAPPING):
            _update_derived_tables(
                draft,
                added_lines.union(rebuilt_lines),
                removed_lines.union(stale_lines),
            )

    run_concurrently(draft.spark, update_orders, update_other_tables)


def _enrich_with_products(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    mapping = snapshot.read(tables.SKU_MAPPING)
    master = snapshot.read(tables.SKU_MASTER)
    return facts.stored_lines(lines, mapping, master)


def _store_temu_rows(
    draft: Transaction, incoming_feeds: Mapping[str, DataFrame]
) -> _TemuRows:
    """Clean, store and return the new rows of the four Temu feeds."""
    cleaned_by_table = {
        _ORDER_BATCHES: bridge.order_batches(incoming_feeds["temu_order_info"]),
        _WAREHOUSE_LINKS: bridge.warehouse_links(
            incoming_feeds["warehouse_orders"], "source_path"
        ),
        _WAREHOUSE_ITEMS: bridge.warehouse_items(incoming_feeds["warehouse_products"]),
    }
    stored_rows = run_concurrently(
        draft.spark,
        partial(_store_statement_rows, draft, incoming_feeds["temu_settlement"]),
        *(
            partial(draft.append, table, rows)
            for table, rows in cleaned_by_table.items()
        ),
    )
    return _TemuRows(*stored_rows)


def _store_statement_rows(draft: Transaction, rows: DataFrame) -> DataFrame:
    """Store statement rows, forward-filling order IDs across each file's new and existing rows."""
    existing_rows = draft.remove(_STATEMENT_ROWS, rows, ["source_path"]).select(
        *rows.columns
    )
    filled_rows = statements.forward_fill_order_ids(rows.unionByName(existing_rows))
    rows_with_month = filled_rows.withColumn("export_month", month_of("exported_at"))
    return draft.append(_STATEMENT_ROWS, rows_with_month)


def _find_affected_orders(snapshot: Snapshot, changed_rows: _TemuRows) -> DataFrame:
    """Return the Temu orders that the changed rows reference directly or via a shipment batch."""
    affected_links = snapshot.find(
        _WAREHOUSE_LINKS, changed_rows.items, ["warehouse_order_id"]
    )
    batch_keys = changed_rows.links.union(affected_links).selectExpr(
        "order_reference_no AS batch_no"
    )
    affected_batches = snapshot.find(_ORDER_BATCHES, batch_keys, ["batch_no"])
    order_id_dfs = (
        rows.select("order_id")
        for rows in (changed_rows.statements, changed_rows.batches, affected_batches)
    )
    orders = materialize(union_all(order_id_dfs).distinct(), "touched-orders")
    return orders.withColumn("platform", F.lit(TEMU))


def _collect_rows_for_orders(
    snapshot: Snapshot, new_rows: _TemuRows, orders: DataFrame
) -> _TemuRows:
    """Return the new rows plus the stored rows needed to rebuild the lines of `orders`."""

    def union_with_stored(rows: DataFrame, table: Table, keys: DataFrame) -> DataFrame:
        return rows.union(snapshot.find(table, keys, keys.columns))

    orders = orders.select("order_id")
    # Exclude files that gained rows, since `new_rows` already contains them in full.
    other_file_rows = anti_join(
        snapshot.find(_STATEMENT_ROWS, orders, ["order_id"]),
        new_rows.statements,
        ["source_path"],
    )
    batches = union_with_stored(new_rows.batches, _ORDER_BATCHES, orders)
    references = batches.selectExpr("batch_no AS order_reference_no")
    links = union_with_stored(new_rows.links, _WAREHOUSE_LINKS, references)
    items = union_with_stored(
        new_rows.items, _WAREHOUSE_ITEMS, links.select("warehouse_order_id")
    )
    return _TemuRows(new_rows.statements.union(other_file_rows), batches, links, items)


def _build_temu_lines(
    snapshot: Snapshot, rows: _TemuRows, uplift: Decimal
) -> DataFrame:
    warehouse_lines = bridge.warehouse_lines(rows.links.drop("source_path"), rows.items)
    shipments = bridge.order_shipments(rows.batches, warehouse_lines)
    entries = statements.aggregate_net_entries(
        statements.parse_statement_lines(rows.statements), uplift
    )
    master = snapshot.read(tables.SKU_MASTER)
    return temu.allocate_sales_lines(
        temu.build_order_components(entries, shipments, master)
    )


def _store_orders(
    draft: Transaction, lines: DataFrame, previous_orders: DataFrame, load: int
) -> None:
    """Aggregate and store orders, tracking the loads that created and last changed each one.

    `lines` must contain every line of the affected orders.
    """
    values = F.struct(
        *(column for column in FACT_ORDER.columns if column not in ORDER_KEY)
    )
    previous_values = previous_orders.select(
        *ORDER_KEY, "first_load", "last_changed_load", values.alias("before")
    )
    is_unchanged = values.eqNullSafe(F.col("before"))
    audit_columns = {
        "first_load": F.coalesce("first_load", F.lit(load)),
        "last_changed_load": F.when(is_unchanged, F.col("last_changed_load")).otherwise(
            load
        ),
    }
    orders = facts.fact_order(lines, line_months=F.collect_set(or_empty("month")))
    # Keys are unique and non-null here, so a plain join can reuse the aggregation's partitioning.
    draft.append(
        _STORED_ORDERS,
        orders.join(previous_values, list(ORDER_KEY), "left").withColumns(
            audit_columns
        ),
    )


def _update_derived_tables(
    draft: Transaction, added_lines: DataFrame, removed_lines: DataFrame
) -> None:
    def update_expansion() -> None:
        # An order's lines from one file are always removed together, so this key is sufficient.
        draft.remove(
            tables.PRODUCT_EXPANDED, removed_lines, (*ORDER_KEY, "source_path", "month")
        )
        draft.append(
            tables.PRODUCT_EXPANDED,
            expand_with_stored_dimensions(draft, added_lines),
            clustered=True,
        )

    def update_unmatched() -> None:
        unmatched_skus = facts.update_unmatched_skus(
            draft.read(tables.UNMATCHED_SKU), added_lines, removed_lines
        )
        draft.overwrite(tables.UNMATCHED_SKU, unmatched_skus)

    applied_exports = draft.read(APPLIED_EXPORTS)
    notes = facts.source_notes(
        {feed: applied_exports.filter(F.col("feed") == feed) for feed in EXPORT_SCHEMAS}
    )
    update_notes = partial(draft.overwrite, tables.SOURCE_NOTES, notes)
    run_concurrently(draft.spark, update_expansion, update_unmatched, update_notes)
