"""Merge logic for tables where a later export supersedes an earlier one.

Both merges retain the history that their current rows are derived from, which makes them
idempotent and independent of load order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, money, total
from stallbook.functions.catalog import SETTLED, UNSETTLED
from stallbook.functions.text import strip
from stallbook.functions.times import month_of, wall_clock
from stallbook.mart.marketplaces import is_amazon_header
from stallbook.mart.statements import ENTRY_KEY
from stallbook.mart.tables import GMV
from stallbook.operators.joins import semi_join, look_up
from stallbook.operators.sieve import bloom_anti_join, bloom_prefilter
from stallbook.schemas import DECIMAL, LONG, ROW_ORDER, TIME, decimal_fields, schema
from stallbook.session import run_concurrently
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Store, Table

# Amazon provides no transaction ID, so these columns form a composite key.
_TRANSACTION_KEY = (
    "order_id",
    "settlement_id",
    "date_time",
    "transaction_type",
    "sku",
    "total_amount",
)
_EXPORT_MONTH_PARTITION = ("export_month",)
# The posting month is derived from the transaction key, so loads can prune partitions.
_POSTING_MONTH_PARTITION = ("posting_month",)

TEMU_ENTRIES = Table(
    "temu_entries",
    schema(
        *ENTRY_KEY,
        "settlement_status",
        (GMV, DECIMAL),
        ("exported_at", TIME),
        "export_month",
    ),
    _EXPORT_MONTH_PARTITION,
)
_MERGED_STATEMENTS = Table(
    "merged_statements",
    schema("source_path", ("exported_at", TIME), ("checksum", LONG)),
)
TEMU_STATUS = Table(
    "temu_status",
    schema(
        "order_id",
        "settlement_status",
        *decimal_fields("gmv", "superseded_gmv"),
        ("entry_count", LONG),
        "export_month",
    ),
    _EXPORT_MONTH_PARTITION,
)
AMAZON_ROWS = Table(
    "amazon_rows",
    schema(
        "source_path",
        ("row_no", LONG),
        ("exported_at", TIME),
        *_TRANSACTION_KEY,
        "transaction_status",
        "posting_month",
    ),
    _POSTING_MONTH_PARTITION,
)
AMAZON_TRANSACTIONS = Table(
    "amazon_transactions",
    schema(*AMAZON_ROWS.schema, ("file_count", LONG)),
    _POSTING_MONTH_PARTITION,
)


def merge_temu_entries(store: Store, entries: DataFrame) -> None:
    """Merge timestamped entries from complete statements into the per-order Temu status table.

    A changed statement replaces all of its stored entries, unless it is older than they are.
    """
    incoming_statements = entries.groupBy("source_path").agg(
        F.max("exported_at").alias("exported_at"),
        F.bit_xor(F.xxhash64("order_id", GMV, "exported_at")).alias("checksum"),
    )
    merged_statements = store.read(_MERGED_STATEMENTS).toDF(
        "source_path", "merged_at", "merged_checksum"
    )
    changed_statements = materialize(
        look_up(incoming_statements, merged_statements, ["source_path"]).filter(
            "merged_at IS NULL OR (exported_at >= merged_at AND checksum != merged_checksum)"
        ),
        "statements",
    )
    if changed_statements.isEmpty():
        return
    replaced_keys = changed_statements.select(
        "source_path", month_of("merged_at").alias("export_month")
    ).dropna()
    entries_with_month = entries.withColumn("export_month", month_of("exported_at"))
    new_entries = semi_join(entries_with_month, changed_statements, ["source_path"])
    with store.change() as txn:
        removed_entries, _ = run_concurrently(
            store.spark,
            lambda: txn.remove(TEMU_ENTRIES, replaced_keys, replaced_keys.columns),
            lambda: txn.upsert(_MERGED_STATEMENTS, changed_statements, ["source_path"]),
        )
        snapshot = txn.frozen()
        added_entries = txn.append(TEMU_ENTRIES, new_entries)
        affected_orders = added_entries.union(removed_entries).select("order_id")
        txn.remove(TEMU_STATUS, affected_orders, ["order_id"])
        retained_entries = snapshot.find(TEMU_ENTRIES, affected_orders, ["order_id"])
        txn.append(
            TEMU_STATUS, _compute_order_status(added_entries.union(retained_entries))
        )


def read_temu_status(store: Store) -> DataFrame:
    """Return each order's settlement status, current GMV and superseded GMV."""
    return store.read(TEMU_STATUS).drop(*_EXPORT_MONTH_PARTITION)


def _compute_order_status(entries: DataFrame) -> DataFrame:
    """Sum each order's settled entries, falling back to its latest unsettled entry if none."""
    is_settled = F.col("settlement_status") == SETTLED
    latest_gmv = F.max_by(GMV, F.struct("exported_at", "source_path"))
    current_gmv = F.when(
        F.bool_or(is_settled), total(F.when(is_settled, F.col(GMV)))
    ).otherwise(latest_gmv)
    return entries.groupBy("order_id").agg(
        F.when(F.bool_or(is_settled), SETTLED)
        .otherwise(UNSETTLED)
        .alias("settlement_status"),
        current_gmv.alias("gmv"),
        to_amount(total(GMV) - current_gmv).alias("superseded_gmv"),
        F.count("*").alias("entry_count"),
        month_of(F.max("exported_at")).alias("export_month"),
    )


def merge_amazon_rows(store: Store, rows: DataFrame) -> None:
    """Merge Amazon rows, including fees, deduplicating transactions across files."""
    stripped_cols = (
        strip(column).alias(column)
        for column in (*_TRANSACTION_KEY, "transaction_status")
    )
    month = month_of(wall_clock("date_time")).alias("posting_month")
    incoming_rows = rows.filter(~is_amazon_header()).select(
        *ROW_ORDER, "exported_at", *stripped_cols, month
    )
    key = (*_TRANSACTION_KEY, *_POSTING_MONTH_PARTITION)
    with store.change() as txn:
        if store.holds(AMAZON_ROWS):
            incoming_rows = materialize(incoming_rows, "amazon-load")
            history = materialize(
                store.find(AMAZON_ROWS, incoming_rows, key), "related-history"
            )
            new_rows = txn.append(
                AMAZON_ROWS, bloom_anti_join(incoming_rows, history, ROW_ORDER)
            )
            affected_rows = new_rows.union(
                semi_join(history, bloom_prefilter(new_rows, history, key), key)
            )
        else:
            affected_rows = txn.append(AMAZON_ROWS, incoming_rows)
        txn.upsert(AMAZON_TRANSACTIONS, _get_latest_file_rows(affected_rows), key)


def amazon_transactions(store: Store) -> DataFrame:
    """Return the deduplicated rows, with the number of files that listed each transaction."""
    return store.read(AMAZON_TRANSACTIONS).select(
        *ROW_ORDER,
        "order_id",
        "transaction_type",
        "transaction_status",
        money("total_amount").alias("total_amount"),
        "file_count",
    )


def _get_latest_file_rows(rows: DataFrame) -> DataFrame:
    """Return each transaction's rows from its latest file, keeping duplicates within that file."""
    join_key = (*_TRANSACTION_KEY, "source_path")
    latest_files = (
        rows.groupBy(*join_key)
        .agg(F.max("exported_at").alias("exported_at"))
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            F.max(F.struct("exported_at", "source_path"))["source_path"].alias(
                "source_path"
            ),
            F.count("*").alias("file_count"),
        )
    )
    return look_up(rows, latest_files, join_key, "inner")
