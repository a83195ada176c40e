"""Sync a stored mart with a source folder as files are added, overwritten and deleted."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from stallbook.mart.build import aggregate_line_totals, write_unmatched_csv
from stallbook.mart.graph import Mart
from stallbook.mart.statements import SALES_UPLIFT
from stallbook.mart.tables import APPLIED_EXPORTS, FACT_PRODUCT, SYNCED_FILES
from stallbook.operators.joins import look_up, union_all
from stallbook.operators.sizing import broadcast_if_small
from stallbook.schemas import EXPORT_SCHEMAS, TIME, schema
from stallbook.session import run_concurrently
from stallbook.sources.ingest import SKIPPED_FILES, ingest_files
from stallbook.sources.routing import find_sheet_candidates
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Transaction, Store, Table
from stallbook.upkeep import refresh

# Change log of the files that each sync detected as 'new', 'overwritten' or 'gone'.
FILE_CHANGES = Table(
    "file_changes", schema(("sync_no", IntegerType()), "source_path", "change")
)

_PATH_KEY = ["source_path"]


def sync_mart(
    store: Store, files: DataFrame, uplift: Decimal = SALES_UPLIFT
) -> DataFrame:
    """Atomically sync the stored mart with `files`, decoding only what has changed.

    Files passed with their content are compared by hash. Files listed from a folder count as
    changed if their size or timestamp differs in either direction. Updated sheets also apply to
    lines from earlier exports.
    Returns line count, order count, quantity and sales per platform, month and product.
    """
    refresh.require_ledger(store, SYNCED_FILES)
    changes = materialize(
        _detect_file_changes(files, store.read(SYNCED_FILES)), "file-changes"
    )
    if not (store.holds(SYNCED_FILES) and changes.isEmpty()):
        _apply_changes(store, files, changes, uplift)
    write_unmatched_csv(store)
    return aggregate_line_totals(
        store.read(FACT_PRODUCT), "platform", "month", "master_sku"
    )


def _apply_changes(
    store: Store, files: DataFrame, changes: DataFrame, uplift: Decimal
) -> None:
    is_first_sync = not store.holds(SYNCED_FILES)
    sync_no = (store.read(FILE_CHANGES).agg(F.max("sync_no")).first()[0] or 0) + 1

    # A change to any candidate file can affect which one is selected for a sheet.
    sheets_changed = is_first_sync or not find_sheet_candidates(changes).isEmpty()
    paths_to_process = changes.select(_PATH_KEY)
    if sheets_changed:
        paths_to_process = paths_to_process.union(
            find_sheet_candidates(store.read(SYNCED_FILES)).select(_PATH_KEY)
        )
    ingested = ingest_files(
        look_up(files, broadcast_if_small(paths_to_process), _PATH_KEY, "left_semi")
    )
    incoming_feeds = {feed: ingested.tables[feed] for feed in EXPORT_SCHEMAS}
    new_exports = union_all(
        rows.select(F.lit(feed).alias("feed"), *_PATH_KEY).distinct()
        for feed, rows in incoming_feeds.items()
    ).withColumns({"exported_at": F.lit(None).cast(TIME), "load": F.lit(sync_no)})
    stale_files = changes.filter("change != 'new'")

    def update_mart(txn: Transaction) -> None:
        _replace(txn, APPLIED_EXPORTS, stale_files, new_exports)
        if sheets_changed:
            refresh.apply_sheet_updates(txn, Mart(ingested.tables).sheets(), uplift)
        removed_paths = None if stale_files.isEmpty() else stale_files
        if (
            is_first_sync
            or removed_paths is not None
            or refresh.get_last_load_number(txn) == sync_no
        ):
            refresh.apply_row_changes(
                txn, incoming_feeds, removed_paths, sync_no, uplift
            )

    with store.change() as txn:
        run_concurrently(
            store.spark,
            lambda: update_mart(txn),
            lambda: _replace(
                txn, SKIPPED_FILES, paths_to_process, ingested.skipped_files
            ),
            lambda: _replace(
                txn, SYNCED_FILES, stale_files, changes.filter("change != 'gone'")
            ),
            lambda: txn.append(
                FILE_CHANGES, changes.withColumn("sync_no", F.lit(sync_no))
            ),
        )


def _replace(txn: Transaction, table: Table, paths: DataFrame, rows: DataFrame) -> None:
    txn.remove(table, paths, _PATH_KEY)
    txn.append(table, rows)


def _file_signature(files: DataFrame) -> Column:
    if "file_bytes" in files.columns:
        return F.sha2("file_bytes", 256)
    return F.concat_ws(" bytes at ", "size_bytes", "exported_at")


def _detect_file_changes(files: DataFrame, synced_files: DataFrame) -> DataFrame:
    change_type = F.when(F.isnull("before"), "new").when(F.isnull("signature"), "gone")
    return (
        files.select(*_PATH_KEY, _file_signature(files).alias("signature"))
        .join(synced_files.withColumnRenamed("signature", "before"), _PATH_KEY, "full")
        .filter("signature IS DISTINCT FROM before")
        .select(
            *_PATH_KEY,
            "signature",
            change_type.otherwise("overwritten").alias("change")
        )
    )
