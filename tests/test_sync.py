"""Tests for syncing a mart with a changing folder. All files, even corrupt ones, are synthetic."""

import os
from pathlib import Path

import pytest

from stallbook.mart.tables import MART_TABLES
from stallbook.plans import ingest, upkeep
from stallbook.sources.ingest import SKIPPED_FILES
from stallbook.storage.csv_pages import write_csv_pages
from stallbook.storage.location import Location
from stallbook.storage.store import Store
from stallbook.upkeep import refresh
from stallbook.upkeep.sync import FILE_CHANGES
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.files import export_tables_to_files, write_files, build_csv
from tests.tables import generate_edge_case_tables, write_input_tables


def _folder(path: Path, files: dict[str, bytes]) -> str:
    """Write a folder snapshot with a fixed, old modification time on every file; return its path."""
    write_files(path, files)
    for name in files:
        os.utime(path / name, (1e9, 1e9))
    return str(path)


def test_each_sync_matches_full_rebuild(spark, tmp_path):
    files = export_tables_to_files(generate_edge_case_tables())
    first = {
        name: content
        for name, content in files.items()
        if name.startswith("raw_data/shop")
    }
    first = {name: content for name, content in first.items() if "shop 5" not in name}
    second = first | {
        name: content for name, content in files.items() if name.startswith("config/")
    }
    first |= {"raw_data/amazon.xls": b"damaged", "config/sku_stale.csv": b"erp_sku\nZ9"}
    second |= {"config/sku_stale.csv": b"erp_sku\nZ9"}
    third = {
        name: content
        for name, content in (second | files).items()
        if "shop 1" not in name
    }
    third |= {
        name: b""
        for name in third
        if "shop 2/_warehouse" in name or "shop 4/_temu" in name
    }

    mart_dir = str(tmp_path / "mart")
    for index, snapshot in enumerate([first, second, third]):
        input_dir = _folder(tmp_path / f"files {index}", snapshot)
        rebuilt_dir = str(tmp_path / f"built {index}")
        synced_df = upkeep.folder_sync(spark, input_dir, mart_dir)
        assert_rows_equal(
            synced_df, ingest.build_mart_from_files(spark, input_dir, rebuilt_dir)
        )
        synced_store = Store(spark, mart_dir)
        rebuilt_store = Store(spark, rebuilt_dir)
        for table in (*MART_TABLES, SKIPPED_FILES):
            assert_rows_equal(synced_store.read(table), rebuilt_store.read(table))


def test_sync_reads_only_changed_files_and_can_be_retried_after_failure(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run_sync(name: str, **gmv_by_order: int) -> list[tuple]:
        files = {
            f"raw_data/amazon {order_id}.csv": build_csv(
                [["order id", "product sales"], [order_id, gmv]]
            )
            for order_id, gmv in gmv_by_order.items()
        }
        totals_df = upkeep.folder_sync(spark, _folder(tmp_path / name, files), mart_dir)
        return collect_sorted_rows(totals_df["orders", "gmv"])

    mart_dir = str(tmp_path / "mart")
    assert run_sync("first", a=1, b=2, c=4) == [(3, 7)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "_store_orders", raise_interrupted)
        run_sync("stopped", a=1, b=20, d=800)
    # File "a" has the same size and mtime, so its new amount would only appear if it were re-read.
    assert run_sync("second", a=9, b=20, d=800) == [(3, 821)]
    store = Store(spark, mart_dir)
    assert run_sync("same", a=1, b=20, d=800) == [(3, 821)]
    assert Store(spark, mart_dir).version == store.version
    changes = collect_sorted_rows(store.read(FILE_CHANGES).filter("sync_no = 2"))
    assert [change for *_, change in changes] == ["overwritten", "gone", "new"]
    with pytest.raises(ValueError, match="synced_files"):
        upkeep.incremental_full_mart(
            spark, write_input_tables(tmp_path / "rows", {}), mart_dir
        )


def test_overwriting_csv_pages_with_fewer_rows_leaves_no_stale_rows(spark, tmp_path):
    def write_and_read_pages(row_count: int) -> list[list[str]]:
        write_csv_pages(
            spark.range(1, row_count + 1),
            "id",
            Location(spark, str(tmp_path)),
            page_rows=2,
        )
        return [page.read_text().split() for page in sorted(tmp_path.iterdir())]

    assert write_and_read_pages(0) == [['"id"']]
    assert write_and_read_pages(3) == [['"id"', "1", "2"], ['"id"', "3"]]
    assert write_and_read_pages(1) == [['"id"', "1"], ['"id"']]
