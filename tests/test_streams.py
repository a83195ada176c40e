"""Tests that streaming jobs match batch results regardless of delivery pattern or crashes."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stallbook.mart.marketplaces import tiktok_lines
from stallbook.mart.tables import FACT_ORDER
from stallbook.plans import streams
from stallbook.schemas import SHEET_SCHEMAS
from stallbook.sources.ingest import SKIPPED_FILES
from stallbook.sources.tables import InputTables
from stallbook.storage.location import Location
from stallbook.storage.store import Store
from stallbook.streaming.lines import order_fact_writer
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.files import build_csv, build_export_file_rows, unreadable, build_workbook
from tests.tables import generate_edge_case_tables, write_table

FEEDS_BY_STREAM = {
    streams.stream_fact_order: ["amazon_settlement", "tiktok_orders"],
    streams.stream_daily_sku_sales: ["amazon_settlement", "tiktok_orders"],
    streams.stream_distinct_lines: ["amazon_settlement", "tiktok_orders"],
    streams.stream_temu_settlement: ["temu_settlement"],
    streams.stream_warehouse_match: ["temu_order_info", "warehouse_orders"],
}


def _run_stream_with_crash(
    job, spark, landing_dir: Path, output_dir: str, monkeypatch, after_publishing: bool
) -> None:
    """Run a streaming job and inject a failure just before or just after it publishes its batch."""
    original_create_file = Location.create_file

    def create_file_with_crash(*args):
        if after_publishing:
            original_create_file(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_file", create_file_with_crash)
        job(spark, str(landing_dir), output_dir)


def _backdate_file(file: Path, years: int) -> None:
    """Backdate the file's timestamps to simulate a copy that preserves the original times."""
    mtime = time.time() - years * 365 * 24 * 3600
    os.utime(file, (mtime, mtime))


@pytest.mark.parametrize("job", FEEDS_BY_STREAM, ids=lambda job: job.__name__)
def test_backdated_files_and_crashes_do_not_change_result(
    spark, awkward_expected, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for sheet in SHEET_SCHEMAS:
        write_table(landing_dir / f"{sheet}.parquet", sheet, tables[sheet])
    tables["temu_settlement"].sort(key=lambda row: row["row_no"])

    for delivery in range(3):
        for feed in FEEDS_BY_STREAM[job]:
            chunk_size = len(tables[feed]) // 3 + 1
            rows = tables[feed][delivery * chunk_size :][:chunk_size]
            write_table(
                landing_dir / f"{feed}.parquet" / f"{delivery}.parquet", feed, rows
            )
            _backdate_file(
                landing_dir / f"{feed}.parquet" / f"{delivery}.parquet", years=delivery
            )
        if delivery:
            _run_stream_with_crash(
                job,
                spark,
                landing_dir,
                output_dir,
                monkeypatch,
                after_publishing=delivery == 1,
            )
        result_df = job(spark, str(landing_dir), output_dir)

    assert_rows_equal(result_df, awkward_expected.table(job.__name__))


def test_each_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    amazon_csv = build_csv(
        [
            ["Notes"],
            ["order id", "product sales", "qty"],
            ["A", "$5", "2"],
            ["A", "1"],
            ["", "-9"],
        ]
    )
    tiktok_xlsx = build_workbook(
        {"Orders": [["Order ID", "Qty"], ["Platform unique order ID."], ["T", "3"]]}
    )
    # The corrupt workbook is synthetic test data.
    deliveries = [
        {"raw_data/amazon.csv": amazon_csv, "raw_data/temu.csv": amazon_csv},
        {"raw_data/copy of amazon.csv": amazon_csv, "raw_data/amazon.xls": b"damaged"},
        {"raw_data/tiktok.xlsx": tiktok_xlsx},
    ]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for index, files in enumerate(deliveries):
        part_path = landing_dir / "export_files.parquet" / f"{index}.parquet"
        write_table(part_path, "export_files", build_export_file_rows(files))
        _backdate_file(part_path, years=index)
        if index == 0:
            _run_stream_with_crash(
                streams.stream_file_ingest,
                spark,
                landing_dir,
                output_dir,
                monkeypatch,
                True,
            )

    loaded_df = streams.stream_file_ingest(
        spark, str(landing_dir), output_dir, files_per_batch=1
    )
    assert collect_sorted_rows(loaded_df) == [
        ("raw_data/amazon.csv", "Amazon", 2, 1, 3, 6),
        ("raw_data/copy of amazon.csv", "Amazon", 2, 1, 3, 6),
        ("raw_data/tiktok.xlsx", "TikTok", 1, 1, 3, 0),
    ]
    store = Store(spark, output_dir)
    assert store.last_batch == 2
    assert collect_sorted_rows(store.read(SKIPPED_FILES).select("source_path")) == [
        ("raw_data/amazon.xls",)
    ]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_daily_sku_sales,
        streams.stream_fact_order,
        streams.stream_distinct_lines,
    ],
    ids=lambda job: job.__name__,
)
def test_single_day_batch_reads_only_its_month_partition(spark, tmp_path, job):
    table_dir = tmp_path / "landing" / "tiktok_orders.parquet"
    output_dir = tmp_path / "output"
    sales = [
        {"order_id": f"T{month}", "created_time": f"2026-{month}-15"}
        for month in (1, 2, 3)
    ]
    write_table(table_dir / "first", "tiktok_orders", sales)
    job(spark, str(table_dir.parent), str(output_dir))
    write_table(table_dir / "second", "tiktok_orders", [sales[-1] | {"quantity": "7"}])
    with unreadable(output_dir.glob("**/month=2026-0[12]/*.parquet")):
        result_df = job(spark, str(table_dir.parent), str(output_dir))
    assert (
        sum(
            quantity
            for (quantity,) in collect_sorted_rows(result_df.select("quantity"))
        )
        == 10
    )


def test_stream_picks_up_source_table_created_later(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for feed, expected_count in [("tiktok_orders", 1), ("amazon_settlement", 2)]:
        write_table(landing_dir / f"{feed}.parquet", feed, [{"order_id": "1"}])
        assert (
            streams.stream_fact_order(spark, str(landing_dir), output_dir).count()
            == expected_count
        )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    inputs = InputTables(spark, str(tmp_path))
    output_dir = str(tmp_path / "output")
    lines_df = tiktok_lines(inputs.stream("tiktok_orders"))
    (tmp_path / "tiktok_orders.parquet").mkdir()
    query = (
        order_fact_writer(lines_df, output_dir)
        .trigger(processingTime="200 milliseconds")
        .start()
    )
    try:
        for delivery_count in (1, 2):
            write_table(tmp_path / "upload", "tiktok_orders", [{"order_id": "T1"}])
            (tmp_path / "upload").rename(
                tmp_path / "tiktok_orders.parquet" / str(delivery_count)
            )
            # The first call may return after a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            orders_df = Store(spark, output_dir).read(FACT_ORDER)
            assert collect_sorted_rows(orders_df.select("order_id", "quantity")) == [
                ("T1", delivery_count)
            ]
    finally:
        query.stop()
