"""Hand-calculated examples, plus tests for building, opening and reporting on the stored mart."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stallbook.cli import main
from stallbook.mart import facts, tables
from stallbook.mart.graph import Mart
from stallbook.plans import mart, reports, streams
from stallbook.schemas import InputSchemaError
from stallbook.storage.location import Location
from stallbook.storage.store import Store
from tests.comparing import (
    Expected,
    assert_mart_equal,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.tables import build_records, write_input_tables, write_table


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    inputs = {
        "temu_settlement": build_records(
            "source_path po_order_id platform_sku quantity sales_payout sales_reversal"
            " shipping_payout",
            ("settled.csv", "PO1", "KIT", "1", "20", "-4", "4"),
            ("settled.csv", "PO2", "A", "1", "16", None, "2"),
            ("settled.csv", None, "B", "1", None, None, None),
            ("unsettled.csv", None, "A", "1", "99", None, None),
            ("unsettled.csv", "PO3", "ZZ", "0", "8", None, None),
        ),
        "temu_order_info": build_records(
            "po_order_id batch_numbers recipient_state created_time",
            ("PO1", "批次B1", "马萨诸塞", "2026-06-30 23:59:59"),
            ("PO2", None, None, "2026-04-01"),
        ),
        "warehouse_orders": build_records(
            "order_reference_no warehouse_order_id", ("B1", "W1")
        ),
        "warehouse_products": build_records(
            "warehouse_order_id erp_sku quantity",
            ("W1", "A.0", None),
            ("W1", "B", "3"),
            ("W1", "B", "7"),
        ),
        "amazon_settlement": build_records(
            "order_id date_time order_state sku quantity product_sales promotional_rebates",
            ("A-1", "May 31, 2026 11:00:00 PM PDT", "MA", "X-FBA", "1", "110", "-10"),
            ("A-2", "Jun 1, 2026 1:00:00 AM PDT", None, "KIT", "2", "30", None),
            (None, "Jun 2, 2026 1:00:00 AM PDT", None, None, None, "-39.99", None),
        ),
        "sku_master_sheet": build_records(
            "erp_sku master_sku", ("A", "MA"), ("B", "MB")
        ),
        "sku_mapping_sheet": build_records(
            "platform platform_sku erp_sku master_sku", ("amazon", "X", "A", "M9")
        ),
        "bundle_mapping_sheet": build_records(
            "platform platform_sku erp_sku component_erp_sku component_qty",
            ("Amazon", "KIT", "KIT", "A", "2"),
            ("Amazon", "KIT", "KIT", "B", None),
        ),
        "target_sheet": build_records(
            "target_month platform target_gmv",
            ("2026-6", "amazon", "200"),
            ("2026-6", "TikTok", "300"),
        ),
    }
    return write_input_tables(tmp_path_factory.mktemp("example"), inputs)


def test_temu_revenue_is_allocated_to_shipped_items_with_fallback_to_listings(
    spark, example_dir
):
    lines_df = mart.temu_fact(spark, example_dir).select(
        "order_id",
        "erp_sku",
        "quantity",
        "gmv_product",
        "shipping_revenue",
        "settlement_status",
    )
    assert collect_sorted_rows(lines_df) == [
        ("PO1", "A", 1, 5, 1, "Settled"),
        ("PO1", "B", 3, 15, 3, "Settled"),
        ("PO2", "A", 1, 10, 1, "Settled"),
        ("PO2", "B", 1, 10, 1, "Settled"),
        ("PO3", "", 0, 10, 0, "Unsettled"),
    ]


def test_mapping_sets_master_sku_without_overriding_erp_sku(spark, example_dir):
    lines_df = mart.amazon_fact(spark, example_dir).select(
        "erp_sku", "master_sku", "gmv_product"
    )
    assert collect_sorted_rows(lines_df) == [("KIT", "KIT", 30), ("X", "M9", 100)]


def test_bundle_gmv_is_repeated_by_expansion_and_split_by_allocation(
    spark, example_dir
):
    example_mart = Mart.read(spark, example_dir)
    cases = [
        (example_mart.product_expanded, (30, 30)),
        (example_mart.product_allocated, (20, 10)),
    ]
    for df, expected_gmv in cases:
        components_df = df.filter("is_bundle").select(
            "master_sku", "analysis_quantity", tables.GMV
        )
        assert collect_sorted_rows(components_df) == [
            ("MA", 4, expected_gmv[0]),
            ("MB", 2, expected_gmv[1]),
        ]


def test_platform_pillars_zeroes_target_without_orders_and_keeps_undated_orders(
    spark, example_dir
):
    pillars_df = reports.platform_pillars(
        spark, example_dir, (), date(2026, 6, 1), date(2026, 6, 30)
    )
    assert collect_sorted_rows(
        pillars_df.select("platform", "gmv", "orders", "target_gmv", "achievement")
    ) == [
        ("Amazon", 30, 1, 200, 0.15),
        ("Temu", 34, 2, 0, None),
        ("TikTok", 0, 0, 0, None),
    ]


def test_product_quadrant_falls_back_to_quantity_without_margins(spark, example_dir):
    quadrant_df = reports.product_quadrant(spark, example_dir).filter(
        "y_measure = 'quantity'"
    )
    expected = [("MA", "low_high"), ("MB", "low_high"), (None, "high_low")]
    assert_rows_equal(quadrant_df.select("master_sku", "quadrant"), expected)


def test_open_mart_rebuilds_after_interrupted_build_and_reuses_complete_build(
    spark, awkward_dir, awkward_expected, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    mart_dir = str(tmp_path / "mart")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "unmatched_skus", interrupt)
        mart.build_mart(spark, awkward_dir, mart_dir)

    assert mart.open_mart(spark, awkward_dir, mart_dir, openings=1).first()["built"]
    files_before = sorted(tmp_path.rglob("*"))
    assert not mart.open_mart(spark, "inputs are gone", mart_dir, openings=1).first()[
        "built"
    ]
    assert sorted(tmp_path.rglob("*")) == files_before

    assert_mart_equal(Store(spark, mart_dir), awkward_expected)


def test_rebuild_overwrites_mart_and_treats_missing_inputs_as_empty(
    spark, example_dir, tmp_path
):
    mart_dir = str(tmp_path / "mart")
    tiktok_only_dir = tmp_path / "inputs"
    write_table(
        tiktok_only_dir / "tiktok_orders.parquet", "tiktok_orders", [{"order_id": "T1"}]
    )
    (tiktok_only_dir / "amazon_settlement.parquet").mkdir()
    mart.build_mart(spark, example_dir, mart_dir)
    totals_df = mart.build_mart(spark, str(tiktok_only_dir), mart_dir)
    row_counts = dict(collect_sorted_rows(totals_df.select("table_name", "row_count")))
    assert [row_counts[table.name] for table in tables.MART_TABLES] == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        1,
        5,
    ]


def test_errors_name_invalid_columns_and_missing_directory(
    spark, example_dir, tmp_path
):
    table = pq.read_table(f"{example_dir}/temu_settlement.parquet")
    table = table.drop_columns(["po_order_id", "quantity"]).append_column(
        "quantity", table["row_no"]
    )
    pq.write_table(table, tmp_path / "temu_settlement.parquet")
    message = "temu_settlement.po_order_id is missing; temu_settlement.quantity is bigint, not text"
    with pytest.raises(InputSchemaError, match=message):
        mart.build_mart(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="nowhere"):
        mart.build_mart(spark, str(tmp_path / "nowhere"))


def test_renamed_column_in_any_file_fails_every_job(spark, tmp_path, monkeypatch):
    table_dir = tmp_path / "inputs" / "tiktok_orders.parquet"
    records = build_records("order_id subtotal_after_discount", ("T", "50"))
    write_table(table_dir / "good", "tiktok_orders", records)
    renamed = pq.read_table(table_dir / "good").rename_columns(
        {"subtotal_after_discount": "subtotal"}
    )
    pq.write_table(renamed, table_dir / "renamed")
    pq.write_table(renamed, tmp_path / "tiktok_orders.parquet")
    message = "tiktok_orders.subtotal_after_discount is missing"
    for job in (mart.tiktok_fact, reports.platform_mix, streams.stream_fact_order):
        with pytest.raises(InputSchemaError, match=message):
            job(spark, str(tmp_path))
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=f"{message} in one"
        ):
            patch.setattr(
                Location, "any_data_file", lambda directory: directory / "good"
            )
            job(spark, str(table_dir.parent)).collect()


def test_directory_without_input_tables_raises_instead_of_reading_as_empty(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no export"):
        mart.open_mart(spark, str(tmp_path))
    (tmp_path / "raw_data").mkdir()
    for job in (mart.build_mart, reports.platform_summary, streams.stream_file_ingest):
        with pytest.raises(InputSchemaError, match="holds raw files"):
            job(spark, str(tmp_path))


def test_published_reports_cover_latest_month(spark, awkward_dir, tmp_path):
    expected = Expected(awkward_dir).need("report_period", "product_expanded")
    ((month,),) = expected.rows("SELECT active_month FROM report_period")
    for fact in tables.FACT_TABLES:
        expected.connection.execute(f"DELETE FROM {fact.name} WHERE month <> '{month}'")

    def get_control_totals(report: str) -> tuple:
        gmv_col = "gmv" if "gmv" in dict(expected.types(report)) else "gmv_product"
        return (
            report,
            month,
            *expected.rows(f"SELECT count(*), sum({gmv_col}) FROM {report}")[0],
        )

    output_dirs = (str(tmp_path / "reports"), str(tmp_path / "mart"))
    published = collect_sorted_rows(
        reports.publish_review(spark, awkward_dir, *output_dirs)
    )
    assert len(published) == 11
    assert published == [get_control_totals(report) for report, *_ in published]

    zero_totals_df = reports.publish_review(
        spark, awkward_dir, *output_dirs, platforms=["Own Webshop"]
    )
    assert {row[1:] for row in collect_sorted_rows(zero_totals_df)} == {
        ("2026-07", 0, 0)
    }
    assert len(Store(spark, output_dirs[0]).unused_folders()) == 11


def test_cli_passes_options_to_job(spark, example_dir, tmp_path):
    output_path = str(tmp_path / "cards")
    date_args = ["--first-day", "2026-05-31", "--last-day", "2026-05-31"]
    main(
        [
            "platform_pillars",
            example_dir,
            "--platforms",
            "Amazon",
            *date_args,
            "--save",
            output_path,
        ]
    )
    pillars_df = (
        spark.read.parquet(output_path)
        .filter("orders > 0")
        .select("platform", "month", "gmv")
    )
    assert collect_sorted_rows(pillars_df) == [("Amazon", "2026-05", Decimal(100))]


def test_cli_exposes_report_filter_options_and_requires_output_dir(
    spark, example_dir, tmp_path, capsys
):
    main(
        [
            "platform_mix",
            example_dir,
            "--platforms",
            "Temu",
            "--save",
            str(tmp_path / "mix"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "mix"))) == [
        ("Temu", 56, 1)
    ]
    with pytest.raises(SystemExit):
        main(["build_mart", example_dir])
    assert "required: --output-dir" in capsys.readouterr().err
