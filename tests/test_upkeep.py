"""Tests that incremental loads, merges and restatements match a full rebuild, even if interrupted."""

from collections.abc import Iterator
from datetime import datetime

import pytest

from stallbook.mart import tables
from stallbook.mart.graph import Mart
from stallbook.plans import mart, reports, sql, upkeep
from stallbook.schemas import EXPORT_SCHEMAS, empty_table
from stallbook.sources.tables import InputTables
from stallbook.storage.store import Store
from stallbook.upkeep import merges, refresh, restatement
from tests.comparing import (
    Expected,
    assert_mart_equal,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.files import write_files, build_csv, unreadable
from tests.tables import generate_edge_case_tables, build_records, write_input_tables


def _iter_full_rebuilds(data_dir: str) -> Iterator[Expected]:
    for cutoff in ["2026-01-01", "2026-06-01", "9999-01-01"]:
        rebuilt = Expected(data_dir)
        for feed in EXPORT_SCHEMAS:
            rebuilt.connection.execute(
                f"DELETE FROM {feed} WHERE exported_at >= '{cutoff}'"
            )
        yield rebuilt


def _build_expected_order_history(data_dir: str) -> list[tuple]:
    """Return each order with its first and last-changed load, using a full rebuild per load."""
    history = {}
    for load_number, rebuilt in enumerate(_iter_full_rebuilds(data_dir), start=1):
        for order in rebuilt.table("fact_order"):
            *previous_order, first_load, _ = history.get(
                order[:2], (load_number, load_number)
            )
            if tuple(previous_order) != order:
                history[order[:2]] = (*order, first_load, load_number)
    return list(history.values())


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_incremental_facts_match_full_rebuilds(request, spark, tmp_path, data):
    data_dir, expected = (
        request.getfixturevalue(f"{data}_{suffix}") for suffix in ("dir", "expected")
    )
    orders_df = upkeep.incremental_mart_refresh(spark, data_dir, str(tmp_path))
    assert_rows_equal(orders_df, _build_expected_order_history(data_dir))
    lines_df = Store(spark, str(tmp_path)).read(tables.FACT_PRODUCT)
    assert_rows_equal(lines_df, expected.table("fact_product"))


def test_late_arriving_warehouse_item_updates_order_after_interrupted_load(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    initial_feeds = {
        "amazon_settlement": [{"order_id": "A1"}],
        "temu_settlement": [
            {"po_order_id": "PO1", "platform_sku": "KIT", "sales_payout": "8"}
        ],
        "temu_order_info": [{"po_order_id": "PO1", "batch_numbers": "B1"}],
        "warehouse_orders": [{"order_reference_no": "B1", "warehouse_order_id": "W1"}],
    }
    late_export = {"exported_at": datetime(2026, 8, 1)}
    late_feeds = {
        "amazon_settlement": [{"order_id": "A1"}, {"order_id": "A1", **late_export}],
        "warehouse_products": [
            {"warehouse_order_id": "W1", "erp_sku": "A", "quantity": "5", **late_export}
        ],
    }
    store = Store(spark, str(tmp_path / "facts"))
    initial_mart = Mart.read(
        spark, write_input_tables(tmp_path / "early", initial_feeds)
    )
    refresh.apply_load(store, initial_mart.inputs, 1)
    late_inputs = InputTables(spark, write_input_tables(tmp_path / "late", late_feeds))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "_store_orders", raise_interrupted)
        refresh.apply_load(store, late_inputs, 2)
    assert refresh.get_last_load_number(store) == 1

    refresh.apply_load(store, late_inputs, 2)
    orders_df = store.read(refresh.TRACKED_ORDERS)
    assert collect_sorted_rows(
        orders_df["order_id", "quantity", "aov", "first_load", "last_changed_load"]
    ) == [
        ("A1", 2, 0, 1, 2),
        ("PO1", 5, 10, 1, 2),
    ]


def test_incremental_mart_matches_full_rebuild_after_each_load(
    spark, awkward_dir, tmp_path
):
    mart_dir = str(tmp_path)
    rebuilds = list(_iter_full_rebuilds(awkward_dir))
    summary_df = upkeep.incremental_full_mart(spark, awkward_dir, mart_dir)
    published_rows = collect_sorted_rows(reports.publish_review(spark, awkward_dir))
    expected = [
        (4, name, None, month, None, n, None, gmv)
        for name, month, n, gmv in published_rows
    ]
    for load_number, rebuilt in enumerate([*rebuilds, rebuilds[-1]], start=1):
        expected += rebuilt.need("product_expanded", "unmatched_sku").rows(
            f"SELECT {load_number}, 'product_expanded', platform, month, master_sku, count(*),"
            f" sum(analysis_quantity), sum({tables.GMV}) FROM product_expanded GROUP BY ALL"
            f" UNION ALL SELECT {load_number}, 'unmatched_sku', platform, NULL, clean_platform_sku,"
            " sum(row_count), NULL, NULL FROM unmatched_sku GROUP BY ALL"
        )
    assert_rows_equal(summary_df, expected)
    store = Store(spark, mart_dir)
    assert_mart_equal(store, rebuilds[-1])
    upkeep.incremental_mart_refresh(spark, awkward_dir, mart_dir)
    assert Store(spark, mart_dir).version == store.version


def test_load_reads_only_affected_platform_and_month_partitions(spark, tmp_path):
    def run_load(load_number: int, **feeds: dict) -> None:
        rows = {
            feed: [row | {"source_path": f"{load_number}.csv"}]
            for feed, row in feeds.items()
        }
        inputs = InputTables(
            spark, write_input_tables(tmp_path / str(load_number), rows)
        )
        with store.change() as transaction:
            refresh.apply_sheet_updates(transaction, Mart(inputs).sheets())
        refresh.apply_load(store, inputs, load_number)

    store = Store(spark, str(tmp_path / "mart"))
    order = {"order_id": "1", "po_order_id": "1"}
    run_load(1, amazon_settlement={"order_id": "0", "date_time": "2026-01-05"})
    other_month_files = set(tmp_path.glob("mart/**/platform=*/*/*.parquet"))
    run_load(2, amazon_settlement=order, tiktok_orders=order, temu_settlement=order)
    all_files = set(tmp_path.glob("mart/**/platform=*/*/*.parquet"))
    temu_files = {file for file in all_files if "platform=Temu" in file.parts}
    with unreadable(
        other_month_files
        | temu_files
        | set(tmp_path.glob("mart/statement_rows/**/*.parquet"))
    ):
        run_load(3, amazon_settlement=order)
    with unreadable(all_files - temu_files):
        run_load(4, temu_settlement=order)
    orders_df = store.read(tables.FACT_ORDER)["platform", "quantity"]
    assert collect_sorted_rows(orders_df) == [
        ("Amazon", 1),
        ("Amazon", 2),
        ("Temu", 2),
        ("TikTok", 1),
    ]


@pytest.mark.parametrize("editions", ["first grown grown first", "grown first grown"])
def test_newer_statement_version_replaces_earlier_entries(spark, tmp_path, editions):
    first_entry, renumbered_entry, later_entry = build_records(
        "po_order_id sales_payout exported_at",
        ("PO1", "8", datetime(2025, 12, 1)),
        ("PO2", "4", datetime(2025, 12, 1)),
        ("PO1", "80", datetime(2026, 2, 1)),
    )
    statements = {
        "first": [first_entry, renumbered_entry],
        "grown": [first_entry, later_entry],
    }
    for edition in editions.split():
        data_dir = write_input_tables(
            tmp_path / edition, {"temu_settlement": statements[edition]}
        )
        status_df = upkeep.temu_status_upsert(spark, data_dir, str(tmp_path / "status"))
    assert collect_sorted_rows(status_df) == [("PO1", "Settled", 110, 0, 1)]


def test_merges_are_idempotent_and_order_independent(
    spark, awkward_dir, awkward_expected, tmp_path
):
    edge_case_mart = Mart.read(spark, awkward_dir)
    entries_df = edge_case_mart.timed_entries
    amazon_df = edge_case_mart.inputs["amazon_settlement"]
    store = Store(spark, str(tmp_path))
    for bucket in (2, 0, 2, 1):
        merges.merge_temu_entries(
            store, entries_df.filter(f"pmod(hash(source_path), 3) = {bucket}")
        )
        merges.merge_amazon_rows(store, amazon_df.filter(f"pmod(row_no, 3) = {bucket}"))
    assert_rows_equal(
        merges.read_temu_status(store), awkward_expected.table("temu_status_upsert")
    )
    assert_rows_equal(
        merges.amazon_transactions(store),
        awkward_expected.table("amazon_transaction_upsert"),
    )


def test_month_restatement_updates_only_target_partition_in_all_fact_tables(
    spark, awkward_dir, tmp_path
):
    restated = Expected(awkward_dir).need("temu_net_settlement")
    net_settlement_sql = sql.render_query("temu_net_settlement").replace("1.25", "1.2")
    restated.connection.execute(
        f"CREATE OR REPLACE TABLE temu_net_settlement AS {net_settlement_sql}"
    )
    baseline = Expected(awkward_dir)
    partition_filter = "coalesce(platform = 'Temu' AND month = '2026-03', false)"

    mart.build_mart(spark, awkward_dir, str(tmp_path))
    files_before = set(
        Store(spark, str(tmp_path)).read(tables.FACT_PRODUCT).inputFiles()
    )
    first_run = collect_sorted_rows(
        upkeep.month_restatement(spark, awkward_dir, str(tmp_path))
    )
    second_run = collect_sorted_rows(
        upkeep.month_restatement(spark, awkward_dir, str(tmp_path))
    )

    assert [row[:2] for row in first_run if row[3] != row[4]] == [("Temu", "2026-03")]
    assert second_run == [(*row[:3], row[4], row[4]) for row in first_run]
    store = Store(spark, str(tmp_path))
    replaced_files = files_before - set(store.read(tables.FACT_PRODUCT).inputFiles())
    assert all("platform=Temu/month=2026-03" in path for path in replaced_files)
    for fact in tables.FACT_TABLES:
        assert_rows_equal(
            store.read(fact),
            restated.need(fact.name).rows(
                f"SELECT * FROM {fact.name} WHERE {partition_filter}"
            )
            + baseline.need(fact.name).rows(
                f"SELECT * FROM {fact.name} WHERE NOT {partition_filter}"
            ),
        )
    totals_sql = f"SELECT platform, month, count(*), sum({tables.GMV}) FROM fact_product GROUP BY ALL"
    assert_rows_equal([row[:4] for row in first_run], baseline.rows(totals_sql))


def test_mapping_restatement_matches_full_rebuild(
    spark, awkward_dir, awkward_expected, tmp_path
):
    unmapped_dir = write_input_tables(
        tmp_path / "inputs", generate_edge_case_tables() | {"sku_mapping_sheet": []}
    )
    mart_dir = str(tmp_path / "mart")
    mart.build_mart(spark, unmapped_dir, mart_dir)

    remapped_df = upkeep.mapping_restatement(spark, awkward_dir, mart_dir)
    assert_rows_equal(remapped_df, awkward_expected.table("mapping_restatement"))
    assert (
        collect_sorted_rows(upkeep.mapping_restatement(spark, awkward_dir, mart_dir))
        == []
    )
    store = Store(spark, mart_dir)
    for table in (*tables.FACT_TABLES, tables.SKU_MAPPING, tables.UNMATCHED_SKU):
        assert_rows_equal(store.read(table), awkward_expected.table(table.name))


def test_mapping_withdrawal_matches_full_rebuild_and_is_reversible(
    spark, awkward_dir, awkward_expected, tmp_path
):
    corrected_rows = sorted(
        generate_edge_case_tables(seed=5)["sku_mapping_sheet"],
        key=lambda row: row["row_no"],
    )
    mapping_csv = build_csv(
        [list(corrected_rows[0]), *(row.values() for row in corrected_rows)]
    )
    files_dir = write_files(tmp_path / "files", {"config/sku_mapping.csv": mapping_csv})
    rows_dir = write_input_tables(
        tmp_path / "rows",
        generate_edge_case_tables() | {"sku_mapping_sheet": corrected_rows},
    )
    mart_dir = str(tmp_path / "mart")
    mart.build_mart(spark, awkward_dir, mart_dir)

    remapped_df = upkeep.mapping_withdrawal(spark, files_dir, mart_dir)
    assert {row.mapping_change for row in remapped_df.collect()} >= {"added", "deleted"}
    assert (
        collect_sorted_rows(upkeep.mapping_withdrawal(spark, files_dir, mart_dir)) == []
    )
    store = Store(spark, mart_dir)
    assert_mart_equal(store, Expected(rows_dir))
    restatement.replace_mapping(store, mart.sku_mapping(spark, awkward_dir))
    assert_mart_equal(store, awkward_expected)


def test_line_keeps_source_erp_sku_even_when_it_matches_old_mapping(spark, tmp_path):
    corrected_csv = build_csv(
        [["platform", "platform_sku", "erp_sku"], ["Temu", "KIT", "B"]]
    )
    inputs = {
        "temu_settlement": build_records(
            "po_order_id platform_sku sales_payout",
            ("shipped", "KIT", "8"),
            ("mapped", "KIT", "16"),
        ),
        "temu_order_info": build_records(
            "po_order_id batch_numbers", ("shipped", "B1")
        ),
        "warehouse_orders": build_records(
            "order_reference_no warehouse_order_id", ("B1", "W1")
        ),
        "warehouse_products": build_records("warehouse_order_id erp_sku", ("W1", "A")),
        "sku_master_sheet": build_records(
            "erp_sku master_sku flavor", ("A", "MA", "lime"), ("B", "MB", "salt")
        ),
        "sku_mapping_sheet": build_records(
            "platform platform_sku erp_sku", ("Temu", "KIT", "A")
        ),
        "export_files": build_records(
            "source_path file_bytes", ("config/sku_mapping.csv", corrected_csv)
        ),
    }
    assert collect_sorted_rows(
        upkeep.mapping_withdrawal(spark, write_input_tables(tmp_path, inputs))
    ) == [("Temu", "KIT", "changed", "A", "MA", "lime", "B", "MB", "salt", 1, 20)]


def test_rejects_mixing_incremental_loads_and_full_builds(spark, awkward_dir, tmp_path):
    def create_store_with_table(table) -> str:
        with Store(spark, str(tmp_path / table.name)).change() as transaction:
            transaction.overwrite(table, empty_table(spark, table.schema))
        return transaction.root.path

    with pytest.raises(ValueError, match="holds a full build"):
        upkeep.incremental_mart_refresh(
            spark, awkward_dir, create_store_with_table(tables.FACT_PRODUCT)
        )
    with pytest.raises(ValueError, match="is kept by loads"):
        upkeep.month_restatement(
            spark, awkward_dir, create_store_with_table(tables.APPLIED_EXPORTS)
        )
