"""Jobs avoid redundant shuffles and writes. All orders and SKUs are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stallbook.mart import tables
from stallbook.mart.graph import Mart
from stallbook.operators import sizing
from stallbook.plans import mart
from stallbook.storage.store import Store, Table
from stallbook.upkeep.restatement import replace_mapping
from tests.comparing import Expected, assert_rows_equal
from tests.tables import build_records, write_input_tables


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session with auto-broadcast disabled, and enable skew detection on small tables."""
    monkeypatch.setattr(sizing, "_WORTH_COUNTING_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffle_keys(capsys):
    def get_shuffle_keys(df: DataFrame, pattern: str) -> list[str]:
        df.explain()
        keys = re.findall(
            r"Exchange hashpartitioning\((.*), \d+\), ", capsys.readouterr().out
        )
        return sorted(
            re.sub(r"#\d+L?", "", key) for key in keys if re.search(pattern, key)
        )

    return get_shuffle_keys


def test_replace_mapping_rewrites_expanded_rows_only_where_erp_sku_changes(
    spark, tmp_path
):
    inputs = {
        "amazon_settlement": build_records(
            "order_id date_time sku", ("1", "2026-03-05", "A")
        ),
        "temu_settlement": build_records(
            "po_order_id platform_sku", ("2", "KIT"), ("2", "A"), ("undated", "KIT")
        ),
        "temu_order_info": build_records(
            "po_order_id created_time", ("2", "2026-03-05")
        ),
        "sku_master_sheet": build_records(
            "erp_sku master_sku", ("A", "MA"), ("B", "MB")
        ),
    }
    corrected_mapping = build_records(
        "platform platform_sku erp_sku master_sku",
        ("Amazon", "A", "", "renamed"),
        ("Temu", "KIT", "B", ""),
    )
    corrected_dir = write_input_tables(
        tmp_path / "new", inputs | {"sku_mapping_sheet": corrected_mapping}
    )
    mart.build_mart(
        spark, write_input_tables(tmp_path / "old", inputs), str(tmp_path / "mart")
    )
    store = Store(spark, str(tmp_path / "mart"))
    files_before = set(store.read(tables.PRODUCT_EXPANDED).inputFiles())

    remapped_df = replace_mapping(store, mart.sku_mapping(spark, corrected_dir))
    assert_rows_equal(
        remapped_df.select("new_master_sku", "line_count"), [("renamed", 1), ("MB", 2)]
    )
    expected = Expected(corrected_dir)
    for fact in tables.FACT_TABLES:
        assert_rows_equal(store.read(fact), expected.table(fact.name))
    (unchanged_file,) = files_before.intersection(
        store.read(tables.PRODUCT_EXPANDED).inputFiles()
    )
    assert "platform=Amazon" in unchanged_file


def test_order_rows_are_shuffled_once_by_batch_and_once_by_order(
    as_if_large, awkward_dir, awkward_expected, shuffle_keys
):
    shipments_df = Mart.read(as_if_large, awkward_dir).order_shipments
    assert shuffle_keys(shipments_df, r"\border_id|route") == ["order_id", "route"]
    lines_df = mart.fact_product(as_if_large, awkward_dir)
    assert_rows_equal(lines_df, awkward_expected.table("fact_product"))


@pytest.mark.parametrize("hot", [None, "po_order_id", "batch_numbers"])
def test_skewed_order_or_batch_is_pre_aggregated_before_shuffle(
    as_if_large, tmp_path, monkeypatch, shuffle_keys, hot
):
    monkeypatch.setattr(sizing, "_SPARE_ROWS", 10)
    order_info = build_records(
        "po_order_id batch_numbers", *((f"P{n}", f"B{n}") for n in range(30))
    )
    order_info = [row | {hot: order_info[0][hot]} if hot else row for row in order_info]
    # These orders have no batch and must not join to a batch whose number equals their order ID.
    order_info += build_records("po_order_id", *((f"B{n}",) for n in range(30)))
    inputs = {
        "temu_settlement": build_records(
            "po_order_id sales_payout", ("P0", "8"), ("B0", "4")
        ),
        "temu_order_info": order_info,
        "warehouse_orders": build_records(
            "order_reference_no warehouse_order_id", ("B0", "W1")
        ),
        "warehouse_products": build_records(
            "warehouse_order_id erp_sku", ("W1", "A"), ("W1", "B")
        ),
    }
    input_dir = write_input_tables(tmp_path, inputs)
    keys = shuffle_keys(Mart.read(as_if_large, input_dir).order_shipments, "")
    assert ("order_id, erp_sku" in keys) == (hot == "po_order_id")
    assert ("route, has_batch, order_id" in keys) == (hot == "batch_numbers")
    assert_rows_equal(
        mart.temu_fact(as_if_large, input_dir), Expected(input_dir).table("temu_fact")
    )


def test_repeated_decimals_are_dictionary_encoded(spark, tmp_path):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "cast(id % 7 AS decimal(28,6)) AS price"
    )
    with Store(spark, str(tmp_path)).change() as txn:
        assert_rows_equal(txn.append(Table("prices", df.schema), df), df)
    (file,) = tmp_path.rglob("*.parquet")
    assert "RLE_DICTIONARY" in pq.read_metadata(file).row_group(0).column(0).encodings


def test_advisory_partition_size_is_capped_during_transaction(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = session.conf.get(config_key)
    with Store(session, str(tmp_path)).change():
        assert session.conf.get(config_key) == str(32 << 20)
    assert session.conf.get(config_key) == original_value


def test_warehouse_rows_are_shuffled_once_per_key(
    as_if_large, awkward_dir, awkward_expected, monkeypatch, shuffle_keys
):
    balanced_mart = Mart.read(as_if_large, awkward_dir)
    keys = shuffle_keys(balanced_mart.order_shipments, "warehouse|reference|batch_no")
    assert keys == ["order_reference_no", "warehouse_order_id", "warehouse_order_id"]
    assert_rows_equal(
        balanced_mart.warehouse_lines, awkward_expected.table("warehouse_lines")
    )

    monkeypatch.setattr(sizing, "_SPARE_ROWS", 0)
    skewed_mart = Mart.read(as_if_large, awkward_dir)
    assert shuffle_keys(skewed_mart.warehouse_lines, "erp_sku") == [
        "warehouse_order_id, erp_sku"
    ]


def test_statement_totals_are_shuffled_once_and_merged_across_blocks(
    spark, tmp_path, shuffle_keys
):
    records = build_records(
        "row_no po_order_id platform_sku sales_payout sales_reversal",
        (1, "P1", "A", "40", "3"),
        (70_000, None, "A", "20", "-1"),
        (140_000, None, "B", "10", None),
        (140_001, "P2", "A", "8", None),
    )
    input_dir = write_input_tables(tmp_path, {"temu_settlement": records})
    entries_df = Mart.read(spark, input_dir).statement_entries
    assert shuffle_keys(entries_df, "order_id") == ["order_id"]
    totals_df = entries_df.selectExpr(
        "order_id", "size(listings)", "int(quantity)", "int(gmv_product)"
    )
    assert_rows_equal(totals_df, [("P1", 2, 3, 85), ("P2", 1, 1, 10)])
