"""Large-table reads and writes minimize shuffles and sorts without changing the results."""

import re
from collections import Counter
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from stallbook.cli import discover_jobs
from stallbook.mart import bridge, tables
from stallbook.operators import sieve
from stallbook.plans import sql, temu, upkeep
from stallbook.schemas import LONG, schema
from stallbook.storage.store import Store, Table
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.tables import create_df, build_records, write_input_tables

SALES = Table(
    "sales", schema("code", "month", ("units", LONG)), partition_by=("month",)
)
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class WriteStats(NamedTuple):
    path: str
    rows: DataFrame
    sorts: bool


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr("stallbook.storage.store._WRITE_IN_PLACE_BYTES", 0)
    monkeypatch.setattr(sieve, "_WORTH_SIFTING_BYTES", 0)


@pytest.fixture
def writes(spark, monkeypatch) -> list[WriteStats]:
    recorded = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        recorded.append(
            WriteStats(path, writer._df, spark.conf.get(MAX_WRITERS_KEY) == "0")
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_partitioned_write_avoids_shuffle_and_sort(spark, tmp_path, writes, plan):
    df = spark.range(8).selectExpr(
        "string(id) AS code", "string(id % 2) AS month", "id AS units"
    )
    with Store(spark, str(tmp_path)).change() as txn:
        assert_rows_equal(txn.append(SALES, df), df)
        spark.read.parquet(writes[0].path).createOrReplaceTempView("by_month")
        explain_df = spark.sql(
            "EXPLAIN INSERT INTO by_month SELECT '', id, int(id) FROM range(9)"
        )
        assert (
            "WriteFiles" in explain_df.first().plan
            and "Sort" not in explain_df.first().plan
        )
    assert "Exchange" not in plan(writes[0].rows)


@pytest.mark.parametrize(
    "own, capped", [("1GB", 32 << 20), ("16m", 16 << 20), ("4096", 4096)]
)
def test_session_config_is_restored_after_outermost_transaction(
    spark, tmp_path, own, capped
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    with pytest.raises(InterruptedError), Store(
        session, str(tmp_path / "outer")
    ).change():
        with Store(session, str(tmp_path / "inner")).change():
            pass
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(capped)
        raise InterruptedError
    assert (
        session.conf.get(MAX_PARTITION_BYTES_KEY),
        session.conf.get(MAX_WRITERS_KEY),
    ) == (own, "0")


def test_bloom_filter_drops_most_non_matches_and_joins_stay_exact_when_saturated(
    spark, monkeypatch
):
    df = spark.range(3000)
    keys_df = spark.range(0, 3000, 100).selectExpr("int(id) AS id")
    assert 30 <= sieve.bloom_prefilter(df, keys_df, ["id"]).count() < 150
    monkeypatch.setattr(sieve, "_MOST_WORDS", 1)
    assert sieve.bloom_prefilter(df, keys_df, ["id"]).count() > 300
    assert_rows_equal(sieve.bloom_semi_join(df, keys_df, ["id"]), keys_df)
    assert_rows_equal(
        sieve.bloom_anti_join(df, keys_df, ["id"]), df.filter("id % 100 != 0")
    )


@pytest.mark.parametrize("collide", [False, True])
def test_hash_lookup_handles_null_and_duplicate_keys(
    spark, tmp_path, monkeypatch, collide
):
    if collide:
        monkeypatch.setattr(
            "stallbook.storage.store.key_hash", lambda *args: sieve.key_hash(*args) % 2
        )
    matched = [("a", "1", 1), ("a", "1", 1), (None, "1", 2), ("b", None, 3)]
    unmatched = [
        ("a", "2", 4),
        ("c", "1", 5),
        ("c", "1", 5),
        (None, None, 6),
        (None, "b", 7),
    ]
    schema_ddl = "code string, month string, units long"
    key_cols = ["code", "month"]
    keys_df = create_df(spark, schema_ddl, [*matched, ("z", "2", 0)])
    with Store(spark, str(tmp_path / "the mart")).change() as txn:
        txn.append(SALES, create_df(spark, schema_ddl, matched + unmatched))
        assert_rows_equal(txn.find(SALES, keys_df, key_cols), matched)
        assert_rows_equal(txn.remove(SALES, keys_df, key_cols), matched)
        assert_rows_equal(txn.read(SALES), unmatched)


def test_incremental_refresh_writes_lines_once_and_shuffles_orders_once(
    spark, awkward_dir, awkward_expected, tmp_path, writes, plan
):
    upkeep.incremental_mart_refresh(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    for fact in (tables.FACT_PRODUCT, tables.FACT_ORDER):
        assert_rows_equal(store.read(fact), awkward_expected.table(fact.name))
    line_paths = [path for path, df, _ in writes if "own_erp_sku" in df.columns]
    assert all("/fact_product/" in path for path in line_paths)
    last_orders_df = [df for path, df, _ in writes if "/fact_order/" in path][-1]
    assert "Exchange" not in plan(last_orders_df).partition("Aggregate")[0]


def test_temu_items_and_listings_are_not_shuffled_as_arrays(spark, awkward_dir, plan):
    physical_plan = plan(temu.temu_components(spark, awkward_dir))
    assert "partial_collect_list" in physical_plan
    assert not re.search(r"Exchange.*\n.*partial_collect_list", physical_plan)


@pytest.mark.parametrize(
    "name",
    [
        "mapping_withdrawal",
        "build_mart",
        "store_margins",
        "open_mart",
        "mapping_restatement",
    ],
)
def test_fact_tables_are_written_without_rebalance_or_sort(
    spark, awkward_dir, awkward_expected, tmp_path, writes, plan, name
):
    result = discover_jobs()[name](spark, awkward_dir, str(tmp_path))
    if sql.exists(name):
        assert_rows_equal(result, awkward_expected.table(name))
    lines_df = (
        Store(spark, str(tmp_path))
        .read(tables.FACT_PRODUCT)
        .select("order_id", tables.GMV)
    )
    expected = awkward_expected.need("fact_product")
    assert_rows_equal(
        lines_df, expected.rows(f"SELECT order_id, {tables.GMV} FROM fact_product")
    )
    fact_writes = [
        write
        for write in writes
        if any(f"/{t.name}/" in write.path for t in tables.FACT_TABLES)
    ]
    assert fact_writes and not any(
        sorts or "REBALANCE" in plan(df) for _, df, sorts in fact_writes
    )


def test_month_restatement_resolves_shipments_only_for_that_month(
    spark, tmp_path, monkeypatch
):
    order_id_dfs = []
    original_order_shipments = bridge.order_shipments

    def spy_order_shipments(batches_df: DataFrame, shipped_df: DataFrame) -> DataFrame:
        order_id_dfs.append(batches_df.select("order_id").distinct())
        return original_order_shipments(batches_df, shipped_df)

    monkeypatch.setattr(bridge, "order_shipments", spy_order_shipments)
    # Synthetic orders. A multi-row order takes its date from the rows that join to an item.
    order_info = build_records(
        "po_order_id batch_numbers created_time",
        ("march", "", "2026-03-05"),
        ("april", "", "2026-04-05"),
        ("begun earlier", "B1", "2026-02-05"),
        ("begun earlier", "B2", "2026-03-05"),
        ("shipped later", "B3", "2026-02-05"),
        ("shipped later", "B4", "2026-03-05"),
    )
    order_ids = sorted({row["po_order_id"] for row in order_info})
    inputs = {
        "temu_settlement": build_records(
            "po_order_id sales_payout", *((order_id, "20") for order_id in order_ids)
        ),
        "temu_order_info": order_info,
        "warehouse_orders": build_records(
            "order_reference_no warehouse_order_id", ("B4", "W1")
        ),
        "warehouse_products": build_records(
            "warehouse_order_id erp_sku", ("W1", "A"), ("W1", "B")
        ),
    }
    assert collect_sorted_rows(
        upkeep.month_restatement(spark, write_input_tables(tmp_path, inputs))
    ) == [
        ("Temu", "2026-02", 1, 25, 25),
        ("Temu", "2026-03", 3, 50, 48),
        ("Temu", "2026-04", 1, 25, 25),
    ]
    assert collect_sorted_rows(order_id_dfs[-1]) == [
        ("begun earlier",),
        ("march",),
        ("shipped later",),
    ]


def test_amazon_upsert_cleans_each_batch_once(
    spark, awkward_dir, awkward_expected, tmp_path, writes
):
    for _ in range(2):
        merged_df = upkeep.amazon_transaction_upsert(spark, awkward_dir, str(tmp_path))
        assert_rows_equal(
            merged_df, awkward_expected.table("amazon_transaction_upsert")
        )
    read_counts = Counter(file for write in writes for file in write.rows.inputFiles())
    assert [
        count for file, count in read_counts.items() if "amazon_settlement" in file
    ] == [4]
