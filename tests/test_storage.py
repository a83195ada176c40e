"""Store transactions are atomic across tables and rewrite only the affected files."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stallbook.schemas import LONG, schema
from stallbook.storage.scratch import materialize, get_shared_folder
from stallbook.storage.store import Store, Table
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.files import unreadable
from tests.tables import create_df

SALES = Table(
    "sales", schema("code", "month", ("units", LONG)), partition_by=("month",)
)
NOTES = Table("notes", SALES.schema)
INITIAL_ROWS = [
    ("007", "2026-01", 1),
    ("a", "2026-01", 2),
    ("b", "2026-02", 3),
    (None, None, 4),
]


@pytest.fixture
def sales(spark):
    return lambda *rows: create_df(spark, "code string, month string, units long", rows)


@pytest.fixture
def store(spark, sales, tmp_path):
    with Store(spark, str(tmp_path / "the mart")).change() as txn:
        txn.overwrite(SALES, sales(*INITIAL_ROWS))
    return Store(spark, str(tmp_path / "the mart"))


def test_read_preserves_schema_and_returns_empty_for_missing_table(store):
    assert_rows_equal(store.read(SALES), INITIAL_ROWS)
    assert store.read(NOTES).dtypes == store.read(SALES).dtypes
    assert collect_sorted_rows(store.read(NOTES)) == []
    assert store.holds(SALES) and not store.holds(SALES, NOTES)


def test_aborted_transaction_leaves_no_visible_changes(spark, store, sales):
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.overwrite(SALES, sales(("new", "2026-01", 9)))
        txn.overwrite(NOTES, sales(("new", "2026-01", 9)))
        raise InterruptedError
    for opened_store in (store, Store(spark, store.root.path)):
        assert_rows_equal(opened_store.read(SALES), INITIAL_ROWS)
        assert not opened_store.holds(NOTES)
    assert len(store.unused_folders()) == 2


def test_empty_overwrite_truncates_table_but_preserves_earlier_snapshot(store, sales):
    snapshot_df = store.read(SALES)
    with store.change() as txn:
        assert collect_sorted_rows(txn.overwrite(SALES, sales())) == []
    assert store.holds(SALES) and collect_sorted_rows(store.read(SALES)) == []
    assert_rows_equal(snapshot_df, INITIAL_ROWS)


def test_upsert_moves_rows_between_partitions_and_preserves_unaffected_files(
    store, sales
):
    february_files = {
        path for path in store.read(SALES).inputFiles() if "2026-02" in path
    }
    updates = [("007", "2025-12", 10), (None, "2026-03", 40), ("c", "2026-02", 50)]
    with store.change() as txn:
        txn.upsert(SALES, sales(*updates), ["code"])
    assert_rows_equal(store.read(SALES), [*INITIAL_ROWS[1:3], *updates])
    assert february_files and february_files <= set(store.read(SALES).inputFiles())


def test_commit_from_stale_writer_is_rejected(spark, store, sales):
    stale_store = Store(spark, store.root.path)
    with store.change() as txn:
        txn.append(SALES, sales(("first", "2026-01", 1)))
    with pytest.raises(FileExistsError), stale_store.change() as txn:
        txn.append(SALES, sales(("second", "2026-01", 1)))
    assert Store(spark, store.root.path).read(SALES).count() == len(INITIAL_ROWS) + 1


def test_overwriting_table_with_itself_compacts_files(store, sales):
    with store.change() as txn:
        txn.append(SALES, sales(*INITIAL_ROWS))
    with store.change() as txn:
        txn.overwrite(SALES, txn.read(SALES))
    assert_rows_equal(store.read(SALES), INITIAL_ROWS * 2)
    assert len(store.read(SALES).inputFiles()) == 3


def test_upsert_prunes_partitions_and_rewrites_only_matching_files(
    store, sales, tmp_path
):
    with store.change() as txn:
        unaffected_files = set(
            txn.append(SALES, sales(("z", "2026-01", 5))).inputFiles()
        )
    with unreadable(tmp_path.glob("**/month=2026-02/*.parquet")), store.change() as txn:
        txn.upsert(SALES, sales(("a", "2026-01", 20)), ["code", "month"])
    assert unaffected_files <= set(store.read(SALES).inputFiles())
    assert sorted(units for *_, units in collect_sorted_rows(store.read(SALES))) == [
        1,
        3,
        4,
        5,
        20,
    ]


def test_manifest_size_stays_bounded_over_many_batches(store, sales):
    for batch_id in range(23):
        with store.change() as txn:
            txn.append(SALES, sales(("new", "2026-02", batch_id)), clustered=True)
            txn.append(NOTES, sales(*INITIAL_ROWS[: batch_id % 2]))
        assert max(map(len, store.paths.values())) <= 10
    assert [len(store.read(table).inputFiles()) for table in (SALES, NOTES)] == [3, 1]
    assert_rows_equal(
        store.read(SALES), INITIAL_ROWS + [("new", "2026-02", n) for n in range(23)]
    )
    assert_rows_equal(store.read(NOTES), INITIAL_ROWS[:1] * 11)


def test_direct_parquet_read_cannot_mix_table_versions(spark, store, sales):
    with store.change() as txn:
        txn.overwrite(SALES, sales(*INITIAL_ROWS))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.option("recursiveFileLookup", "true").parquet(
            (store.root / SALES.name).path
        )


def test_store_opens_latest_commit(spark, store):
    for batch_id in range(30):
        with store.change() as txn:
            txn.last_batch = batch_id
    assert Store(spark, store.root.path).last_batch == 29


def test_materialize_writes_to_shared_folder(spark, sales):
    materialized_df = materialize(sales(*INITIAL_ROWS), "test")
    assert_rows_equal(materialized_df, INITIAL_ROWS)
    assert all(
        Path(get_shared_folder(spark)).name in path
        for path in materialized_df.inputFiles()
    )
