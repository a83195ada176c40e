"""Test that shards are balanced with contiguous positions, and rebalancing moves minimal data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook.llm.sharding import (
    assign_shards,
    assign_slots,
    load_slot_map,
    rebalance,
    write_shards,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
)


def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(spark, tmp_path):
    rng = random.Random(1)
    hot_text = generate_text(rng, 30)
    warm_text = generate_text(rng, 30)
    texts = (
        [generate_text(rng, rng.randrange(60)) for _ in range(6000)]
        + [hot_text] * 3000
        + [warm_text] * 100
    )
    rows = build_rows_with_edge_cases([*texts, generate_text(rng, 20_000)])
    docs = create_documents_df(spark, rows)
    slot_map = rebalance(docs, str(tmp_path), shards=8)
    sharded_rows = collect_sorted_rows(
        assign_shards(docs, slot_map)["doc_id", "text", "shard", "position"]
    )

    assert_rows_equal([row[:2] for row in sharded_rows], rows)
    shard_bytes = [0] * 8
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for _, text, shard, position in sharded_rows:
        shard_bytes[shard] += len((text or "").encode()) + 1
        positions_by_shard[shard].append(position)
        shards_by_text[text or ""].add(shard)
    assert max(shard_bytes) < 1.01 * min(shard_bytes)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]
    rerun_df = assign_shards(docs.repartition(5), slot_map)
    assert (
        collect_sorted_rows(rerun_df["doc_id", "text", "shard", "position"])
        == sharded_rows
    )


def test_null_ids_do_not_skew_position_assignment(spark, tmp_path):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = create_documents_df(
        no_aqe_session, [(None, f"text {n}") for n in range(2000)]
    )
    sharded_df = assign_shards(docs, rebalance(docs, str(tmp_path), shards=1))
    positions, partition_ids = zip(
        *collect_sorted_rows(sharded_df.select("position", F.spark_partition_id()))
    )
    assert sorted(positions) == list(range(2000))
    assert np.bincount(partition_ids).max() < 2000 / 4


def test_slot_map_version_increments_only_on_change(spark, tmp_path):
    rng = random.Random(2)
    docs = create_documents_df(
        spark, [(n, generate_text(rng, 10)) for n in range(2000)]
    )
    map_dir = str(tmp_path / "map")
    assert load_slot_map(spark, map_dir) is None
    initial_map, unchanged_map, expanded_map = (
        rebalance(docs, map_dir, num_shards) for num_shards in (4, 4, 5)
    )
    assert (initial_map.version, expanded_map.version) == (
        1,
        2,
    ) and unchanged_map == initial_map
    assert load_slot_map(spark, map_dir) == expanded_map
    assert {
        new
        for old, new in zip(initial_map.shard_of_slot, expanded_map.shard_of_slot)
        if old != new
    } == {4}

    write_shards(docs, expanded_map, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 2000
    with pytest.raises(ValueError, match="shards must be"):
        rebalance(docs, map_dir, shards=0)


@pytest.mark.parametrize("shards", [7, 9])
def test_adding_or_removing_a_shard_moves_about_one_shard_of_bytes(shards):
    slot_bytes = np.random.default_rng(0).integers(1000, size=4096)
    old_assignment = assign_slots(slot_bytes, [8] * 4096, 8, 0.01)
    new_assignment = assign_slots(slot_bytes, old_assignment, shards, 0.01)
    shard_bytes = np.bincount(new_assignment, slot_bytes)
    assert (
        len(shard_bytes) == shards and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    )
    assert (
        slot_bytes[np.not_equal(old_assignment, new_assignment)].sum()
        < slot_bytes.sum() / 7.9
    )


def test_empty_input_produces_valid_slot_map_and_no_rows(spark, tmp_path):
    slot_map = rebalance(
        create_documents_df(spark, []), str(tmp_path), shards=2, slots=4
    )
    assert slot_map.shard_of_slot == [0, 1, 0, 1]
    assert assign_shards(create_documents_df(spark, []), slot_map).count() == 0
