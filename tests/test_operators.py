"""Check the generic operators against plain Python, including skewed keys and edge cases."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from stallbook.operators import itemsets
from stallbook.operators.components import connected_components
from stallbook.operators.itemsets import candidate_sets, frequent_sets
from stallbook.operators.joins import semi_join, look_up, anti_join
from stallbook.operators.ordering import (
    forward_fill,
    deduplicate_by_key,
    add_global_row_number,
    top_n,
)
from stallbook.operators.similarity import edit_distance_join
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.tables import create_df


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_forward_fill_propagates_across_blocks_but_not_groups(spark, block_bits):
    rng = random.Random(1)
    rows, expected = [], []
    for group, length in {"long": 600, "short": 5, None: 40}.items():
        last_value = None
        for position in sorted(rng.sample(range(-50, 2000), length)):
            value = f"v{position}" if rng.random() < 0.05 else None
            last_value = value or last_value
            rows.append((group, position, value))
            expected.append((group, position, last_value))
    rng.shuffle(rows)
    df = create_df(spark, "file string, row long, value string", rows)
    assert_rows_equal(
        forward_fill(df, ["value"], ["file"], "row", block_bits), expected
    )


def test_deduplicate_by_key_keeps_first_row_including_nulls(spark):
    rows = [("a", 2, "late"), ("a", 1, None), (None, 4, "y"), (None, 3, "x")]
    df = create_df(spark, "key string, row long, value string", rows)
    assert_rows_equal(
        deduplicate_by_key(df, ["key"], ["row"]), [("a", 1, None), (None, 3, "x")]
    )


def test_top_n_ranks_within_each_group(spark):
    df = create_df(
        spark, "key string, score int", [("a", 1), ("a", 3), ("a", 2), ("b", 0)]
    )
    ranked_df = top_n(df, 2, [F.desc("score")], within=["key"])
    assert_rows_equal(ranked_df, [("a", 3, 1), ("a", 2, 2), ("b", 0, 1)])


def test_global_row_number_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_global_row_number(session.range(5000), [F.desc("id")], "position")
    assert_rows_equal(numbered_df, [(value, 5000 - value) for value in range(5000)])


def test_joins_are_null_safe(spark):
    df = create_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_rows_equal(
        look_up(df, lookup_df, ["key"]), [("a", 1), ("a", 1), ("b", None), (None, 2)]
    )
    assert_rows_equal(semi_join(df, lookup_df, ["key"]), [("a",), ("a",), (None,)])
    assert_rows_equal(anti_join(df, lookup_df, ["key"]), [("b",)])


@pytest.mark.parametrize("chunk_edges", [25, 1_000_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, chunk_edges):
    rng = random.Random(2)
    edges = [
        *pairwise(f"chain{i:03}" for i in range(300)),
        *(("hub", f"spoke{i}") for i in range(200)),
        *((f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(90)),
        ("self", "self"),
        ("", "空"),
        ("空", ""),
    ]
    nodes_by_component = defaultdict(list)
    edges_df = create_df(spark, "a string, b string", edges)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, chunk_edges)
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, brute_force.components(edges))
    )
    assert all(label in nodes for label, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a string, b string", []))
        )
        == []
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_finds_every_pair_at_any_length(spark, max_distance):
    rng = random.Random(3)
    alphabet = "abA🍪"

    def add_typos(code: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(code), rng.randrange(len(code) + 1)])
            code = (
                code[:pos]
                + rng.choice(["", *alphabet])
                + code[pos + rng.randrange(2) :]
            )
        return code

    codes = {
        "".join(rng.choices(alphabet, k=n))
        for n in [0, 1, 2, 3, 7, 7, *range(17, 26), 120]
    }
    noisy_codes = {add_typos(code) for code in sorted(codes) for _ in range(25)}
    matches_df = edit_distance_join(
        create_df(spark, "typed string", [(code,) for code in noisy_codes]),
        "typed",
        create_df(spark, "code string", [(code,) for code in codes]),
        "code",
        max_distance,
    )
    pairs = [
        (a, b, brute_force.edit_distance(a, b)) for a in noisy_codes for b in codes
    ]
    assert_rows_equal(matches_df, [pair for pair in pairs if pair[2] <= max_distance])


def test_frequent_sets_respects_max_size_with_large_baskets(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(12), rng.randrange(6))) for _ in range(150)]
    baskets += [list(range(8, 30))] * 3
    baskets_df = create_df(spark, "items array<int>", [(basket,) for basket in baskets])
    support_counts = brute_force.subset_counts(baskets, 4).items()
    expected = [
        (list(itemset), n)
        for itemset, n in support_counts
        if n >= 3 and len(itemset) > 1
    ]
    assert_rows_equal(frequent_sets(baskets_df, min_baskets=3, max_size=4), expected)


def test_large_basket_is_split_across_partitions_then_pruned(spark, monkeypatch):
    partition_sizes = []

    def spy_candidate_sets(baskets_df, levels):
        candidates_df = candidate_sets(baskets_df, levels)
        partition_sizes.append(
            [
                n
                for _, n in collect_sorted_rows(
                    candidates_df.groupBy(F.spark_partition_id()).count()
                )
            ]
        )
        return candidates_df

    monkeypatch.setattr(itemsets, "candidate_sets", spy_candidate_sets)
    baskets_df = create_df(
        spark, "items array<int>", [(list(range(3000)),), *[([1, 2, 3, 4],)] * 3]
    )
    result = collect_sorted_rows(frequent_sets(baskets_df, min_baskets=3, max_size=4))
    assert len(result) == 6 + 4 + 1 and {count for _, count in result} == {4}
    pair_counts, triple_counts, quadruple_counts = partition_sizes
    assert (
        sum(pair_counts) == 3000 * 2999 // 2 + 6
        and max(pair_counts) < sum(pair_counts) / 4
    )
    assert (triple_counts, quadruple_counts) == ([4], [1])
