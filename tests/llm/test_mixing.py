"""Test source mixing targets against hand-computed values, and how closely sampling meets them."""

import random
from collections import Counter, defaultdict

import pytest

from stallbook.llm.mixing import (
    assign_cyclic_weights,
    apply_mix_plan,
    plan_mix,
    with_copy_counts,
    compute_word_counts,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)
from tests.tables import create_df


def _compute_source_targets(spark, weights: list[tuple], volume: float) -> dict:
    rows = [(1, "a", 10), (2, "b", 45), (3, "c", 100), (4, None, 145), (5, "empty", 0)]
    sizes = create_df(spark, "identity long, source string, size long", rows)
    plan = plan_mix(
        sizes,
        create_df(spark, "source string, weight int", weights),
        volume,
        max_epochs=2,
    )
    return dict(collect_sorted_rows(plan["source", "target"]))


def test_redistributes_excess_until_all_targets_are_feasible(spark):
    weights = [("a", 3), ("b", 1), ("b", 2), ("c", 1), (None, 3), ("empty", 5)]
    expected = {"a": 20, "b": 90, "c": 47.5, None: 142.5, "empty": 0}
    assert _compute_source_targets(spark, weights, volume=1) == pytest.approx(expected)


def test_sources_without_positive_weight_get_zero_target_despite_shortfall(spark):
    expected = {"a": 20, "b": 0, "c": 200, None: 0, "empty": 0}
    assert (
        _compute_source_targets(
            spark, [("a", 1), ("b", -1), ("c", 9), (None, None)], volume=5
        )
        == expected
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = (None, "é", "a", "Z", "a", "a10", "a2")
    sizes = create_df(spark, "source string", [(source,) for source in sources])
    expected = [("Z", 3), ("a", 1), ("a10", 2), ("a2", 3), ("é", 1), (None, 2)]
    assert_rows_equal(assign_cyclic_weights(sizes, (3, 1, 2)), expected)


def test_mix_meets_targets_within_half_a_document_and_is_deterministic(spark):
    rng = random.Random(1)
    texts = build_rows_with_edge_cases(
        [*("w " * rng.randrange(30) for _ in range(20_000)), generate_text(rng, 20_000)]
    )
    rows = [
        (n, text, ["hot", "hot", "hot", "b", None][len(text or "") % 5])
        for n, text in texts
    ]
    docs = create_documents_df(spark, rows, "source string")
    sizes = compute_word_counts(docs)
    expected_sizes = [(n, source, len(split_words(text))) for n, text, source in rows]
    assert_rows_equal(sizes["doc_id", "source", "size"], expected_sizes)

    weights = assign_cyclic_weights(sizes, (3, 4, 1))
    plan = plan_mix(sizes, weights, 1.5, 2)
    planned_rows = collect_sorted_rows(
        with_copy_counts(sizes, plan)["doc_id", "source", "size", "target", "copies"]
    )
    docs_by_source = defaultdict(list)
    expected_counts = Counter()
    for doc_id, source, size, target, copies in planned_rows:
        docs_by_source[source, target].append((size, copies))
        expected_counts[(doc_id,)] += copies
    assert sum(target for _, target in docs_by_source) == pytest.approx(
        1.5 * sum(r[2] for r in planned_rows)
    )
    for (_, target), source_docs in docs_by_source.items():
        lengths, copy_counts = zip(*source_docs)
        assert (
            abs(sum(size * copies for size, copies in source_docs) - target)
            <= max(lengths) / 2
        )
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)

    mixed_df = apply_mix_plan(docs, plan)
    assert (
        mixed_df.dtypes == docs.dtypes
        and Counter(collect_sorted_rows(mixed_df.select("doc_id"))) == expected_counts
    )
    assert with_copy_counts(docs, plan).columns.count("copies") == 1
    assert collect_sorted_rows(
        plan_mix(sizes.repartition(5), weights, 1.5, 2)
    ) == collect_sorted_rows(plan)
    reseeded_df = apply_mix_plan(docs, plan_mix(sizes, weights, 1.5, 2, seed=1))
    assert Counter(collect_sorted_rows(reseeded_df.select("doc_id"))) != expected_counts


def test_partial_epoch_meets_target_with_duplicate_or_null_ids(spark):
    id_by_source = {"nameless": None, "one id": 7}
    rows = [
        (doc_id, f"text {n}", source)
        for source, doc_id in id_by_source.items()
        for n in range(100)
    ]
    docs = create_documents_df(spark, rows, "source string")
    sizes = compute_word_counts(docs)
    mixed_df = apply_mix_plan(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, (1,)), 1.5, 2)
    )
    assert_rows_equal(
        mixed_df.groupBy("source").count(), [("nameless", 150), ("one id", 150)]
    )


def test_empty_input_produces_empty_mix(spark):
    docs = create_documents_df(spark, [], "source string")
    sizes = compute_word_counts(docs)
    assert (
        apply_mix_plan(
            docs, plan_mix(sizes, assign_cyclic_weights(sizes, (1,)), 1.5, 2)
        ).count()
        == 0
    )
