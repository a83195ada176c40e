"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from stallbook.llm import jaccard
from stallbook.llm.jaccard import drop_near_duplicates, find_similar_documents
from stallbook.storage.scratch import materialize
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)


def _brute_force_deduplicate(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    degrees, component_ids = Counter(node for edge in edges for node in edge), {}
    for members in brute_force.components(edges):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        component_ids |= dict.fromkeys(members, min(ids, default=None))
    return [
        (row[0], len(shingle_sets[n]), component_ids.get(n, row[0]), degrees[n])
        for n, row in enumerate(rows)
    ]


def _build_corpus() -> list[tuple]:
    rng = random.Random(1)
    hot_text = generate_text(rng, 120)
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    word_sequence = [f"w{n}" for n in range(400)]
    texts = [hot_text] * 50 + [hot_text.upper(), hot_text.replace(" ", " \n")]
    texts += [
        replace_random_words(rng, hot_text, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += [f"{generate_text(rng, rng.randrange(20))} {footer}" for _ in range(80)]
    texts += [" ".join(word_sequence[start : start + 80]) for start in range(0, 300, 3)]
    # Prefixes of one text cover every simple size ratio, including those exactly at the thresholds.
    texts += [" ".join(f"p{n}" for n in range(length)) for length in range(1, 16)]
    for original in (generate_text(rng, rng.randrange(5, 300)) for _ in range(40)):
        texts += [
            replace_random_words(rng, original, num_edits)
            for num_edits in range(rng.randint(1, 4))
        ]
    rng.shuffle(texts)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 90),
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    return [*build_rows_with_edge_cases(texts), (None, hot_text)]


@pytest.mark.parametrize(
    ("width", "threshold", "sizing"),
    [
        (3, "0.9", {"group_shingles": 1500, "shelf_bytes": 30_000}),
        (5, "0.8", {}),
        (1, "0.5", {"group_shingles": 3000}),
    ],
)
def test_edges_and_components_match_brute_force_for_any_partitioning(
    spark, width, threshold, sizing
):
    rows = _build_corpus()
    result_df = find_similar_documents(
        create_documents_df(spark, rows), width, float(threshold), **sizing
    )
    assert_rows_equal(
        result_df, _brute_force_deduplicate(rows, width, Fraction(threshold))
    )


@pytest.fixture
def stored(monkeypatch) -> dict:
    """Capture the intermediate DataFrames that the join materializes, keyed by purpose."""
    tables = {}

    def materialize_spy(df, purpose):
        tables[purpose] = materialize(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(jaccard, "materialize", materialize_spy)
    return tables


def test_counts_close_duplicates_without_cross_group_comparisons(spark, stored):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    rows = list(
        enumerate(
            [original] * 3
            + [replace_random_words(rng, original, 1) for _ in range(997)]
        )
    )
    result_df = find_similar_documents(
        create_documents_df(spark, rows), group_shingles=5000
    )
    assert set(collect_sorted_rows(result_df["component_id", "n_links"])) == {(0, 999)}
    assert stored["token-groups"].count() > 30 and stored["visits"].count() == 0


def test_preserves_edges_between_adjacent_clusters_and_outliers(spark, stored):
    rng = random.Random(4)
    texts = []
    for word_sequence in (generate_text(rng, 200).split() for _ in range(24)):
        for start in (0, 10, 20, 100):
            original = " ".join(word_sequence[start : start + 100])
            texts += [
                replace_random_words(rng, original, num_edits)
                for num_edits in (0, *[1] * 7, 2, 3)
            ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), group_shingles=700
    )
    expected_ids = {
        (component,)
        for _, _, component, _ in _brute_force_deduplicate(rows, 5, Fraction("0.8"))
    }
    assert_rows_equal(deduplicated_df.select("doc_id"), list(expected_ids))
    assert stored["token-groups"].select("centre").dropna().distinct().count() > 4


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rng = random.Random(2)
    text_a, text_b, text_c, unique_text = (generate_text(rng, 200) for _ in range(4))
    expected_rows = [
        (1, text_a),
        (4, text_b),
        (None, text_c),
        (9, unique_text),
        (10, None),
        (11, ""),
        (11, ""),
    ]
    duplicate_rows = [
        (2, text_a),
        (3, replace_random_words(rng, text_a, 1)),
        (None, text_a),
        (4, text_b),
        (None, text_c),
    ]
    docs = create_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(deduplicated_df["doc_id", "text"], expected_rows)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        collect_sorted_rows(find_similar_documents(create_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        find_similar_documents(create_documents_df(spark, []), threshold=0)
