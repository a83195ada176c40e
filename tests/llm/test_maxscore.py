"""Test that MaxScore top-k search matches brute-force scoring."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from stallbook.llm.maxscore import ShardIndex, quantize, top_k_search
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.tables import create_df


@settings(database=None, deadline=None, max_examples=300)
@given(
    arrays(np.int64, st.tuples(*[st.integers(1, 12)] * 2), elements=st.integers(-3, 3)),
    st.integers(1, 6),
    st.sampled_from([-1, 1]),
)
def test_shard_search_returns_top_k_with_ties_zeros_and_negatives(matrix, k, sign):
    query = sign * matrix[0]
    row_indices, scores = ShardIndex(matrix).search(query, k)
    expected = sorted(enumerate(matrix @ query), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert list(zip(row_indices, scores)) == expected


def test_pruning_leaves_few_candidates_for_full_scoring():
    matrix = np.random.default_rng(0).integers(-100, 100, (5000, 32))
    candidates, scores = ShardIndex(matrix).contenders(matrix[0], 5)
    assert len(candidates) < 100
    assert sorted(scores)[-5:] == sorted(matrix @ matrix[0])[-5:]


def test_top_k_is_exact_across_shards_and_blocks(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(1).integers(-4, 5, (150, 6)) / 8)
    )
    valid_vectors |= {
        150: valid_vectors[7],
        160: [],
        170: [0.5],
        180: [0.0] * 6,
        190: [-0.001] * 9,
    }
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [(vec_id, list(vector)) for vec_id, vector in valid_vectors.items()]
    rows += [
        rows[0],
        (None, [1.0]),
        *((200 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors = create_df(spark, "vec_id long, embedding array<float>", rows).select(
        "vec_id",
        quantize(F.col("embedding"), 256).alias("vector"),
        F.lit("clash").alias("score"),
    )

    def dot_product(left_id: int, right_id: int) -> int:
        pairs = zip(valid_vectors[left_id], valid_vectors[right_id])
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in pairs)

    expected = []
    for query_id in (vec_id for vec_id in valid_vectors if vec_id % 10 == 0):
        ranked_ids = sorted(
            valid_vectors.keys() - {query_id},
            key=lambda other_id: (-dot_product(query_id, other_id), other_id),
        )
        expected += [
            (query_id, rank, other_id, dot_product(query_id, other_id))
            for rank, other_id in enumerate(ranked_ids[:5], 1)
        ]
    result_df = top_k_search(
        vectors, vectors.filter("vec_id % 10 = 0"), 5, shard_rows=40, block_rows=8
    )
    assert_rows_equal(result_df, expected)


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    vectors = create_df(spark, "vec_id long, vector array<long>", [(1, [2]), (2, [-3])])
    result_df = top_k_search(
        vectors, vectors.filter("vec_id = 1"), 5, exclude_self=False
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert collect_sorted_rows(top_k_search(vectors.limit(0), vectors, 5)) == []
    assert collect_sorted_rows(top_k_search(vectors, vectors.limit(0), 5)) == []
