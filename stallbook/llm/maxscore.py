"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term, with one posting list for its positive values and one for its
negative values. Once k scores are known, the query terms with the lowest upper bounds are
non-essential if their bounds sum to less than the k-th score. Only the essential terms' postings
are traversed; the non-essential terms are then probed, highest bound first, for the candidates
that can still reach the top k.

Each pair of vector shard and query block is searched in one task, and the per-shard results are
merged. Neither side is broadcast or collected.
"""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.ordering import top_n
from stallbook.storage.scratch import materialize

# Below this squared norm, all inner products and their partial sums fit in 64 bits.
_MAX_SQUARED_NORM = float(1 << 62)
_CHAMPIONS_PER_TERM = 2


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(`scale` * x). Null or non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 512,
) -> DataFrame:
    """Return up to `k` top matches per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by the smaller id. Rows are
    dropped if their id, vector or any component is null, or if the vector's norm is 2^31 or more,
    which could overflow a score. Vectors with fewer dimensions are zero-padded. Duplicate ids are
    resolved by keeping the minimum vector. If either input is empty, the result is empty.
    """
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    num_shards = max(-(-vectors.count() // shard_rows), 1)
    num_blocks = max(-(-queries.count() // block_rows), 1)

    def group_by_grid(
        df: DataFrame, hash_col: str, buckets: int, replica_col: str, replicas: int
    ):
        return (
            df.withColumn(
                hash_col, F.pmod(F.xxhash64("vec_id"), F.lit(buckets)).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
            )
            .groupBy("shard", "block")
        )

    shard_hits = (
        group_by_grid(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_grid(queries, "block", num_blocks, "shard", num_shards))
        .applyInArrow(
            lambda shard, block: _search_shard_block(shard, block, k, exclude_self),
            "query_id long, vec_id long, score long",
        )
    )
    merged = top_n(shard_hits, k, [F.desc("score"), "vec_id"], ["query_id"])
    return merged.select("query_id", "rank", "vec_id", "score")


class ShardIndex:
    """An inverted index over the rows of an integer matrix, with random access for probing."""

    def __init__(self, matrix: np.ndarray):
        self._rows = matrix
        self._terms = np.ascontiguousarray(matrix.T)
        self._highest = matrix.max(axis=0, initial=0)
        self._lowest = matrix.min(axis=0, initial=0)
        self._postings = [
            [
                (rows, values[rows])
                for rows in map(np.flatnonzero, (values < 0, values > 0))
            ]
            for values in self._terms
        ]
        by_value = np.argsort(self._terms, axis=1)
        self._champions = (
            by_value[:, :_CHAMPIONS_PER_TERM],
            by_value[:, -_CHAMPIONS_PER_TERM:],
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and their scores, breaking ties by the lower index."""
        rows, scores = self.contenders(query, min(k, len(self._rows)))
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def contenders(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending row indices that survive top-`k` pruning, with exact scores."""
        champions = [
            self._champions[0][query < 0],
            self._champions[1][query > 0],
            np.arange(k),
        ]
        threshold = self._kth_score(
            np.unique(np.concatenate(champions, axis=None)), query, k
        )

        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = [term for term in np.argsort(upper_bounds).tolist() if query[term]]
        cumulative_bounds = [0, *accumulate(upper_bounds[terms].tolist())]
        num_non_essential = max(bisect_left(cumulative_bounds, threshold) - 1, 0)

        partial_scores = np.zeros(len(self._rows), np.int64)
        for term in terms[num_non_essential:]:
            for rows, values in self._postings[term]:
                np.add.at(partial_scores, rows, query[term] * values)
        # Rows in no essential posting list score 0 and pass only if the threshold isn't positive.
        rows = np.flatnonzero(
            partial_scores >= threshold - cumulative_bounds[num_non_essential]
        )
        scores = partial_scores[rows]
        top_rows = rows[np.argpartition(-scores, min(4 * k, len(rows) - 1))[: 4 * k]]
        threshold = max(threshold, self._kth_score(top_rows, query, k))

        for remaining in range(num_non_essential, -1, -1):
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[remaining]
            )
            rows = rows[competitive]
            scores = scores[competitive]
            if remaining:
                scores += (
                    query[terms[remaining - 1]]
                    * self._terms[terms[remaining - 1]][rows]
                )
        return rows, scores

    def _kth_score(self, rows: np.ndarray, query: np.ndarray, k: int) -> int:
        return int(np.sort(self._rows[rows] @ query)[-k])


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
    grouped_by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(grouped_by_id.agg(F.min("vector").alias("vector")), "vectors")


def _search_shard_block(
    shard: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if shard.num_rows and block.num_rows:
        shard = shard.sort_by("vec_id")
        width = max(
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (shard, block)
        )
        index = ShardIndex(_to_matrix(shard, width))
        ids = shard["vec_id"].to_numpy()
        for query_id, query in zip(
            block["vec_id"].to_numpy(), _to_matrix(block, width), strict=True
        ):
            rows, scores = index.search(query, k + exclude_self)
            hits = np.stack([np.full(len(rows), query_id), ids[rows], scores])
            results.append(
                hits[:, ids[rows] != query_id][:, :k] if exclude_self else hits
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((table.num_rows, width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
