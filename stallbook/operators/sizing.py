"""Size-based heuristics for broadcasting and repartitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 32 << 20
_MIN_TASK_BYTES = 128 << 10
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_UNKNOWN_SIZE_BYTES = (1 << 63) - 1
# Below this input size, checking for key skew takes longer than the shuffle it may save.
_WORTH_COUNTING_BYTES = 4 << 20
_KEY_BUCKETS = 4096
# Skew tolerance: any task can handle this many rows beyond its share.
_SPARE_ROWS = 100_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. It is very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scans_at_least(rows: DataFrame, min_bytes: int) -> bool:
    """Return whether the source tables of `rows` are known to total at least `min_bytes`."""
    return min_bytes <= sum(_get_source_sizes(rows)) < _UNKNOWN_SIZE_BYTES


def _get_source_sizes(rows: DataFrame) -> list[int]:
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    ]


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the join side is within the limit; a larger one is shuffled."""
    return F.broadcast(rows) if estimate_size_bytes(rows) <= limit_bytes else rows


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the input splits would leave most cores idle."""
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    too_few_splits = (
        2 * size_bytes < num_partitions * _MIN_SPLIT_BYTES
        and 2 * len(rows.inputFiles()) < num_partitions
    )
    return rows.repartition(num_partitions) if too_few_splits else rows


def should_repartition_by_key(rows: DataFrame, key: str) -> bool:
    """Return whether the input is large and `key` is not skewed.

    A single shuffle on such a key can serve all downstream aggregations and joins. A skewed key
    needs a shuffle per aggregation instead, so that partial aggregation reduces its rows first.
    This check eagerly scans the key column and counts it in a fixed number of hash buckets. It
    returns False for inputs derived from several tables, because their joins would run twice.
    """
    if len(_get_source_sizes(rows)) > 1 or not scans_at_least(
        rows, _WORTH_COUNTING_BYTES
    ):
        return False
    bucket_counts = rows.groupBy(F.pmod(F.hash(key), F.lit(_KEY_BUCKETS))).count()
    max_bucket_rows, total_rows = bucket_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    return (
        bool(total_rows)
        and max_bucket_rows <= 2 * total_rows / _KEY_BUCKETS + _SPARE_ROWS
    )
