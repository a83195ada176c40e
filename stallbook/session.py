"""Spark session setup and concurrent execution of independent actions."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and memory use; job results do not depend on them.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join if runtime stats show all partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows are expensive to process for their size, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep plan descriptions short: AQE resends the full plan to listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Streaming queries keep state for every order, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can't be changed once a session has started.
_STARTUP_SETTINGS = {
    # Recording the Python call site of every column makes building plans slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One mart build generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 40
# Sales rows are over 10x larger in memory than in Parquet, and aggregations buffer a whole split.
_MAX_SPLIT_BYTES = 32 << 20

_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}
_writers_lock = Lock()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `settings` and cluster config override the recommended settings."""
    config = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("stallbook").config(map=config).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def writing_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable partitioned writes without sorting, and cap split sizes to fit in memory.

    These options can only be set on the session, so the original values are restored when the last
    overlapping context exits.
    """
    with _writers_lock:
        if not _active_writers[spark]:
            size_keys = (_MAX_PARTITION_BYTES_KEY, _ADVISORY_PARTITION_SIZE_KEY)
            original = {
                key: spark.conf.get(key)
                for key in (_CONCURRENT_WRITERS_KEY, *size_keys)
            }
            _original_settings[spark] = original
            spark.conf.set(
                _CONCURRENT_WRITERS_KEY,
                int(original[_CONCURRENT_WRITERS_KEY]) or _MAX_OPEN_FILES,
            )
            for key in size_keys:
                spark.conf.set(
                    key, min(_parse_byte_size(original[key]), _MAX_SPLIT_BYTES)
                )
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                for key, value in _original_settings.pop(spark).items():
                    spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([bkmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
