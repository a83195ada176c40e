"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallbook.storage.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="stallbook-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_scratch_folder()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return (
        Location(spark, get_shared_folder(spark)).create_temporary_folder(prefix).path
    )


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write a DataFrame to Parquet on shared storage and return a scan of the result.

    This truncates lineage like a checkpoint, but also gives downstream steps column pruning,
    predicate pushdown and accurate size statistics.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, prefix)
    df.write.mode("append").partitionBy(*partition_by).parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)
