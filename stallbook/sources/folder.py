"""List a folder of exports as a DataFrame with one row per file.

Spark's file sources skip names that begin with '_', which some exports use. Executors therefore
list and read the folder through Arrow file systems, which support mounted disks, HDFS, S3 and GCS.
"""

import io
import os
import posixpath
import sys
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.schemas import TIME, constant_table
from stallbook.storage.scratch import materialize

_BYTES_PER_TASK = 64 << 20
_LISTING_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("is_folder", pa.bool_()),
        ("exported_at", pa.timestamp("us")),
        ("size_bytes", pa.int64()),
    ]
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_folder(spark: SparkSession, folder: str, parallel_depth: int = 3) -> DataFrame:
    """Recursively list files in `folder` with their relative path, UTC modification time and size.

    The result can replace a table of file contents; each file is read only when it is decoded.
    Subfolders are repartitioned across all cores after each of the first `parallel_depth` levels.
    The listing is materialized so that all downstream steps see the same files.
    """
    root = _to_absolute_path(folder)
    parallelism = spark.sparkContext.defaultParallelism
    entry_schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    entries = constant_table(spark, ["source_path", "is_folder"], [("", True)])
    for _ in range(parallel_depth):
        entries = entries.mapInArrow(
            partial(_expand_folders, root, False), entry_schema
        )
        entries = entries.repartition(parallelism, "source_path")
    files = entries.mapInArrow(
        partial(_expand_folders, root, True), entry_schema
    ).where("NOT is_folder")
    listing = materialize(files.drop("is_folder"), "listing")
    total_bytes = listing.select(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(parallelism, total_bytes // _BYTES_PER_TASK)
    return listing.repartition(num_partitions).withColumn("folder", F.lit(root))


def list_single_file(spark: SparkSession, path: str) -> DataFrame:
    """List a single file in the `list_folder` format, with a null timestamp and no size."""
    folder, name = posixpath.split(_to_absolute_path(path))
    listing = constant_table(spark, ["folder", "source_path"], [(folder, name)])
    return listing.withColumn("exported_at", F.lit(None).cast(TIME))


def _to_absolute_path(path: str) -> str:
    return path if "://" in path else os.path.abspath(path)


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through unchanged."""
    file_system, base_path = _file_system(root)
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [e for e in entries if not e["is_folder"]], _LISTING_SCHEMA
        )
        for folder in (entry["source_path"] for entry in entries if entry["is_folder"]):
            selector = fs.FileSelector(
                posixpath.join(base_path, folder), recursive=recursive
            )
            children = [
                {
                    "source_path": info.path.removeprefix(base_path).lstrip("/"),
                    "is_folder": info.type == fs.FileType.Directory,
                    "exported_at": info.mtime,
                    "size_bytes": info.size,
                }
                for info in file_system.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_pylist(children, _LISTING_SCHEMA)


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    )


def open_file(folder: str, source_path: str) -> BinaryIO:
    """Open a listed file with a large read buffer for efficient access to remote storage."""
    file_system, base_path = _file_system(folder)
    file = file_system.open_input_file(posixpath.join(base_path, source_path))
    return io.BufferedReader(file, buffer_size=8 << 20)
