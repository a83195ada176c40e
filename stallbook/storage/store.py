"""A store of Parquet tables under one directory, with atomic multi-table commits.

Every write goes to a new edition directory, `<table>/_editions/edition=<id>/`. A versioned JSON
manifest, written last, lists the directories and files that make up each table. A job that fails
midway therefore commits nothing and can safely be rerun, and readers never see a partial commit.
Spark and Arrow skip `_editions` when given the table directory, so a reader that bypasses the
manifest finds no data rather than a mix of stale and current rows.

Files are never deleted here: `Store.unused_folders` lists what a retention policy may remove. A
store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.operators.joins import semi_join
from stallbook.operators.sieve import (
    bloom_anti_join,
    bloom_semi_join,
    key_hash,
    bloom_prefilter,
    should_use_bloom_filter,
)
from stallbook.operators.sizing import scans_at_least
from stallbook.schemas import TEXT, empty_table, schema
from stallbook.session import writing_settings
from stallbook.storage.location import Location
from stallbook.storage.scratch import materialize

_MANIFEST_DIR = "_manifests"
_EDITIONS, _EDITION = "_editions", "edition"
# Every Nth commit compacts the small files in each partition of the tables that it appends to.
_COMMITS_PER_COMPACTION = 8
_SMALL_FILE_BYTES = 16 << 20
# Below this input size, rows are rebalanced by partition before writing to avoid tiny files.
_WRITE_IN_PLACE_BYTES = 16 << 20
# Tables are mostly IDs and amounts, whose digits Snappy compresses poorly.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Only the v2 writer dictionary-encodes wide decimals and delta-encodes row numbers.
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class Table:
    """A table definition. Partition columns are strings, and lookups use them for pruning."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()


class Snapshot:
    """A point-in-time view of a store's tables, with the ID of the last micro-batch applied."""

    def __init__(
        self, root: Location, paths: dict[str, list[str]], last_batch: int | None
    ):
        self.spark = root.spark
        self.root = root
        self.paths = paths
        self.last_batch = last_batch

    def frozen(self) -> Snapshot:
        """Return a copy of this snapshot that is unaffected by later changes."""
        return Snapshot(self.root, dict(self.paths), self.last_batch)

    def holds(self, *tables: Table) -> bool:
        """Return whether all of the tables exist in the snapshot, even if they are empty."""
        return all(table.name in self.paths for table in tables)

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. A table that was never written reads as empty."""
        return self._scan(table, self.paths.get(table.name, []))

    def read_partitions(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Read all rows of the partitions that appear in `lookup_keys`."""
        files, _ = self._search(table, lookup_keys, table.partition_by)
        return self._scan(table, files)

    def find(
        self,
        table: Table,
        lookup_keys: DataFrame,
        key_cols: Sequence[str],
        within: Column | None = None,
    ) -> DataFrame:
        """Return the rows that match `lookup_keys` on `key_cols`, reading only files with a match.

        The files are identified eagerly by a scan of the key columns. That scan prunes partitions
        by key, filters string keys to their min/max range in `lookup_keys`, and applies `within`,
        a predicate that all matching rows are known to satisfy. `lookup_keys` is evaluated more
        than once, so it should be cheap to recompute.
        """
        files, lookup_keys = self._search(table, lookup_keys, key_cols, within)
        return (
            bloom_semi_join(self._scan(table, files), lookup_keys, key_cols)
            if files
            else self._scan(table, [])
        )

    def partition_values(self, table: Table, column: str) -> list[str]:
        """Return a partition column's sorted distinct values without reading any rows."""
        path_parts = (
            part
            for file in self.read(table).inputFiles()
            for part in _split_file_path(table, file)
        )
        return sorted(
            {
                part.partition("=")[2]
                for part in path_parts
                if part.startswith(f"{column}=")
            }
        )

    def _search(
        self,
        table: Table,
        lookup_keys: DataFrame,
        key_cols: Sequence[str],
        within: Column | None = None,
    ) -> tuple[list[str], DataFrame]:
        """Return the files that contain a lookup key, and the keys with some non-matches dropped.

        Large tables are searched by key hash. A collision only adds an extra file and key to the
        result.
        """
        if not self.paths.get(table.name):
            return [], lookup_keys
        partition_cols = [key for key in key_cols if key in table.partition_by]
        range_cols = [
            key
            for key in key_cols
            if key not in partition_cols and table.schema[key].dataType == TEXT
        ]
        key_stats = lookup_keys.agg(
            F.count("*"),
            *(
                F.collect_set(key).alias(key) for key in partition_cols
            ),  # At most one value per partition.
            *(F.array(F.min(key), F.max(key)).alias(key) for key in range_cols),
        ).first()
        if not key_stats[0]:
            return [], lookup_keys
        df = self.read(table) if within is None else self.read(table).filter(within)
        for key in partition_cols:
            df = df.filter(F.col(key).isin(key_stats[key]) | F.isnull(key))
        for key in range_cols:
            df = df.filter(F.col(key).between(*key_stats[key]) | F.isnull(key))
        key_locations = df.select(*key_cols, "_metadata.file_path")
        if not should_use_bloom_filter(key_locations):
            return (
                _list_table_files(
                    table, semi_join(key_locations, lookup_keys, key_cols)
                ),
                lookup_keys,
            )
        hash_col = key_hash(key_locations, key_cols).alias("_hash")
        lookup_hashes = lookup_keys.select(hash_col)
        candidates = bloom_prefilter(
            key_locations.select(hash_col, "file_path"), lookup_hashes, ["_hash"]
        ).distinct()
        matched_hashes = materialize(
            candidates.join(lookup_hashes.distinct(), "_hash", "left_semi"),
            "found-hashes",
        )
        if files := _list_table_files(table, matched_hashes):
            candidate_keys = bloom_prefilter(
                lookup_keys.select(*key_cols, hash_col), matched_hashes, ["_hash"]
            ).select(*key_cols)
            lookup_keys = materialize(candidate_keys.distinct(), "found-keys")
        return files, lookup_keys

    def _editions(self, table: Table) -> Location:
        return self.root / table.name / _EDITIONS

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table.schema)
        base_dir = self._editions(table)
        read_schema = schema(*table.schema, _EDITION)
        reader = self.spark.read.schema(read_schema).option("basePath", base_dir.path)
        return reader.parquet(*((base_dir / path).path for path in paths)).selectExpr(
            table.columns
        )


class Transaction(Snapshot):
    """Uncommitted changes, visible only to their writer. Threads may modify different tables."""

    def __init__(self, base: Snapshot):
        super().__init__(base.root, dict(base.paths), base.last_batch)
        self.extended: dict[str, Table] = {}

    def append(
        self, table: Table, df: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Append rows and return a scan of the written files, so that reuse avoids recomputation.

        Rows are rebalanced into evenly sized files per partition, unless they are already
        `clustered` by the partition columns or come from large tables. In those cases, each task
        writes its own files without a shuffle.
        """
        return self._add(table, self._write(table, df, clustered))

    def overwrite(
        self, table: Table, df: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Overwrite the whole table and return a scan of the written rows."""
        self.forget(table)
        return self.append(table, df, clustered=clustered)

    def forget(self, *tables: Table) -> None:
        """Drop tables from the manifest without deleting their files."""
        for table in tables:
            self.paths.pop(table.name, None)
            self.extended.pop(table.name, None)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_cols: Sequence[str],
        within: Callable[[DataFrame], Column] | None = None,
    ) -> DataFrame:
        """Insert rows, replacing all existing rows with the same keys, and return a scan of them.

        `within` optionally builds a predicate from the new rows to narrow the search in `remove`.
        """
        new_paths = self._write(table, df, clustered=False)
        if new_paths and self.paths.get(table.name):
            new_rows = self._scan(table, new_paths)
            self.remove(table, new_rows, key_cols, within(new_rows) if within else None)
        return self._add(table, new_paths)

    def remove(
        self,
        table: Table,
        delete_keys: DataFrame,
        key_cols: Sequence[str],
        within: Column | None = None,
    ) -> DataFrame:
        """Delete the rows that match `delete_keys` on `key_cols`, and return them.

        Matches are located as in `find`, and only the files that contain one are rewritten.
        """
        files, delete_keys = self._search(table, delete_keys, key_cols, within)
        existing_rows = self._scan(table, self._take(table, files))
        if not files:
            return existing_rows
        self.append(table, bloom_anti_join(existing_rows, delete_keys, key_cols))
        return bloom_semi_join(existing_rows, delete_keys, key_cols)

    def take_partitions(self, table: Table, delete_keys: DataFrame) -> DataFrame:
        """Drop the partitions that appear in `delete_keys`, and return all their rows."""
        files, _ = self._search(table, delete_keys, table.partition_by)
        return self._scan(table, self._take(table, files))

    def compact(self, table: Table) -> None:
        """Compact small files in each partition that has several. Other files are only listed."""
        base_dir = self._editions(table)
        depth = len(table.partition_by)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        partition = F.slice(F.split("path", "/"), -1 - depth, depth)
        small_files = (
            reader.load([(base_dir / path).path for path in self.paths[table.name]])
            .filter(F.col("length") < _SMALL_FILE_BYTES)
            .select(
                "path",
                F.count("*").over(Window.partitionBy(partition)).alias("small_files"),
            )
            .filter("small_files > 1")
        )
        files_to_compact = self._take(
            table,
            [
                "/".join(_split_file_path(table, file.path))
                for file in small_files.collect()
            ],
        )
        if files_to_compact:
            rebalanced = self._scan(table, files_to_compact).hint(
                "rebalance", *table.partition_by
            )
            self.append(table, rebalanced, clustered=True)

    def _write(self, table: Table, df: DataFrame, clustered: bool) -> list[str]:
        """Write a new edition and return its name in a list, which is empty if it has no files."""
        df = df.select(*table.columns)
        if table.partition_by and not (
            clustered or scans_at_least(df, _WRITE_IN_PLACE_BYTES)
        ):
            df = df.hint("rebalance", *table.partition_by)
        edition = f"{_EDITION}=e{uuid4().hex}"
        edition_dir = self._editions(table) / edition
        df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
            *table.partition_by
        ).parquet(edition_dir.path)
        return [edition] if edition_dir.last("[!_.]*") else []

    def _add(self, table: Table, paths: list[str]) -> DataFrame:
        existing_paths = self.paths.get(table.name, [])
        self.paths[table.name] = existing_paths + paths
        if existing_paths:
            self.extended[table.name] = table
        return self._scan(table, paths)

    def _take(self, table: Table, files: list[str]) -> list[str]:
        """Remove files from the manifest, replacing each parent directory with its other entries."""
        if files:
            parent_dirs = {
                str(parent) for file in files for parent in PurePosixPath(file).parents
            }
            removed = set(files)
            retained = []
            pending = list(self.paths[table.name])
            while pending:
                if (path := pending.pop()) in parent_dirs:
                    children = (self._editions(table) / path).glob("[!_.]*")
                    pending += [f"{path}/{name}" for name in children]
                elif path not in removed:
                    retained.append(path)
            self.paths[table.name] = sorted(retained)
        return files


class Store(Snapshot):
    """The latest committed snapshot of the tables under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(Location(spark, path), {}, None)
        self.version = 0
        latest_manifest = (self.root / _MANIFEST_DIR).last("*.json")
        if latest_manifest:
            self._adopt(json.loads(latest_manifest.read_text()))

    def _adopt(self, manifest: dict) -> None:
        self.version = manifest["version"]
        self.last_batch = manifest["last_batch"]
        self.paths = manifest["tables"]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error."""
        txn = Transaction(self)
        with writing_settings(self.spark):
            yield txn
            if (txn.paths, txn.last_batch) == (self.paths, self.last_batch):
                return
            version = self.version + 1
            if version % _COMMITS_PER_COMPACTION == 0:
                for table in list(txn.extended.values()):
                    txn.compact(table)
        manifest = {
            "version": version,
            "last_batch": txn.last_batch,
            "tables": txn.paths,
        }
        (self.root / _MANIFEST_DIR).create_file(
            f"{version:010}.json", json.dumps(manifest, indent=1)
        )
        self._adopt(manifest)

    def unused_folders(self) -> list[str]:
        """List superseded editions and those orphaned by failed jobs. Don't call during a write."""
        in_use = {
            f"{table}/{_EDITIONS}/{path.partition('/')[0]}"
            for table, paths in self.paths.items()
            for path in paths
        }
        editions = self.root.glob(f"*/{_EDITIONS}/{_EDITION}=*")
        return [
            (self.root / edition).path for edition in editions if edition not in in_use
        ]


def _list_table_files(table: Table, df: DataFrame) -> list[str]:
    files = df.select("file_path").distinct().collect()
    return ["/".join(_split_file_path(table, unquote(file))) for (file,) in files]


def _split_file_path(table: Table, file_path: str) -> list[str]:
    """Split a data file's path into its edition, partition directories and file name."""
    return file_path.split("/")[-2 - len(table.partition_by) :]
