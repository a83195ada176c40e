"""Read and validate input tables, each a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from stallbook.schemas import INPUT_SCHEMAS, TEXT, InputSchemaError, empty_table
from stallbook.sources.routing import EXPORTS_FOLDER, SHEETS_FOLDER
from stallbook.storage.location import Location

# Spark skips a new file whose modification time is more than this far behind the newest file's.
_MAX_FILE_AGE = "365000d"
# Default for a string column missing from a file. U+FFFF is a noncharacter, so no real value matches.
_MISSING_COLUMN_SENTINEL = "\uffff no such column"


class InputTables(Mapping[str, DataFrame]):
    """A mapping of input table names to DataFrames with their declared schemas.

    A seller may not use every marketplace or maintain every sheet, so a missing table reads as
    empty. A missing column would be indistinguishable from blank values, so it is an error: one
    file is validated when the table is opened, and any others as they are read.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = Location(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}
        if not self._folder.exists():
            raise FileNotFoundError(f"No input folder at {data_dir}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return self._locate(name).exists()

    def is_raw_folder(self) -> bool:
        """Return whether the directory contains raw exports or sheets and no input tables."""
        has_raw_files = any(
            (self._folder / subdir).exists()
            for subdir in (EXPORTS_FOLDER, SHEETS_FOLDER)
        )
        return has_raw_files and not any(map(self.exists, INPUT_SCHEMAS))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and new Parquet files, regardless of their age."""
        self.check([name])
        reader = self._spark.readStream.schema(_schema_with_sentinel_defaults(name))
        reader = reader.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the table can be a single file, or not exist yet.
        return _raise_on_missing_columns(
            reader.parquet((self._folder / f"{{{name}}}.parquet").path), name
        )

    def check(self, names: Iterable[str]) -> None:
        """Validate schemas, raising an error for missing columns and mistyped string columns."""
        errors = [error for name in names for error in self._faults(name)]
        if errors:
            raise InputSchemaError("; ".join(dict.fromkeys(errors)))

    def _open(self, name: str) -> DataFrame:
        self.check([name])
        location = self._locate(name)
        reader = self._spark.read
        if not location.exists():
            return empty_table(self._spark, INPUT_SCHEMAS[name])
        if location.is_file():
            return reader.schema(INPUT_SCHEMAS[name]).parquet(location.path)
        return _raise_on_missing_columns(
            reader.schema(_schema_with_sentinel_defaults(name)).parquet(location.path),
            name,
        )

    def _faults(self, name: str) -> list[str]:
        if not self.exists(name):
            suggestion = (
                "build a mart from it with build_mart_from_files or folder_sync"
            )
            is_raw = self.is_raw_folder()
            return (
                [f"{self._folder.path} holds raw files, not tables: {suggestion}"]
                if is_raw
                else []
            )
        file = self._locate(name).any_data_file()
        if file is None:
            return []
        column_types = _read_column_types(file)
        errors = []
        for field in INPUT_SCHEMAS[name]:
            if field.name not in column_types:
                errors.append(f"{name}.{field.name} is missing")
            elif field.dataType == TEXT and not _is_text_type(column_types[field.name]):
                actual_type = from_arrow_type(column_types[field.name]).simpleString()
                errors.append(f"{name}.{field.name} is {actual_type}, not text")
        return errors

    def _locate(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"


def _read_column_types(file: Location) -> dict[str, pa.DataType]:
    """Read column types from a file's Parquet footer and partition path, without a Spark job."""
    footer_length = int.from_bytes(file.read_tail(8)[:4], "little")
    file_schema = pq.read_schema(pa.BufferReader(file.read_tail(footer_length + 12)))
    partition_columns = [
        part.partition("=")[0] for part in file.path.split("/") if "=" in part
    ]
    column_types = dict.fromkeys(partition_columns, pa.string()) | {
        field.name: field.type for field in file_schema
    }
    return {name.lower(): dtype for name, dtype in column_types.items()}


def _is_text_type(dtype: pa.DataType) -> bool:
    return pa.types.is_null(dtype) or "string" in str(dtype) or "binary" in str(dtype)


def _schema_with_sentinel_defaults(name: str) -> StructType:
    metadata = {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    return StructType(
        [
            (
                StructField(field.name, TEXT, metadata=metadata)
                if field.dataType == TEXT
                else field
            )
            for field in INPUT_SCHEMAS[name]
        ]
    )


def _raise_on_missing_columns(df: DataFrame, name: str) -> DataFrame:
    def build_check_expr(column: str) -> str:
        error = f"raise_error('{name}.{column} is missing in one of the files')"
        return f"if({column} = '{_MISSING_COLUMN_SENTINEL}', {error}, {column}) AS {column}"

    return df.selectExpr(
        [build_check_expr(c) if dtype == "string" else c for c, dtype in df.dtypes]
    )
