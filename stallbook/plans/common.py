"""Default dates and input/output helpers shared by the jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from stallbook.mart.build import MART_INPUTS, write_mart
from stallbook.mart.graph import Mart
from stallbook.mart.tables import MART_TABLES
from stallbook.schemas import EXPORT_SCHEMAS
from stallbook.sources.ingest import find_files, ingest_files
from stallbook.sources.tables import InputTables
from stallbook.storage.scratch import create_scratch_folder
from stallbook.storage.store import Store

# Jobs never read the system clock, which keeps results reproducible; callers pass `today`.
DEFAULT_TODAY = date(2026, 7, 1)


def load_validated_inputs(
    spark: SparkSession, data_dir: str, required_tables: Iterable[str]
) -> InputTables:
    """Return the input tables after validating that the required ones have all their columns."""
    inputs = InputTables(spark, data_dir)
    inputs.check(required_tables)
    return inputs


def open_store(spark: SparkSession, output_dir: str | None, scratch_name: str) -> Store:
    """Open the store at `output_dir`, or create one in a scratch directory."""
    return Store(spark, output_dir or create_scratch_folder(spark, scratch_name))


def ensure_mart(
    spark: SparkSession, data_dir: str, mart_dir: str, prefer_files: bool = False
) -> tuple[Store, bool]:
    """Return the complete mart at `mart_dir`, and whether it had to be built from `data_dir`.

    The build uses the export tables or the raw files, whichever the directory contains. It raises
    `FileNotFoundError` if there are neither, because later runs would treat the resulting empty
    mart as complete.
    """
    store = Store(spark, mart_dir)
    if store.holds(*MART_TABLES):
        return store, False
    inputs = InputTables(spark, data_dir)
    has_export_tables = any(map(inputs.exists, EXPORT_SCHEMAS))
    has_raw_files = inputs.exists("export_files") or inputs.is_raw_folder()
    if has_raw_files and (prefer_files or not has_export_tables):
        ingested = ingest_files(find_files(spark, data_dir))
        write_mart(store, Mart(ingested.tables), ingested.skipped_files)
    elif has_export_tables:
        write_mart(store, Mart(load_validated_inputs(spark, data_dir, MART_INPUTS)))
    else:
        raise FileNotFoundError(
            f"There is no mart at {mart_dir}, and no export in {data_dir}"
        )
    return store, True
