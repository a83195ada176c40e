"""Classify input files by directory and file name, without parsing their contents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.catalog import settlement_status
from stallbook.functions.columns import reusable
from stallbook.functions.text import base_name, contains_any
from stallbook.schemas import constant_table

EXPORTS_FOLDER = "raw_data"
SHEETS_FOLDER = "config"
IGNORED, UNKNOWN = "ignored", "unknown"

# File name substrings that identify each role. Names often match several, as in 'temu_warehouse',
# so the most specific role comes first and the first match wins.
ROLE_HINTS = {
    "order_info": ("订单信息", "order_info", "order info"),
    "warehouse": ("谷仓", "gucang", "warehouse"),
    "tiktok": ("tiktok", "tik tok"),
    "amazon": ("amazon",),
    "temu_settlement": ("temu", "settled", "结算"),
}
_EXCLUSION_HINTS = {"amazon": "temu"}

# File name substrings for the manually maintained dimension sheets, also in priority order.
DIMENSION_HINTS = {
    "sku_mapping": ("sku mapping", "平台sku映射"),
    "bundle_mapping": ("bundle", "组包"),
    "target_table": ("target",),
    "sku_master": ("sku",),
}


def has_extension(*extensions: str) -> Column:
    """Check that a file has one of the extensions, ignoring case, and isn't an Office lock file."""
    file_name = base_name("source_path")
    return file_name.rlike(
        rf"(?i)\.(?:{'|'.join(extensions)})\z"
    ) & ~file_name.startswith("~$")


def _is_tabular_file() -> Column:
    return has_extension("csv", "xlsx", "xls")


def _match_first_hint(file_name: Column, hints: Mapping[str, Sequence[str]]) -> Column:
    def matches(label: str) -> Column:
        has_hint = contains_any(file_name, hints[label])
        return (
            has_hint & ~file_name.contains(_EXCLUSION_HINTS[label])
            if label in _EXCLUSION_HINTS
            else has_hint
        )

    return F.coalesce(*(F.when(matches(label), label) for label in hints))


@reusable
def export_role() -> Column:
    """Return the export role for `source_path`: a key of `ROLE_HINTS`, 'unknown' or 'ignored'."""
    matched_role = _match_first_hint(F.lower(base_name("source_path")), ROLE_HINTS)
    is_export = (
        F.col("source_path").startswith(f"{EXPORTS_FOLDER}/") & _is_tabular_file()
    )
    return F.when(is_export, F.coalesce(matched_role, F.lit(UNKNOWN))).otherwise(
        IGNORED
    )


@reusable
def sheet_dimension() -> Column:
    """Return the dimension that the file at `source_path` is a candidate for, or null."""
    file_name = F.translate(F.lower(base_name("source_path")), "_-", "  ")
    is_sheet = (
        F.col("source_path").rlike(rf"^{SHEETS_FOLDER}/[^/]*\z") & _is_tabular_file()
    )
    return F.when(is_sheet, _match_first_hint(file_name, DIMENSION_HINTS))


def build_file_catalog(files: DataFrame) -> DataFrame:
    """List every file with its size, role and, for Temu statements, settlement status."""
    status = F.when(
        F.col("role") == "temu_settlement", settlement_status("source_path")
    )
    size = (
        F.octet_length("file_bytes")
        if "file_bytes" in files.columns
        else F.col("size_bytes")
    )
    return files.select(
        "source_path",
        base_name("source_path").alias("source_file"),
        size.cast("long").alias("size_bytes"),
        export_role().alias("role"),
    ).withColumn("settlement_status", status.otherwise(""))


def find_sheet_candidates(files: DataFrame) -> DataFrame:
    """Return the candidate dimension sheet files, with a `dimension` column added."""
    return (
        files.filter(F.col("source_path").startswith(f"{SHEETS_FOLDER}/"))
        .withColumn("dimension", sheet_dimension())
        .filter("dimension IS NOT NULL")
    )


def pick_sheet_files(files: DataFrame) -> DataFrame:
    """Return each dimension's candidate count and the file to load, which is the first by path."""
    dimensions = constant_table(
        files.sparkSession, ["dimension"], [(name,) for name in DIMENSION_HINTS]
    )
    return (
        find_sheet_candidates(files.select("source_path"))
        .unionByName(dimensions, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            F.min("source_path").alias("source_path"),
            F.count("source_path").alias("candidates"),
        )
    )
