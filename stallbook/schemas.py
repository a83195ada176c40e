"""Input table schemas, and helpers for defining and enforcing other schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DECIMAL = DecimalType(28, 6)
TIME = TimestampNTZType()
LONG = LongType()

# Spark does not preserve row order, so "first" always refers to ordering by these columns.
ROW_ORDER = ("source_path", "row_no")

Field = str | tuple[str, DataType] | StructField


class InputSchemaError(ValueError):
    """Raised when an input table's columns don't match its declared schema."""


def schema(*fields: Field) -> StructType:
    """Build a schema from (name, type) pairs, StructFields or bare names (typed as strings)."""
    struct_type = StructType()
    for field in fields:
        if isinstance(field, str):
            struct_type.add(field, TEXT)
        elif isinstance(field, tuple):
            struct_type.add(*field)
        else:
            struct_type.add(field)
    return struct_type


def decimal_fields(*names: str) -> list[Field]:
    """Return decimal fields for monetary amounts and quantities."""
    return [(name, DECIMAL) for name in names]


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table_schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame of literal rows that can be read without a Python worker."""
    structs = [
        F.struct(*(F.lit(v).alias(name) for name, v in zip(columns, row)))
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def _export_schema(*columns: str) -> StructType:
    return schema("source_path", ("row_no", LONG), ("exported_at", TIME), *columns)


def _sheet_schema(*columns: str) -> StructType:
    return schema(("row_no", LONG), *columns)


AMAZON_MONEY_COLUMNS = (
    "product_sales",
    "product_sales_tax",
    "shipping_credits",
    "shipping_credits_tax",
    "gift_wrap_credits",
    "giftwrap_credits_tax",
    "regulatory_fee",
    "tax_on_regulatory_fee",
    "promotional_rebates",
    "promotional_rebates_tax",
    "marketplace_withheld_tax",
    "selling_fees",
    "fba_fees",
    "other_transaction_fees",
    "other_amount",
)
AMAZON_SALES_COLUMNS = ("product_sales", "promotional_rebates", "shipping_credits")
TIKTOK_MONEY_COLUMNS = (
    "platform_discount",
    "seller_discount",
    "subtotal_after_discount",
    "shipping_after_discount",
)
TEMU_MONEY_COLUMNS = (
    "sales_payout",
    "sales_reversal",
    "shipping_payout",
    "shipping_reversal",
)

# Marketplace and warehouse exports with raw cell values. These tables grow with order volume.
EXPORT_SCHEMAS = {
    "amazon_settlement": _export_schema(
        "date_time",
        "settlement_id",
        "transaction_type",
        "order_id",
        "sku",
        "description",
        "quantity",
        "marketplace",
        "fulfillment",
        "order_city",
        "order_state",
        "order_postal",
        "tax_collection_model",
        *AMAZON_MONEY_COLUMNS,
        "total_amount",
        "transaction_status",
        "transaction_release_date",
    ),
    "tiktok_orders": _export_schema(
        "order_id",
        "created_time",
        "recipient_state",
        "seller_sku",
        "quantity",
        *TIKTOK_MONEY_COLUMNS,
    ),
    "temu_settlement": _export_schema(
        "po_order_id", "platform_sku", "quantity", *TEMU_MONEY_COLUMNS
    ),
    "temu_order_info": _export_schema(
        "po_order_id", "batch_numbers", "recipient_state", "created_time"
    ),
    "warehouse_orders": _export_schema("order_reference_no", "warehouse_order_id"),
    "warehouse_products": _export_schema("warehouse_order_id", "erp_sku", "quantity"),
}

# Manually maintained spreadsheets. Their size is independent of order volume.
SHEET_SCHEMAS = {
    "sku_master_sheet": _sheet_schema(
        "erp_sku",
        "master_sku",
        "product_family",
        "category",
        "flavor",
        "pack_size",
        "unit_size",
        "case_pack",
        "item_status",
    ),
    "sku_mapping_sheet": _sheet_schema(
        "platform",
        "platform_sku",
        "clean_platform_sku",
        "erp_sku",
        "master_sku",
        "notes",
    ),
    "bundle_mapping_sheet": _sheet_schema(
        "platform",
        "platform_sku",
        "erp_sku",
        "bundle_sku",
        "bundle_name",
        "component_erp_sku",
        "component_qty",
    ),
    "target_sheet": _sheet_schema("target_month", "platform", "target_gmv"),
    "unit_economics_sheet": _sheet_schema("master_sku", "profit_margin"),
}

# Files awaiting ingestion, one per row, with paths relative to their source folder.
EXPORT_FILES_SCHEMA = schema(
    "source_path", ("exported_at", TIME), ("file_bytes", BinaryType())
)

INPUT_SCHEMAS = {**EXPORT_SCHEMAS, **SHEET_SCHEMAS, "export_files": EXPORT_FILES_SCHEMA}
