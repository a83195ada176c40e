"""Schemas and partitioning of the mart tables."""

from pyspark.sql.types import BooleanType, IntegerType

from stallbook.schemas import DECIMAL, LONG, TIME, decimal_fields, schema
from stallbook.storage.store import Table

# Sales including shipping. Despite the legacy column name, it excludes taxes and fees.
GMV = "gmv_incl_shipping_tax"
SALES_AMOUNTS = ("gmv_product", "shipping_revenue", GMV)
PRODUCT_ATTRIBUTES = ("product_family", "category", "flavor", "pack_size")
# `order_id` comes first because sorting is much faster with a high-cardinality leading column.
ORDER_KEY = ("order_id", "platform")

_ORDER_SCHEMA = schema("platform", "order_id", ("order_date", TIME), "state")

# Sales line schema shared by all marketplaces.
LINE_SCHEMA = schema(
    *_ORDER_SCHEMA,
    "platform_sku",
    "clean_platform_sku",
    "erp_sku",
    "master_sku",
    *PRODUCT_ATTRIBUTES,
    *decimal_fields("quantity", *SALES_AMOUNTS, "platform_discount", "seller_discount"),
    "settlement_status",
    "source_file",
)

FACT_PRODUCT = Table(
    "fact_product",
    schema(*LINE_SCHEMA, "month", "source_path", ("row_no", LONG)),
    partition_by=("platform", "month"),
)
# Storage schema of the product fact. It also holds each line's pre-mapping ERP SKU, so that a new
# mapping can be applied to stored data. All writers of the product fact use this definition.
STORED_LINES = Table(
    FACT_PRODUCT.name,
    schema(*FACT_PRODUCT.schema, "own_erp_sku"),
    FACT_PRODUCT.partition_by,
)
FACT_ORDER = Table(
    "fact_order",
    schema(
        *_ORDER_SCHEMA,
        *decimal_fields("quantity", *SALES_AMOUNTS, "aov"),
        "settlement_status",
        "source_file",
        "month",
    ),
    partition_by=("month",),
)
PRODUCT_EXPANDED = Table(
    "product_expanded",
    schema(
        *FACT_PRODUCT.schema,
        "bundle_sku",
        "bundle_name",
        "component_erp_sku",
        ("component_qty", DECIMAL),
        ("is_bundle", BooleanType()),
        "analysis_erp_sku",
        ("analysis_quantity", DECIMAL),
        "unit_size",
        "case_pack",
    ),
    partition_by=("platform", "month"),
)
SKU_MASTER = Table(
    "sku_master",
    schema(
        "erp_sku", "master_sku", *PRODUCT_ATTRIBUTES, "unit_size", "case_pack", "status"
    ),
)
SKU_MAPPING = Table(
    "sku_mapping",
    schema(
        "platform",
        "platform_sku",
        "clean_platform_sku",
        "erp_sku",
        "master_sku",
        "notes",
    ),
)
BUNDLE_MAPPING = Table(
    "bundle_mapping",
    schema(
        ("row_no", LONG),
        "platform",
        "platform_sku",
        "clean_platform_sku",
        "erp_sku",
        "bundle_sku",
        "bundle_name",
        "component_erp_sku",
        ("component_qty", DECIMAL),
    ),
)
TARGET_TABLE = Table(
    "target_table",
    schema(("row_no", LONG), "month", "platform", ("target_gmv", DECIMAL)),
)
UNMATCHED_SKU = Table(
    "unmatched_sku",
    schema(
        "platform",
        "platform_sku",
        "clean_platform_sku",
        "source_file",
        ("row_count", LONG),
        ("list_position", LONG),
    ),
)
SOURCE_NOTES = Table(
    "source_notes", schema("area", ("file_count", LONG), "files", "rule")
)

# Product margins, written by `store_margins`. A build neither writes nor deletes this table.
UNIT_ECONOMICS = Table(
    "unit_economics", schema("master_sku", ("profit_margin", DECIMAL))
)

# Ingestion state for marts that are updated incrementally by directory syncs or row loads.
SYNCED_FILES = Table("synced_files", schema("source_path", "signature"))
APPLIED_EXPORTS = Table(
    "applied_exports",
    schema("feed", "source_path", ("exported_at", TIME), ("load", IntegerType())),
)
LEDGER_TABLES = (SYNCED_FILES, APPLIED_EXPORTS)

FACT_TABLES = (FACT_PRODUCT, FACT_ORDER, PRODUCT_EXPANDED)
SHEET_TABLES = (SKU_MASTER, SKU_MAPPING, BUNDLE_MAPPING, TARGET_TABLE)
MART_TABLES = (*FACT_TABLES, *SHEET_TABLES, UNMATCHED_SKU, SOURCE_NOTES)
REPORTING_TABLES = (*FACT_TABLES, TARGET_TABLE, BUNDLE_MAPPING, UNIT_ECONOMICS)
