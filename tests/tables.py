"""Helpers for building small test input tables. All orders, products and amounts are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.schemas import (
    AMAZON_MONEY_COLUMNS,
    EXPORT_SCHEMAS,
    INPUT_SCHEMAS,
    TEMU_MONEY_COLUMNS,
    TIKTOK_MONEY_COLUMNS,
)

Tables = Mapping[str, Sequence[dict]]

EXPORT_TIME = datetime(2026, 7, 2)


def create_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, using Arrow so the data lives in the JVM."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write an input table to one Parquet file, with default metadata and other omitted fields null."""
    defaults = {"source_path": f"raw_data/{table_name}.csv", "exported_at": EXPORT_TIME}
    records = [
        {**defaults, "row_no": row_no, **row}
        for row_no, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def write_input_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


# A mix of valid and deliberately malformed values.
_BLANKS = [None, "", " ", "\t\u3000"]
_MONEY_VALUES = [
    *("12.34", "5", "7.5", "19.99", "0", "-3.2", "$1,234.50", "(12.30)", "\u3000￥8"),
    *("1e1", ".5", "+3.", "0.004", "-0.009", "0.01", "0.0000005", "1.2345675"),
    *("(-5)", "NaN", "€5", "1e10", "５"),
]
_QUANTITIES = [
    "1",
    "1",
    "2",
    "3",
    "0",
    "-1",
    "0.333333",
    "2.5",
    " 4 ",
    "1,000",
    "two",
    "1e-7",
]
_TIMESTAMPS = [
    *(
        "Mar 4, 2026 1:02:03 PM PDT",
        "dec 31, 2025 11:59:59 pm pst",
        "3/8/2026 2:30:00 AM",
    ),
    *(
        "2026-03-08 02:30",
        "2025/11/1",
        "11/2/2025 01:30:00 UTC",
        "2026-05-31T23:59:59-07:00",
    ),
    *(
        "2026-05-01T00:00:00Z",
        "2026-1-1",
        " 6/30/2026 12:00:00 AM\xa0",
        "2026-6-15 8:00:00",
    ),
    *("2026-02-30", "3/4/2026 0:30:00 PM", "1677-12-31", "2026-03-04 24:00", "pending"),
]
_STATES = [
    "CA",
    "ma",
    "Massachusetts",
    "n.y.",
    "加州",
    "pr",
    " 广东",
    "Ontario",
    "new  york",
    "TX",
]
_SKU_CODES = [
    "A1",
    "A2",
    "B1",
    "007",
    "7",
    "KIT",
    "BOX",
    "nan",
    "a1",
    "Z9",
    "A1.0",
    " B1",
    "A2 .0",
]
_LISTING_SKUS = [
    *_SKU_CODES,
    "A1-FBA",
    "KIT -fbm ",
    "ALIAS",
    "ALIAS-FBA-FBM",
    "-FBA",
    "A1 + A2",
    "🍪1",
]
_PLATFORMS = [
    "Amazon",
    "amazon ",
    "Tik Tok",
    "TIKTOK",
    "Temu",
    "temu",
    "own webSHOP",
    "e-BAY2go",
]
_PRODUCTS = ["M1", "M2", "M3", "M1.0", " M2", "Unknown"]
_SOURCE_FILES = [
    "a/settled.csv",
    "b/settled.csv",
    "a/UNsettled.csv",
    "b/未结算.xlsx",
    "é/ x.csv",
    "a/NULL",
]


def generate_edge_case_tables(
    seed: int = 0, num_rows: int = 160
) -> dict[str, list[dict]]:
    """Generate random tables from low-cardinality value pools to force duplicates and conflicts."""
    rng = random.Random(seed)
    order_ids = [f"O{i}" for i in range(num_rows // 5)] + [" O1 ", "o1", "Order ID"]
    batch_ids = [f"B{i}" for i in range(num_rows // 6)]
    warehouse_order_ids = [f"W{i}" for i in range(num_rows // 6)] + [" W1", "B1"]

    def generate_batch_numbers() -> str:
        separator = rng.choice(["，", "批次", " / ", "\u3000"])
        return separator.join(rng.choices(batch_ids, k=rng.randrange(4)))

    def generate_rows(
        count: int, blank_rate: float = 0.12, **value_pools: Sequence[str]
    ) -> list[dict]:
        return [
            {
                column: rng.choice(_BLANKS if rng.random() < blank_rate else pool)
                for column, pool in value_pools.items()
            }
            for _ in range(count)
        ]

    tables = {
        "amazon_settlement": generate_rows(
            num_rows,
            order_id=order_ids,
            date_time=_TIMESTAMPS,
            settlement_id=["S1", " S1", "S2"],
            transaction_type=["Order", "Order", "Order ", "Refund", "Refund", "order"],
            sku=_LISTING_SKUS + ["A1"] * 10,
            quantity=_QUANTITIES,
            fulfillment=["Seller", "Amazon"],
            order_state=_STATES,
            transaction_status=["Released", " Deferred"],
            **dict.fromkeys([*AMAZON_MONEY_COLUMNS, "total_amount"], _MONEY_VALUES),
        ),
        "tiktok_orders": generate_rows(
            num_rows,
            order_id=[*order_ids, "Platform unique order ID."],
            created_time=_TIMESTAMPS,
            recipient_state=_STATES,
            seller_sku=[
                *_LISTING_SKUS,
                "Seller SKU input by the seller in the system.",
            ],
            quantity=_QUANTITIES,
            **dict.fromkeys(TIKTOK_MONEY_COLUMNS, _MONEY_VALUES),
        ),
        "temu_settlement": generate_rows(
            num_rows,
            blank_rate=0.35,
            po_order_id=order_ids,
            platform_sku=_LISTING_SKUS,
            quantity=_QUANTITIES,
            **dict.fromkeys(TEMU_MONEY_COLUMNS, _MONEY_VALUES),
        ),
        "temu_order_info": generate_rows(
            num_rows // 3,
            po_order_id=[*order_ids, "UNPAID"],
            batch_numbers=[generate_batch_numbers() for _ in range(num_rows // 4)],
            recipient_state=_STATES,
            created_time=_TIMESTAMPS,
        ),
        "warehouse_orders": generate_rows(
            num_rows // 6,
            order_reference_no=[*batch_ids, " B2"],
            warehouse_order_id=warehouse_order_ids,
        ),
        "warehouse_products": generate_rows(
            num_rows // 3,
            warehouse_order_id=warehouse_order_ids,
            erp_sku=[*_SKU_CODES, ".0"],
            quantity=_QUANTITIES,
        ),
        "sku_master_sheet": generate_rows(
            14,
            erp_sku=[code for code in _SKU_CODES if code != "Z9"],
            master_sku=_PRODUCTS,
            product_family=["Puffs", " Rolls", None],
            category=["Sweet", "Salty", ""],
            flavor=["sea_SALT", "sweet-onion", "crème  fraîche", "Other", "_", "LIME"],
            pack_size=["90g", " 2 x\t40g", "other"],
            unit_size=["18g"],
            case_pack=["12 "],
            item_status=["active"],
        ),
        "sku_mapping_sheet": generate_rows(
            60,
            blank_rate=0.25,
            platform=_PLATFORMS,
            platform_sku=_LISTING_SKUS,
            clean_platform_sku=_LISTING_SKUS,
            erp_sku=_SKU_CODES,
            master_sku=_PRODUCTS,
            notes=[" checked "],
        ),
        "bundle_mapping_sheet": generate_rows(
            70,
            platform=_PLATFORMS,
            platform_sku=["KIT", "KIT-FBA", "BOX", ""],
            erp_sku=["KIT", "KIT", "BOX", ""],
            bundle_sku=["B-1"],
            bundle_name=["Starter box"],
            component_erp_sku=_SKU_CODES,
            component_qty=_QUANTITIES,
        ),
        "target_sheet": generate_rows(
            50,
            target_month=[*_TIMESTAMPS, "2026-5", " 2026-06"],
            platform=_PLATFORMS,
            target_gmv=_MONEY_VALUES,
        ),
        "unit_economics_sheet": generate_rows(
            8, master_sku=_PRODUCTS, profit_margin=["0.25", "-0.1", "0.333333", "35%"]
        ),
    }
    for name, rows in tables.items():
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 4)]
        _assign_source_metadata(rows, rng, in_files=name in EXPORT_SCHEMAS)
    return tables


def _assign_source_metadata(
    rows: list[dict], rng: random.Random, in_files: bool
) -> None:
    """Assign sparse row numbers, plus source paths and export times if `in_files`, then shuffle."""
    row_no = 0
    for row in rows:
        row["row_no"] = row_no = row_no + rng.choice([1, 1, 2, 40_000])
        if in_files:
            row["source_path"] = f"raw_data/{rng.choice(_SOURCE_FILES)}"
            row["exported_at"] = datetime(2026, 1, 1) + timedelta(
                rng.choice([-45, 0, 46, 160])
            )
    rng.shuffle(rows)
