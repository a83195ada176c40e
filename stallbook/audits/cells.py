"""Profile how raw export values are parsed, and report the values that fail to parse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import money, quantity, try_money, try_number
from stallbook.functions.catalog import clean_sku, item_code
from stallbook.functions.states import lookup_state_code, state_code
from stallbook.functions.text import is_blank, or_empty
from stallbook.functions.times import month_of, wall_clock
from stallbook.mart.marketplaces import is_amazon_order, is_tiktok_order
from stallbook.operators.joins import look_up, union_all
from stallbook.operators.sizing import repartition_if_small
from stallbook.schemas import (
    AMAZON_SALES_COLUMNS,
    LONG,
    ROW_ORDER,
    TEMU_MONEY_COLUMNS,
    TIKTOK_MONEY_COLUMNS,
    schema,
)
from stallbook.storage.store import Table

InputTables = Mapping[str, DataFrame]
ColumnsByTable = Mapping[str, Sequence[str]]

# Columns that the mart parses as each value type, keyed by input table.
MONEY_COLUMNS = {
    "amazon_settlement": AMAZON_SALES_COLUMNS,
    "tiktok_orders": TIKTOK_MONEY_COLUMNS,
    "temu_settlement": TEMU_MONEY_COLUMNS,
}
QUANTITY_COLUMNS = {table: ["quantity"] for table in MONEY_COLUMNS}
TIME_COLUMNS = {
    "amazon_settlement": ["date_time"],
    "tiktok_orders": ["created_time"],
    "temu_order_info": ["created_time"],
}
STATE_COLUMNS = {
    "amazon_settlement": ["order_state"],
    "tiktok_orders": ["recipient_state"],
    "temu_order_info": ["recipient_state"],
}
PLATFORM_SKU_COLUMNS = {
    "amazon_settlement": ["sku"],
    "tiktok_orders": ["seller_sku"],
    "temu_settlement": ["platform_sku"],
}
ERP_SKU_COLUMNS = {"warehouse_products": ["erp_sku"]}

QUARANTINE = Table(
    "quarantine",
    schema(
        "source_table",
        "source_path",
        ("row_no", LONG),
        "column_name",
        "raw_value",
        "problem",
    ),
)


def _count_raw_values(
    inputs: InputTables, columns_by_table: ColumnsByTable
) -> DataFrame:
    """Count occurrences of each distinct raw value so that it is parsed only once."""
    values = union_all(
        inputs[table].select(F.explode(F.array(*columns)).alias("cell"))
        for table, columns in columns_by_table.items()
    )
    return values.groupBy(or_empty("cell").alias("raw_value")).agg(
        F.count("*").alias("cell_count")
    )


def profile_amount_values(inputs: InputTables) -> DataFrame:
    """Return each distinct raw money or quantity value, whether it parses, and its amount."""
    value_types = {
        "money": (MONEY_COLUMNS, try_money, money),
        "quantity": (QUANTITY_COLUMNS, try_number, quantity),
    }
    return union_all(
        _count_raw_values(inputs, columns_by_table).select(
            F.lit(value_type).alias("kind"),
            "*",
            F.isnotnull(try_parse("raw_value")).alias("readable"),
            parse("raw_value").alias("amount"),
        )
        for value_type, (columns_by_table, try_parse, parse) in value_types.items()
    )


def profile_time_values(inputs: InputTables) -> DataFrame:
    """Return each distinct raw order time with its parsed timestamp and month."""
    return (
        _count_raw_values(inputs, TIME_COLUMNS)
        .withColumn("order_date", wall_clock("raw_value"))
        .withColumn("month", month_of("order_date"))
    )


def profile_state_values(inputs: InputTables) -> DataFrame:
    """Return each distinct raw state, its normalized code, and whether it is a known state."""
    return _count_raw_values(inputs, STATE_COLUMNS).withColumns(
        {
            "state": state_code("raw_value"),
            "known": F.isnotnull(lookup_state_code("raw_value")),
        }
    )


def profile_sku_values(inputs: InputTables) -> DataFrame:
    """Return each distinct raw platform SKU or ERP SKU with its normalized form."""
    sku_types = {
        "listing": (PLATFORM_SKU_COLUMNS, clean_sku),
        "code": (ERP_SKU_COLUMNS, item_code),
    }
    return union_all(
        _count_raw_values(inputs, columns_by_table).select(
            F.lit(sku_type).alias("kind"),
            "*",
            normalize("raw_value").alias("clean_value"),
        )
        for sku_type, (columns_by_table, normalize) in sku_types.items()
    )


def find_invalid_values(inputs: InputTables) -> DataFrame:
    """Return one issue per dropped row, and per non-blank value defaulted in a retained row."""
    # A statement row has no order if and only if it precedes the first order id in its file.
    statements = inputs["temu_settlement"]
    first_order_rows = (
        statements.filter(~is_blank("po_order_id"))
        .groupBy("source_path")
        .agg(F.min("row_no").alias("first_order_row"))
    )
    statements = look_up(statements, first_order_rows, ["source_path"])
    amazon_df = repartition_if_small(inputs["amazon_settlement"])
    checks = [
        ("amazon_settlement", amazon_df, "order_id", is_amazon_order()),
        ("tiktok_orders", inputs["tiktok_orders"], "order_id", is_tiktok_order()),
        (
            "temu_settlement",
            statements,
            "po_order_id",
            F.expr("row_no >= first_order_row"),
        ),
    ]
    return union_all(_find_table_issues(*check) for check in checks)


def _find_table_issues(
    table: str, df: DataFrame, order_column: str, is_order: Column
) -> DataFrame:
    def build_issue(column: str, problem: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
            F.lit(problem).alias("problem"),
        )

    rules = {
        "bad_money": (MONEY_COLUMNS, lambda column: F.isnull(try_money(column))),
        "bad_quantity": (QUANTITY_COLUMNS, lambda column: F.isnull(try_number(column))),
        "bad_time": (TIME_COLUMNS, lambda column: F.isnull(wall_clock(column))),
        "bad_state": (STATE_COLUMNS, lambda column: state_code(column) == ""),
    }
    value_issues = [
        F.when(is_invalid(column) & ~is_blank(column), build_issue(column, problem))
        for problem, (columns_by_table, is_invalid) in rules.items()
        for column in columns_by_table.get(table, ())
    ]
    dropped_row_issues = F.array(build_issue(order_column, "not_an_order"))
    issues = F.when(is_order, F.array_compact(F.array(*value_issues))).otherwise(
        dropped_row_issues
    )
    return (
        df.withColumn("findings", issues)
        .select(
            F.lit(table).alias("source_table"), *ROW_ORDER, F.inline_outer("findings")
        )
        .filter("problem IS NOT NULL")
    )
