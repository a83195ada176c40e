"""Tables maintained incrementally from a stream of Amazon and TikTok sales lines.

Refunds and re-exports can arrive months late and must still be counted, so there is no watermark
and state is never evicted. At scale, run these queries with the RocksDB state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from stallbook.functions.amounts import total
from stallbook.functions.times import to_calendar_date, month_of
from stallbook.mart.facts import fact_order
from stallbook.mart.tables import FACT_ORDER, GMV, ORDER_KEY
from stallbook.operators.joins import anti_join
from stallbook.schemas import LONG, TIME, decimal_fields, schema
from stallbook.storage.store import Transaction, Table
from stallbook.streaming.sink import store_writer

DAILY_SKU_SALES = Table(
    "daily_sku_sales",
    schema(
        "platform",
        ("order_day", DateType()),
        "master_sku",
        ("line_count", LONG),
        *decimal_fields("quantity", "gmv"),
        "month",
    ),
    partition_by=("month",),
)
DISTINCT_LINES = Table(
    "distinct_lines",
    schema(
        "platform",
        "order_id",
        ("order_date", TIME),
        "platform_sku",
        *decimal_fields("quantity", "gmv"),
        "month",
    ),
    partition_by=("month",),
)


def order_fact_writer(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that upserts orders with new lines into the order fact table."""
    return store_writer(
        fact_order(lines),
        output_dir,
        lambda draft, orders: draft.upsert(
            FACT_ORDER, orders, ORDER_KEY, _candidate_partition_filter
        ),
        output_mode="update",
    )


def _candidate_partition_filter(orders: DataFrame) -> Column:
    """Prune months before the batch's earliest: a new line can only make an order date earlier."""
    return F.isnull("month") | (F.col("month") >= orders.agg(F.min("month")).first()[0])


def daily_sales_writer(product_lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that upserts sales totals per platform, product and order day."""
    key_cols = ("master_sku", "order_day", "platform")
    daily_sales = (
        product_lines.withColumn("order_day", to_calendar_date("order_date"))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("quantity"),
            total(GMV).alias("gmv"),
        )
        .withColumn("month", month_of("order_day"))
    )
    return store_writer(
        daily_sales,
        output_dir,
        lambda draft, updates: draft.upsert(
            DAILY_SKU_SALES, updates, (*key_cols, "month")
        ),
        output_mode="update",
    )


def distinct_lines_writer(lines: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that deduplicates sales lines, appending each when it first arrives.

    The target table serves as the deduplication state, and each micro-batch reads only the month
    partitions of its own sales. Unlike `dropDuplicates`, this deduplicates map-side before any
    shuffle.
    """
    sales = lines.withColumns({"gmv": F.col(GMV), "month": month_of("order_date")})
    return store_writer(
        sales.select(*DISTINCT_LINES.columns), output_dir, _append_new_lines
    )


def _append_new_lines(draft: Transaction, sales: DataFrame) -> None:
    existing_lines = draft.find(DISTINCT_LINES, sales, DISTINCT_LINES.columns)
    draft.append(
        DISTINCT_LINES,
        anti_join(sales.distinct(), existing_lines, DISTINCT_LINES.columns),
    )
