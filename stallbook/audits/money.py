"""Reconcile amounts between exports and fact tables, across files, and within Amazon payouts."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import (
    ONE_CENT,
    to_amount,
    money,
    ratio,
    total,
    sum_columns,
)
from stallbook.functions.text import strip
from stallbook.functions.times import month_of
from stallbook.mart.graph import Facts
from stallbook.mart.marketplaces import is_amazon_header
from stallbook.mart.tables import GMV, ORDER_KEY
from stallbook.operators.joins import look_up, union_all
from stallbook.schemas import AMAZON_MONEY_COLUMNS, AMAZON_SALES_COLUMNS
from stallbook.storage.scratch import materialize

_AMAZON_FEES = ("selling_fees", "fba_fees", "other_transaction_fees")
# Lines that match on all of these columns are treated as the same sale.
_SALE_KEY = (*ORDER_KEY, "order_date", "platform_sku", "erp_sku", "quantity", GMV)


def reconcile_facts(source_df: DataFrame, facts: Facts) -> DataFrame:
    """Compare GMV at each stage from `source_df` to the expanded fact, per platform and month.

    All rows of an order are attributed to the order's month. `orders_off` counts orders that differ
    from the source by a cent or more. Bundle expansion inflates GMV by repeating bundle amounts.
    """
    stages = {
        "source_gmv": source_df.select(*ORDER_KEY, GMV),
        "product_gmv": facts.fact_product.select(*ORDER_KEY, GMV),
        "order_gmv": facts.fact_order.select(*ORDER_KEY, GMV, "order_date"),
        "expanded_gmv": facts.product_expanded.select(*ORDER_KEY, GMV),
    }
    amounts = union_all(
        df.withColumnRenamed(GMV, stage) for stage, df in stages.items()
    )
    return (
        amounts.groupBy(*ORDER_KEY)
        .agg(F.max("order_date").alias("order_date"), *sum_columns(*stages))
        .groupBy("platform", month_of("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            *sum_columns(*stages),
            F.count_if(F.expr("abs(order_gmv - source_gmv)") >= ONE_CENT).alias(
                "orders_off"
            ),
        )
        .withColumn("bundle_inflation", to_amount(F.expr("expanded_gmv - product_gmv")))
    )


def find_overlapping_exports(product_lines: DataFrame) -> DataFrame:
    """Count the lines in each file that duplicate sales from an earlier file, in path order.

    Duplicates are counted per file and compared only with the sale's first file, never pairwise.
    """
    file_key = ("platform", "source_path")
    sale_counts = materialize(
        product_lines.groupBy(*_SALE_KEY, "source_path").agg(
            F.count("*").alias("lines")
        ),
        "copies",
    )
    duplicate_sales = (
        sale_counts.groupBy(*_SALE_KEY)
        .agg(F.min("source_path").alias("first_path"), F.count("*").alias("files"))
        .filter("files > 1")
    )
    overlaps = (
        look_up(sale_counts, duplicate_sales, _SALE_KEY, "inner")
        .filter("source_path != first_path")
        .groupBy(*file_key, "first_path")
        .agg(
            F.sum("lines").alias("repeated_lines"),
            F.count_distinct("order_id").alias("repeated_orders"),
            total(F.col(GMV) * F.col("lines")).alias("repeated_gmv"),
        )
    )
    file_line_counts = sale_counts.groupBy(*file_key).agg(
        F.sum("lines").alias("file_lines")
    )
    return (
        overlaps.join(file_line_counts, list(file_key))
        .withColumn("file_share", ratio("repeated_lines", "file_lines"))
        .drop("file_lines")
    )


def reconcile_amazon_payouts(settlement_df: DataFrame) -> DataFrame:
    """Sum GMV, fees, and other, total and deferred amounts per settlement and transaction type.

    `rows_off` counts rows whose total differs from their fifteen summed amounts by a cent or more.
    """

    def sum_amounts(columns) -> Column:
        return to_amount(reduce(add, map(money, columns)))

    other_cols = [
        column
        for column in AMAZON_MONEY_COLUMNS
        if column not in AMAZON_SALES_COLUMNS + _AMAZON_FEES
    ]
    transactions = settlement_df.filter(~is_amazon_header()).select(
        strip("settlement_id").alias("settlement_id"),
        strip("transaction_type").alias("transaction_type"),
        (strip("transaction_status") == "Deferred").alias("deferred"),
        sum_amounts(AMAZON_SALES_COLUMNS).alias("gmv"),
        sum_amounts(_AMAZON_FEES).alias("fees"),
        sum_amounts(other_cols).alias("other_amounts"),
        money("total_amount").alias("total_amount"),
    )
    discrepancy = F.expr("abs(total_amount - gmv - fees - other_amounts)")
    return transactions.groupBy("settlement_id", "transaction_type").agg(
        F.count("*").alias("row_count"),
        *sum_columns("gmv", "fees", "other_amounts", "total_amount"),
        total(F.expr("if(deferred, total_amount, 0)")).alias("deferred_amount"),
        F.count_if(discrepancy >= ONE_CENT).alias("rows_off"),
    )
