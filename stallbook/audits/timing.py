"""Audit late-arriving exports and unsettled Temu orders."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.amounts import to_amount, ratio, total, sum_columns
from stallbook.functions.catalog import SETTLED
from stallbook.functions.times import to_calendar_date, month_of
from stallbook.mart.facts import SALES_TABLES, get_latest_export_times
from stallbook.mart.tables import GMV
from stallbook.operators.joins import union_all


def compute_month_close_progress(
    product_lines: DataFrame, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute GMV added and cumulative share by export month, per platform and month of sale."""
    export_times = union_all(
        get_latest_export_times(inputs[table]).withColumn("platform", F.lit(platform))
        for platform, table in SALES_TABLES.items()
    )
    incremental_sales = (
        product_lines.groupBy("platform", "source_path", "month")
        .agg(F.count("order_date").alias("line_count"), total(GMV).alias("gmv"))
        .filter("line_count > 0")
        .join(export_times, ["platform", "source_path"])
        .groupBy("platform", "month", month_of("exported_at").alias("export_month"))
        .agg(F.sum("line_count").alias("line_count"), *sum_columns("gmv"))
    )
    month_window = Window.partitionBy("platform", "month")
    cumulative_gmv = to_amount(F.sum("gmv").over(month_window.orderBy("export_month")))
    return incremental_sales.withColumns(
        {
            "gmv_so_far": cumulative_gmv,
            "share_so_far": ratio(cumulative_gmv, F.sum("gmv").over(month_window)),
        }
    )


def compute_unsettled_aging(
    timestamped_entries: DataFrame,
    today: date,
    bucket_starts: Sequence[int] = (30, 60, 90, 180),
) -> DataFrame:
    """Bucket orders with no settled entry by days since they first appeared on a statement.

    `min_age_days` is the bucket's lower bound, or 0. Each order uses its latest entry's GMV.
    """
    unsettled_orders = (
        timestamped_entries.groupBy("order_id")
        .agg(
            F.bool_or(F.col("settlement_status") == SETTLED).alias("settled"),
            to_calendar_date(F.min("exported_at")).alias("first_listed"),
            F.max_by(GMV, F.struct("exported_at", "source_path")).alias("gmv"),
        )
        .filter("NOT settled")
    )
    age_days = F.datediff(F.lit(today), "first_listed")
    bucket = F.array_max(
        F.array(
            F.lit(0), *(F.when(age_days >= start, start) for start in bucket_starts)
        )
    )
    return unsettled_orders.groupBy(bucket.alias("min_age_days")).agg(
        F.count("*").alias("orders"),
        *sum_columns("gmv"),
        F.min("first_listed").alias("first_listed")
    )
