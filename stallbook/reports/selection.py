"""Platform and date range filters for reports."""

import calendar
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.functions.catalog import PLATFORMS
from stallbook.functions.times import to_calendar_date, month_of, start_of_day
from stallbook.mart.tables import GMV


def filter_by_platform(fact: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Keep rows for the given platforms, or all rows if `platforms` is empty."""
    return fact.filter(F.col("platform").isin(*platforms)) if platforms else fact


def apply_report_filter(
    fact: DataFrame,
    platforms: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Keep rows for the given platforms whose `order_date` is in the inclusive range or null.

    The predicates on `month` are implied by those on the date, but they enable partition pruning
    on a stored fact table.
    """
    month = F.col("month")
    order_date = F.col("order_date")
    df = filter_by_platform(fact, platforms)
    if first_day:
        df = df.filter(month.isNull() | (month >= f"{first_day:%Y-%m}"))
        df = df.filter(order_date.isNull() | (order_date >= start_of_day(first_day)))
    if last_day:
        df = df.filter(month.isNull() | (month <= f"{last_day:%Y-%m}"))
        df = df.filter(
            order_date.isNull()
            | (order_date < start_of_day(last_day + timedelta(days=1)))
        )
    return df


def get_month_bounds(month: str) -> tuple[date, date]:
    """Return the first and last day of a yyyy-MM month."""
    first_day = date.fromisoformat(f"{month}-01")
    return first_day, first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )


def active_month(latest_date: Column, today: date) -> Column:
    """Return the month used for targets: that of the latest order, falling back to today's."""
    return F.coalesce(month_of(latest_date), F.lit(f"{today:%Y-%m}"))


def report_period(fact_order: DataFrame, today: date) -> DataFrame:
    """Return one row with the default platforms, date range and active month for reports."""
    present_platforms = [
        F.when(F.bool_or(F.col("platform") == name), name) for name in PLATFORMS
    ]
    return fact_order.select(
        F.concat_ws(", ", *present_platforms).alias("platforms"),
        to_calendar_date(F.min("order_date")).alias("first_day"),
        to_calendar_date(F.max("order_date")).alias("last_day"),
        active_month(F.max("order_date"), today).alias("active_month"),
        F.count_if(F.isnull("order_date")).alias("undated_orders"),
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Return row count and sales per platform and day, with a null day for undated rows."""
    return fact.groupBy(
        "platform", to_calendar_date("order_date").alias("order_day")
    ).agg(F.count("*").alias("row_count"), total(GMV).alias("gmv"))
