"""Publish all reports in a single commit, and project reports onto a common schema."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.amounts import total
from stallbook.functions.text import or_empty
from stallbook.mart.tables import FACT_ORDER, UNIT_ECONOMICS
from stallbook.operators.joins import union_all
from stallbook.reports.selection import get_month_bounds, apply_report_filter
from stallbook.reports.view import REPORTS, ReportView
from stallbook.schemas import DECIMAL
from stallbook.session import run_concurrently
from stallbook.storage.store import Snapshot, Store, Table

PUBLISHED_REPORTS = tuple(name for name in REPORTS if name != "platform_pillars")


def publish_reports(
    mart: Snapshot,
    output: Store,
    today: date,
    *,
    platforms: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    margins: DataFrame | None = None,
) -> DataFrame:
    """Overwrite every report in `output`, and return each one's row count and sales as written.

    If neither date is given, the reports cover the active month. `margins` defaults to the mart's.
    """

    def read(table: Table) -> DataFrame:
        return (
            margins
            if table == UNIT_ECONOMICS and margins is not None
            else mart.read(table)
        )

    filtered_orders = apply_report_filter(
        mart.read(FACT_ORDER), platforms, first_day, last_day
    )
    month = (
        _find_latest_month(filtered_orders, mart.partition_values(FACT_ORDER, "month"))
        or f"{today:%Y-%m}"
    )
    date_range = (
        (first_day, last_day) if first_day or last_day else get_month_bounds(month)
    )
    view = ReportView(read, today, platforms, *date_range)
    reports = {name: REPORTS[name](view) for name in PUBLISHED_REPORTS}
    with output.change() as txn:
        writes = (
            partial(txn.overwrite, Table(name, df.schema), df)
            for name, df in reports.items()
        )
        written_dfs = run_concurrently(output.spark, *writes)
    return union_all(
        _compute_control_totals(name, month, df)
        for name, df in zip(reports, written_dfs)
    )


def to_common_schema(name: str, report: DataFrame) -> DataFrame:
    """Select a report's string columns, joined by '|', and its main metrics, null if missing."""

    def select_metric(dtype: str, *candidates: str) -> Column:
        available_cols = (
            F.col(candidate) for candidate in candidates if candidate in report.columns
        )
        return next(available_cols, F.lit(None)).cast(dtype)

    string_cols = (
        or_empty(column) for column, dtype in report.dtypes if dtype == "string"
    )
    return report.select(
        F.lit(name).alias("report"),
        F.concat_ws("|", *string_cols).alias("labels"),
        select_metric("int", "rank").alias("rank"),
        select_metric(DECIMAL.simpleString(), "gmv", "gmv_product").alias("gmv"),
        select_metric("long", "orders").alias("orders"),
        select_metric(DECIMAL.simpleString(), "quantity").alias("quantity"),
        select_metric("double", "achievement", "share", "aov").alias("ratio"),
    )


def _find_latest_month(orders: DataFrame, months: Sequence[str]) -> str | None:
    """Return the latest month with orders; checking newest first usually reads a single row."""
    months_with_orders = (
        m for m in reversed(months) if not orders.filter(F.col("month") == m).isEmpty()
    )
    return next(months_with_orders, None)


def _compute_control_totals(name: str, month: str, report: DataFrame) -> DataFrame:
    return report.select(
        F.lit(name).alias("report"),
        F.lit(month).alias("month"),
        F.count("*").alias("row_count"),
        total("gmv" if "gmv" in report.columns else "gmv_product").alias("gmv"),
    )
