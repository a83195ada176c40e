"""Jobs that compute the management reports.

Every report accepts the options in `ViewOptions`. If `mart_dir` is set, the report reads only the
stored mart, pruned to the partitions that match the filter; a missing mart is first built from
`data_dir`. Otherwise, the facts are computed from the inputs on the fly.
"""

from collections.abc import Sequence
from datetime import date
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.catalog import AMAZON, TEMU, TIKTOK
from stallbook.mart.graph import Mart
from stallbook.mart.tables import FACT_TABLES
from stallbook.operators.joins import union_all
from stallbook.plans.common import DEFAULT_TODAY, ensure_mart, open_store
from stallbook.reports import geography, overview, products, publishing, selection
from stallbook.reports.view import REPORTS, ReportView
from stallbook.sources.tables import InputTables
from stallbook.storage.scratch import create_scratch_folder

_DATE_RANGE_REPORTS = tuple(name for name in REPORTS if name != "platform_summary")


class ViewOptions(TypedDict, total=False):
    """A report's data source, platform filter and inclusive date range."""

    mart_dir: str | None
    platforms: Sequence[str]
    first_day: date | None
    last_day: date | None
    today: date


def _build_view(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str | None = None,
    today: date = DEFAULT_TODAY,
    **chosen,
) -> ReportView:
    if mart_dir:
        return ReportView(
            ensure_mart(spark, data_dir, mart_dir)[0].read, today, **chosen
        )
    return ReportView(Mart.read(spark, data_dir).table, today, **chosen)


def report_period(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the platforms, date range and active month covered by the orders."""
    view = _build_view(spark, data_dir, **options)
    return selection.report_period(view.orders, view.today)


def report_slice(
    spark: SparkSession,
    data_dir: str,
    platforms: Sequence[str] = (AMAZON, TEMU),
    first_day: date = date(2025, 11, 1),
    last_day: date = date(2025, 12, 31),
    mart_dir: str | None = None,
) -> DataFrame:
    """Apply a report filter to each fact table and return its totals per platform and day."""
    if mart_dir:
        store, _ = ensure_mart(spark, data_dir, mart_dir)
        facts = {fact.name: store.read(fact) for fact in FACT_TABLES}
    else:
        mart = Mart.read(spark, data_dir)
        facts = mart.sales_facts(
            selection.filter_by_platform(mart.fact_product, platforms)
        )._asdict()
    return union_all(
        selection.daily_totals(
            selection.apply_report_filter(fact, platforms, first_day, last_day)
        ).select(F.lit(name).alias("fact"), "*")
        for name, fact in facts.items()
    )


def business_overview(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return total sales and orders against the active month's target."""
    view = _build_view(spark, data_dir, **options)
    return overview.business_overview(view.orders, view.targets, view.today)


def platform_mix(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return each marketplace's share of sales."""
    return overview.platform_mix(_build_view(spark, data_dir, **options).orders)


def platform_summary(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the latest month's sales, orders, AOV and target achievement per marketplace."""
    view = _build_view(spark, data_dir, **options)
    return overview.platform_summary(view.orders, view.targets, view.today)


def platform_pillars(
    spark: SparkSession,
    data_dir: str,
    platforms: Sequence[str] = (AMAZON, TIKTOK),
    first_day: date = date(2026, 5, 1),
    last_day: date = date(2026, 5, 31),
    today: date = DEFAULT_TODAY,
    mart_dir: str | None = None,
) -> DataFrame:
    """Return one KPI card per marketplace, with zeros where no orders match the report filter."""
    filters = {"platforms": platforms, "first_day": first_day, "last_day": last_day}
    view = _build_view(spark, data_dir, mart_dir, today, **filters)
    return overview.platform_pillars(view.orders, view.targets, today)


def sku_titles(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the display title of each sold product."""
    return products.sku_titles(_build_view(spark, data_dir, **options).expanded)


def product_mix(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the best-selling titles and flavors across all marketplaces."""
    return products.product_mix(_build_view(spark, data_dir, **options).expanded)


def platform_product_mix(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the best-selling titles, flavors and pack sizes per marketplace."""
    return products.platform_product_mix(
        _build_view(spark, data_dir, **options).expanded
    )


def sku_leaderboard(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the top three products per marketplace."""
    return products.sku_leaderboard(_build_view(spark, data_dir, **options).expanded)


def state_summary(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return sales, orders and average order value per state, overall and per marketplace."""
    return geography.state_summary(_build_view(spark, data_dir, **options).orders)


def state_top_sku(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the top three products per state, overall and per marketplace."""
    return geography.state_top_sku(_build_view(spark, data_dir, **options).expanded)


def state_top_flavor(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the top three flavors per state, overall and per marketplace."""
    return geography.state_top_flavor(_build_view(spark, data_dir, **options).expanded)


def bundle_performance(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Return the top twenty listings as sold, including both bundles and single items."""
    view = _build_view(spark, data_dir, **options)
    return products.bundle_performance(view.lines, view.bundles)


def product_quadrant(
    spark: SparkSession, data_dir: str, **options: Unpack[ViewOptions]
) -> DataFrame:
    """Classify products as high or low in sales and margin, or quantity if there are no margins."""
    view = _build_view(spark, data_dir, **options)
    return products.product_quadrant(view.expanded, view.margins)


def stored_report(
    spark: SparkSession,
    data_dir: str,
    mart_dir: str,
    name: str,
    platforms: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Compute the named report from the stored mart.

    `data_dir` is read only if the mart is missing or incomplete, preferring raw files over tables.
    """
    if name not in REPORTS:
        raise ValueError(
            f"There is no report {name!r}; choose from {', '.join(REPORTS)}"
        )
    mart, _ = ensure_mart(spark, data_dir, mart_dir, prefer_files=True)
    return REPORTS[name](ReportView(mart.read, today, platforms, first_day, last_day))


def report_on_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = _DATE_RANGE_REPORTS,
    platforms: Sequence[str] = (AMAZON, TEMU),
    first_day: date = date(2025, 11, 15),
    last_day: date = date(2026, 2, 14),
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Run `stored_report` for each name against the mart in `output_dir` and union the results."""
    mart_dir = output_dir or create_scratch_folder(spark, "mart")
    view_args = (platforms, first_day, last_day, today)
    return union_all(
        publishing.to_common_schema(
            name, stored_report(spark, data_dir, mart_dir, name, *view_args)
        )
        for name in names
    )


def publish_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
    platforms: Sequence[str] = (),
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Write all eleven reports, by default for the latest month, and return their control totals.

    The facts come from the mart at `mart_dir`, which is built from `data_dir` if it is missing.
    """
    mart, _ = ensure_mart(
        spark, data_dir, mart_dir or create_scratch_folder(spark, "mart")
    )
    inputs = InputTables(spark, data_dir)
    return publishing.publish_reports(
        mart,
        open_store(spark, output_dir, "reports"),
        today,
        platforms=platforms,
        first_day=first_day,
        last_day=last_day,
        margins=(
            Mart(inputs).unit_economics
            if inputs.exists("unit_economics_sheet")
            else None
        ),
    )
