"""Report input tables filtered by platform and date range, and the registry of reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from stallbook.mart import tables
from stallbook.reports import geography, overview, products
from stallbook.reports.selection import apply_report_filter
from stallbook.storage.store import Table


@dataclass(frozen=True)
class ReportView:
    """A filtered view of a mart, persisted or not. Unset platform or date filters match all rows.

    Each fact table is filtered on its own dates, and rows without a date pass the date filter.
    Spreadsheet-based tables are not filtered.
    """

    read: Callable[[Table], DataFrame]
    today: date
    platforms: Sequence[str] = ()
    first_day: date | None = None
    last_day: date | None = None

    def fact(self, table: Table) -> DataFrame:
        """Read a fact table and apply the platform and date filters."""
        return apply_report_filter(
            self.read(table), self.platforms, self.first_day, self.last_day
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The filtered product fact table."""
        return self.fact(tables.FACT_PRODUCT)

    @cached_property
    def orders(self) -> DataFrame:
        """The filtered order fact table."""
        return self.fact(tables.FACT_ORDER)

    @cached_property
    def expanded(self) -> DataFrame:
        """The filtered expanded product fact table."""
        return self.fact(tables.PRODUCT_EXPANDED)

    @cached_property
    def targets(self) -> DataFrame:
        """The unfiltered sales targets."""
        return self.read(tables.TARGET_TABLE)

    @cached_property
    def bundles(self) -> DataFrame:
        """The unfiltered bundle mapping."""
        return self.read(tables.BUNDLE_MAPPING)

    @cached_property
    def margins(self) -> DataFrame:
        """The unfiltered product margins, if available."""
        return self.read(tables.UNIT_ECONOMICS)


REPORTS: dict[str, Callable[[ReportView], DataFrame]] = {
    "business_overview": lambda v: overview.business_overview(
        v.orders, v.targets, v.today
    ),
    "platform_mix": lambda v: overview.platform_mix(v.orders),
    "platform_summary": lambda v: overview.platform_summary(
        v.orders, v.targets, v.today
    ),
    "platform_pillars": lambda v: overview.platform_pillars(
        v.orders, v.targets, v.today
    ),
    "product_mix": lambda v: products.product_mix(v.expanded),
    "platform_product_mix": lambda v: products.platform_product_mix(v.expanded),
    "sku_leaderboard": lambda v: products.sku_leaderboard(v.expanded),
    "state_summary": lambda v: geography.state_summary(v.orders),
    "state_top_sku": lambda v: geography.state_top_sku(v.expanded),
    "state_top_flavor": lambda v: geography.state_top_flavor(v.expanded),
    "bundle_performance": lambda v: products.bundle_performance(v.lines, v.bundles),
    "product_quadrant": lambda v: products.product_quadrant(v.expanded, v.margins),
}
