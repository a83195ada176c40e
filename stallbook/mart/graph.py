"""Dependency graph that derives each mart table from the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.amounts import money
from stallbook.functions.catalog import TEMU
from stallbook.functions.text import strip
from stallbook.functions.times import month_of
from stallbook.mart import (
    bridge,
    bundles,
    dimensions,
    facts,
    marketplaces,
    statements,
    temu,
)
from stallbook.mart.tables import FACT_PRODUCT, GMV, ORDER_KEY, SHEET_TABLES
from stallbook.operators.joins import look_up, union_all
from stallbook.operators.sieve import bloom_semi_join, bloom_prefilter
from stallbook.operators.sizing import repartition_if_small, should_repartition_by_key
from stallbook.schemas import empty_table
from stallbook.sources.tables import InputTables
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Table


class Facts(NamedTuple):
    """Sales fact tables at the three grains used by reports."""

    fact_product: DataFrame
    fact_order: DataFrame
    product_expanded: DataFrame


@dataclass(frozen=True)
class Mart:
    """The mart's tables as lazy DataFrames, each planned on first access."""

    inputs: Mapping[str, DataFrame]
    uplift: Decimal = statements.SALES_UPLIFT

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Mart:
        """Create a mart from a directory of input tables."""
        return cls(InputTables(spark, data_dir))

    @cached_property
    def sku_master(self) -> DataFrame:
        """One row per ERP SKU."""
        return dimensions.sku_master(self.inputs["sku_master_sheet"])

    @cached_property
    def sku_mapping(self) -> DataFrame:
        """One row per platform and clean SKU."""
        return dimensions.sku_mapping(self.inputs["sku_mapping_sheet"])

    @cached_property
    def bundle_mapping(self) -> DataFrame:
        """One row per component of a bundle."""
        return dimensions.bundle_mapping(self.inputs["bundle_mapping_sheet"])

    @cached_property
    def target_table(self) -> DataFrame:
        """One row per sales target."""
        return dimensions.target_table(self.inputs["target_sheet"])

    @cached_property
    def unit_economics(self) -> DataFrame:
        """One row per product with a margin entry."""
        return dimensions.unit_economics(self.inputs["unit_economics_sheet"])

    @cached_property
    def statement_lines(self) -> DataFrame:
        """One row per Temu statement row that belongs to an order."""
        return statements.parse_statement_lines(
            statements.forward_fill_order_ids(self.inputs["temu_settlement"])
        )

    @cached_property
    def statement_entries(self) -> DataFrame:
        """One row per Temu statement and order."""
        filled_rows = statements.forward_fill_order_ids(
            self.inputs["temu_settlement"], block_name="block"
        )
        lines = statements.parse_statement_lines(filled_rows, F.col("block"))
        return statements.aggregate_net_entries(lines, self.uplift, block="block")

    @cached_property
    def timed_entries(self) -> DataFrame:
        """Statement entries joined with the export timestamp of their source file."""
        export_times = facts.get_latest_export_times(self.inputs["temu_settlement"])
        return look_up(self.statement_entries, export_times, ["source_path"])

    @cached_property
    def order_batches(self) -> DataFrame:
        """One row per batch listed on a Temu order."""
        return bridge.order_batches(
            repartition_if_small(self.inputs["temu_order_info"])
        )

    @cached_property
    def warehouse_links(self) -> DataFrame:
        """One row per exported link from an order reference to a warehouse order."""
        return bridge.warehouse_links(self.inputs["warehouse_orders"])

    @cached_property
    def warehouse_lines(self) -> DataFrame:
        """One row per order reference, warehouse order and item."""
        items = bridge.warehouse_items(self.inputs["warehouse_products"])
        return bridge.warehouse_lines(self.warehouse_links, items)

    @cached_property
    def order_shipments(self) -> DataFrame:
        """One row per Temu order that has order information."""
        shipped_lines = self.warehouse_lines
        if should_repartition_by_key(self.warehouse_links, "order_reference_no"):
            shipped_lines = shipped_lines.repartition("order_reference_no")
        return bridge.order_shipments(self.order_batches, shipped_lines)

    @cached_property
    def temu_components(self) -> DataFrame:
        """One row per Temu statement, order and item."""
        return temu.build_order_components(
            self.statement_entries, self.order_shipments, self.sku_master
        )

    @cached_property
    def amazon_lines(self) -> DataFrame:
        """Amazon sales lines before SKU resolution."""
        return marketplaces.amazon_lines(
            repartition_if_small(self.inputs["amazon_settlement"])
        )

    @cached_property
    def amazon_transactions(self) -> DataFrame:
        """Amazon lines with resolved SKUs and transaction columns that the fact tables omit."""
        lines = marketplaces.amazon_lines(
            repartition_if_small(self.inputs["amazon_settlement"]),
            strip("transaction_type").alias("transaction_type"),
            strip("fulfillment").alias("fulfillment"),
            money("promotional_rebates").alias("promotional_rebates"),
        )
        return dimensions.resolve_skus(lines, self.sku_mapping, self.sku_master)

    @cached_property
    def tiktok_lines(self) -> DataFrame:
        """TikTok sales lines before SKU resolution."""
        return marketplaces.tiktok_lines(
            repartition_if_small(self.inputs["tiktok_orders"])
        )

    @cached_property
    def temu_lines(self) -> DataFrame:
        """Temu sales lines before SKU resolution."""
        return temu.allocate_sales_lines(self.temu_components)

    @cached_property
    def lines(self) -> DataFrame:
        """Sales lines from all marketplaces before SKU resolution."""
        return union_all([self.amazon_lines, self.tiktok_lines, self.temu_lines])

    @cached_property
    def fact_product(self) -> DataFrame:
        """One row per sales line."""
        return self.with_products(self.lines)

    @cached_property
    def stored_lines(self) -> DataFrame:
        """The product fact in its storage schema."""
        return facts.stored_lines(self.lines, self.sku_mapping, self.sku_master)

    @cached_property
    def fact_order(self) -> DataFrame:
        """One row per platform and order."""
        return facts.fact_order(self.lines)

    @cached_property
    def product_expanded(self) -> DataFrame:
        """One row per sales line and bundle component, each repeating the line's full amounts."""
        return bundles.expand_bundles(
            self.fact_product, self.bundle_mapping, self.sku_master
        )

    @cached_property
    def product_allocated(self) -> DataFrame:
        """One row per sales line and bundle component, each with its allocated amounts."""
        return bundles.allocate_bundles(
            self.fact_product, self.bundle_mapping, self.sku_master
        )

    def table(self, table: Table) -> DataFrame:
        """Return a fact table or cleaned sheet in the same form as when read from a store."""
        return getattr(self, table.name)

    def sheets(self, tables: Iterable[Table] = SHEET_TABLES) -> dict[Table, DataFrame]:
        """Return the cleaned sheets that are stored alongside the fact tables."""
        return {table: self.table(table) for table in tables}

    def with_products(self, lines: DataFrame) -> DataFrame:
        """Convert the given sales lines to product fact rows."""
        return facts.fact_product(lines, self.sku_mapping, self.sku_master)

    def stored_month(self, platform: str, month: str) -> DataFrame:
        """Return `stored_lines` for one platform and month, skipping joins for other months."""
        lines = self._temu_lines_around(month) if platform == TEMU else self.lines
        stored = facts.stored_lines(lines, self.sku_mapping, self.sku_master)
        return stored.filter(
            (F.col("platform") == platform) & (F.col("month") == month)
        )

    def _temu_lines_around(self, month: str) -> DataFrame:
        """Return all lines of orders with a row dated in `month`; no others can belong to it."""
        month_batches = self.order_batches.filter(month_of("order_date") == month)
        order_ids = materialize(
            month_batches.select("order_id").distinct(), "month-orders"
        )
        batches = materialize(
            bloom_prefilter(self.order_batches, order_ids, ["order_id"]),
            "month-batches",
        )
        references = batches.selectExpr("batch_no AS order_reference_no")
        links = materialize(
            bloom_prefilter(self.warehouse_links, references, references.columns),
            "links",
        )
        items = bridge.warehouse_items(self.inputs["warehouse_products"])
        shipped_lines = bridge.warehouse_lines(
            links, bloom_prefilter(items, links, ["warehouse_order_id"])
        )
        shipments = bridge.order_shipments(batches, shipped_lines)
        lines = bloom_semi_join(self.statement_lines, order_ids, ["order_id"])
        entries = statements.aggregate_net_entries(lines, self.uplift)
        return temu.allocate_sales_lines(
            temu.build_order_components(entries, shipments, self.sku_master)
        )

    def sales_facts(self, product_lines: DataFrame) -> Facts:
        """Build all three fact tables from one materialized copy of the lines to avoid recomputing.

        Only the columns needed to aggregate sales by order and date are kept; the rest are null.
        """
        required_columns = (
            *ORDER_KEY,
            "order_date",
            "month",
            "clean_platform_sku",
            "erp_sku",
            GMV,
        )
        materialized = materialize(product_lines.select(*required_columns), "lines")
        lines = union_all(
            [materialized, empty_table(materialized.sparkSession, FACT_PRODUCT.schema)]
        )
        expanded = bundles.expand_bundles(lines, self.bundle_mapping, self.sku_master)
        return Facts(lines, facts.fact_order(lines), expanded)
