"""Jobs that expose each step from Temu statements and warehouse exports to sales lines."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.mart import bridge
from stallbook.mart.graph import Mart
from stallbook.mart.temu import COMPONENT_COLUMNS


def temu_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed statement rows, with order numbers forward-filled across merged cells."""
    return Mart.read(spark, data_dir).statement_lines


def temu_net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payouts net of reversals per statement and order."""
    return Mart.read(spark, data_dir).statement_entries.drop("listings")


def temu_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch numbers extracted from each order's free-text information."""
    return Mart.read(spark, data_dir).order_batches


def warehouse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items shipped per order reference, deduplicated across overlapping exports."""
    return Mart.read(spark, data_dir).warehouse_lines


def order_sku_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order to its batches, warehouse orders and item codes, where they can be matched."""
    mart = Mart.read(spark, data_dir)
    return bridge.build_order_sku_bridge(mart.order_batches, mart.warehouse_lines)


def temu_order_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single state and date that each order is reported under."""
    return Mart.read(spark, data_dir).order_shipments.select(
        "order_id", "state", "order_date"
    )


def temu_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items per statement and order, and whether the warehouse confirmed them."""
    return Mart.read(spark, data_dir).temu_components.select(
        *COMPONENT_COLUMNS, "origin"
    )
