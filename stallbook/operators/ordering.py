"""Order-dependent operators that never sort a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.functions.columns import ColumnOrName, reusable
from stallbook.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_COUNTER_BITS = 33


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Rows that tie on `order` must be identical.

    Using an aggregate reduces hot keys before the shuffle. It also tells the optimizer that the
    keys are unique, so a lookup join against the result is eliminated if its columns are unused.
    """
    value_columns = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        *(_first_by_order(column, *order) for column in value_columns)
    )


@reusable
def _first_by_order(column: str, *order: str) -> Column:
    return F.min_by(column, F.struct(*order)).alias(column)


def first_non_empty(text_column: str, order: Sequence[str]) -> Column:
    """Aggregate to a struct of the `order` columns and the first non-empty string, or null if none.

    Results from several groups can be merged by taking their `min`.
    """
    return F.min(F.when(F.col(text_column) != "", F.struct(*order, text_column)))


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    within: Sequence[str],
    position: str,
    block_bits: int = 16,
    block_name: str | None = None,
) -> DataFrame:
    """Replace each null with the column's last preceding non-null value in the same group.

    `position` must be a non-null integer that is unique within a group, except for duplicate rows.
    Groups are split into blocks of 2^`block_bits` positions that are filled independently. Each
    block is seeded with the last values of the preceding blocks, as a row with a null position.

    If `block_name` is set, that column keeps the block ID; grouping within blocks needs no shuffle.
    """
    blocked_df = df.withColumn("_block", F.shiftright(position, block_bits))
    block_keys = [*within, "_block"]
    last_values = (
        F.max_by(column, F.when(F.isnotnull(column), F.col(position))).alias(column)
        for column in columns
    )

    def last_non_null_over(window: WindowSpec) -> dict[str, Column]:
        return {
            column: F.last(column, ignorenulls=True).over(window) for column in columns
        }

    preceding_blocks = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*last_values)
        .withColumns(last_non_null_over(preceding_blocks))
    )
    fill_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = (
        blocked_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(last_non_null_over(fill_window))
        .filter(F.isnotnull(position))
    )
    return (
        filled_df.withColumnRenamed("_block", block_name)
        if block_name
        else filled_df.drop("_block")
    )


def top_n(
    df: DataFrame, n: int, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows per group with their `rank`. Spark limits groups pre-shuffle."""
    rank_window = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a 1-based row number in the given order, without moving all rows to one partition.

    Each range partition of a distributed sort numbers its own rows, offset by the row count of the
    preceding partitions. Range bounds are sampled, so the sorted rows are materialized first.
    """
    row_id = F.col("_place")
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()),
        "sorted",
    ).withColumn("_range", F.shiftright(row_id, _ROW_COUNTER_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_offset"))
    )
    row_number = F.col("_offset") + row_id.bitwiseAND((1 << _ROW_COUNTER_BITS) - 1) + 1
    return sorted_df.join(offsets, "_range", "left").select(
        *df.columns, row_number.alias(output_column)
    )
