"""Join and union helpers. The joins are null-safe and allow skewed keys to be split.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
side that was just aggregated by the join keys would reuse its partitioning, sending all rows of a
hot key to one task. Null-safe join keys always get their own shuffle, which avoids that.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` on null-safe `keys`, keeping only the left side's key columns."""
    right_keys = {key: f"_their_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have a match in `right`."""
    return look_up(rows, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have no match in `right`."""
    return look_up(rows, right.select(*keys).distinct(), keys, "left_anti")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
