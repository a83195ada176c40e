"""Level-wise (Apriori) mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit, so three large baskets with forty items in common would make
it enumerate 2^40 itemsets. Here only frequent itemsets are extended, and after each level the
baskets are pruned of items that can't appear in a larger frequent itemset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import semi_join, union_all
from stallbook.operators.sizing import broadcast_if_small
from stallbook.storage.scratch import materialize

# Each shard covers this many of a basket's starting items, spreading a large basket across tasks.
_FIRST_ITEMS_PER_SHARD = 16


def frequent_sets(baskets: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Return the `members` and support (`baskets`) of frequent itemsets of size 2 to `max_size`.

    An itemset is frequent if at least `min_baskets` baskets contain it. A basket's `items` must be
    distinct numeric IDs in ascending order; mining is fastest when rare items have the lowest IDs.
    Identical baskets are processed once, and counts are partially aggregated before each shuffle.
    """
    baskets = baskets.select("items", F.lit(1).alias("weight"))
    levels: list[DataFrame] = []
    for size in range(2, max_size + 1):
        if levels:
            baskets = _prune_infrequent_items(baskets, levels[-1], size)
        grouped_baskets = baskets.filter(F.size("items") >= size).groupBy("items")
        weighted_baskets = grouped_baskets.agg(
            F.sum("weight").alias("weight")
        ).withColumn("basket", F.monotonically_increasing_id())
        baskets = materialize(weighted_baskets, "baskets")
        support_counts = (
            candidate_sets(baskets, levels)
            .groupBy(*_member_columns(size))
            .agg(F.sum("weight").alias("baskets"))
        )
        levels.append(
            materialize(
                support_counts.filter(F.col("baskets") >= min_baskets), "frequent-sets"
            )
        )
    return union_all(
        level.select(F.array(*_member_columns(size)).alias("members"), "baskets")
        for size, level in enumerate(levels, start=2)
    )


def candidate_sets(baskets: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Generate each basket's itemsets for the level after `levels` whose prefixes are all frequent.

    A candidate tracks only the index of its last member, which avoids copying slices of the basket.
    """
    size = len(levels) + 2
    max_start_expr = f"size(items) - {size}"
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = baskets.selectExpr(
        "*",
        f"explode(sequence(0, {max_start_expr}, {_FIRST_ITEMS_PER_SHARD})) AS place",
    ).repartition(num_partitions, "basket", "place")
    indices_expr = f"sequence(place, least(place + {_FIRST_ITEMS_PER_SHARD - 1}, {max_start_expr}))"
    for prefix_size, member in enumerate(_member_columns(size), start=1):
        candidates = candidates.withColumn("place", F.explode(F.expr(indices_expr)))
        candidates = candidates.withColumn(member, F.expr("items[place]"))
        if 2 <= prefix_size < size:
            candidates = candidates.join(
                broadcast_if_small(levels[prefix_size - 2]),
                _member_columns(prefix_size),
                "left_semi",
            )
        indices_expr = f"sequence(place + 1, {max_start_expr} + {prefix_size})"
    return candidates.select(*_member_columns(size), "weight")


def _member_columns(size: int) -> list[str]:
    return [f"member_{index}" for index in range(size)]


def _prune_infrequent_items(
    baskets: DataFrame, previous_level: DataFrame, size: int
) -> DataFrame:
    """Remove items that can't belong to a frequent itemset of the given size.

    Each member of such an itemset appears in at least `size` - 1 itemsets of the previous level.
    """
    members = previous_level.select(
        F.explode(F.array(*_member_columns(size - 1))).alias("item")
    )
    candidate_items = members.groupBy("item").count().filter(F.col("count") >= size - 1)
    basket_items = baskets.select("basket", "weight", F.explode("items").alias("item"))
    return (
        semi_join(basket_items, candidate_items, ["item"])
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
