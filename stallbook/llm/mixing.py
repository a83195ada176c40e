"""Mix data sources to target weights, with a cap on the number of epochs per source.

A word budget is allocated to sources in proportion to their weights. A source whose allocation
would exceed the epoch limit is capped at that limit, and the shortfall is redistributed among the
others until every allocation can be met. Each document is then sampled once per full epoch of its
source, and once more if a seeded shuffle places it within the final partial epoch.

All per-source state stays in DataFrames, so neither the number nor the size of sources is limited.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.joins import look_up
from stallbook.operators.ordering import add_global_row_number
from stallbook.operators.sizing import broadcast_if_small
from stallbook.storage.scratch import materialize

# Each source's shuffle keys are split into 2^12 ranges, so that only one range needs sorting.
_RANGE_BITS = 12


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` and `identity` (a hash of its id and text).

    `size` is the number of words separated by ASCII whitespace, or 0 for null text.
    """
    size = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    word_counts = docs.select(
        "doc_id", "source", size.alias("size"), _document_hash(docs)
    )
    return materialize(word_counts, "sizes")


def assign_cyclic_weights(word_counts: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = word_counts.select("source").distinct()
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return add_global_row_number(
        sources, [F.asc_nulls_last("source")], "number"
    ).select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def plan_mix(
    word_counts: DataFrame,
    weights: DataFrame,
    size_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Plan each source's contribution to a mix of `size_ratio` times the corpus word count.

    `word_counts` is the output of `compute_word_counts`, and `weights` has a `weight` per `source`.
    Null is treated as a regular source. Duplicate weights are summed, and a source without a
    positive weight is not sampled. If the sources can't fill the budget, each contributes
    `max_epochs` epochs. A source's sampled word count differs from its target by at most half of
    its largest document, counting rows with the same id and text as one document. Empty input
    gives an empty plan.

    Returns `source`, `source_size`, `target`, and the internal columns required by
    `with_copy_counts` and `apply_mix_plan`.
    """
    totals = word_counts.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        look_up(totals, weights, ["source"]).withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "supply": F.col("source_size") * float(max_epochs),
            }
        ),
        "sources",
    )
    target = F.least(
        "supply", F.col("weight") * _solve_words_per_weight(sources, size_ratio)
    )
    epochs = F.floor(F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)))
    targets = sources.withColumns({"target": target, "epochs": epochs}).drop(
        "weight", "supply"
    )
    plan = look_up(
        targets, _find_partial_epoch_cutoffs(word_counts, targets, seed), ["source"]
    )
    return materialize(plan.withColumn("seed", F.lit(seed).cast("long")), "mix-plan")


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's `source_size` and `target`, and the row's number of `copies` in the mix.

    Accepts documents or the output of `compute_word_counts`. The shuffle is keyed on id and text,
    so ids may be null or duplicated, and only rows that match on both are guaranteed the same count.
    """
    joined = _join_plan(docs, plan)
    added = ("source_size", "target", "copies")
    doc_cols = [
        joined["row"][name].alias(name)
        for name in docs.columns
        if name.lower() not in added
    ]
    return joined.select(*doc_cols, *added)


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated as the plan specifies."""
    copies = F.array_repeat("row", F.col("copies").cast("int"))
    return _join_plan(docs, plan).select(F.inline(copies))


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    keyed_docs = docs.select("source", _document_hash(docs), F.struct("*").alias("row"))
    in_partial_epoch = F.coalesce(
        _shuffle_key(F.col("seed")) <= F.col("last_draw"), F.lit(False)
    )
    return look_up(keyed_docs, broadcast_if_small(plan), ["source"]).withColumn(
        "copies", F.coalesce("epochs", F.lit(0)) + in_partial_epoch.cast("long")
    )


def _document_hash(df: DataFrame) -> Column:
    """Return the hash used to shuffle documents. Word counts store it in place of the text."""
    if "text" not in map(str.lower, df.columns):
        return F.col("identity")
    return F.xxhash64("doc_id", "text").alias("identity")


def _shuffle_key(seed: Column) -> Column:
    return F.xxhash64(seed.cast("long"), "identity")


def _solve_words_per_weight(sources: DataFrame, size_ratio: float) -> float:
    """Solve by water-filling for the words per unit weight of sources below their epoch cap."""
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("supply") <= F.col("weight") * rate)
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("supply")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return rate
        rate = max(rate, (size_ratio * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _find_partial_epoch_cutoffs(
    word_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Find each source's last shuffle key whose document midpoint is within the partial epoch."""
    keyed_counts = word_counts.select(
        "source", "size", _shuffle_key(F.lit(seed)).alias("draw")
    ).withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))

    def words_before(*order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(*order_by)
        ) - F.col("size")

    ranges = (
        keyed_counts.groupBy("source", "range")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", words_before("range"))
    )
    remaining_words = (
        F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")
    )
    # The cutoff is in the last range with words remaining; all earlier ranges are fully included.
    cutoff_ranges = materialize(
        look_up(ranges, broadcast_if_small(targets), ["source"])
        .filter(remaining_words > 0)
        .groupBy("source")
        .agg(F.max("range").alias("range"), F.min(remaining_words).alias("left")),
        "cuts",
    )
    sampled_key = F.when(F.expr("before + size / 2 <= left"), F.col("draw"))
    return (
        look_up(
            keyed_counts,
            broadcast_if_small(cutoff_ranges),
            ["source", "range"],
            "inner",
        )
        .groupBy("source", "left", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", words_before("draw"))
        .groupBy("source")
        .agg(
            F.coalesce(
                F.max(sampled_key), F.try_subtract(F.min("draw"), F.lit(1))
            ).alias("last_draw")
        )
    )
