"""Selection and sampling of labelled training data for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.storage.scratch import materialize


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int = 500_000
) -> DataFrame:
    """Join documents to their non-null labels on `doc_id`, returning `text` and the label.

    Labels are deduplicated. If there are more than `max_labels`, roughly that many are sampled by
    a hash of the id, so they can be broadcast and no text is shuffled.
    """
    valid_labels = labels.select("doc_id", label_col).dropna().distinct()
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1))) < max_labels
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(valid_labels.filter(is_sampled)), "doc_id"
    )
    return examples.drop("doc_id")


def sample_balanced(examples: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct examples, balancing classes as far as the data allows.

    Returns `text`, `label` and `draw`, a hash that gives the sample a deterministic order. Rows
    without a label or text are dropped. Only the hashes are ranked, so the texts of unsampled rows
    are never shuffled.
    """
    valid_examples = examples.filter(
        F.isnotnull(label_col) & (F.col("text") != "")
    ).select(
        "text",
        F.col(label_col).alias("label"),
        F.xxhash64("text", label_col).alias("draw"),
    )
    hashes = materialize(valid_examples.select("label", "draw").distinct(), "draws")
    sampled_hashes = (
        hashes.join(hashes.groupBy("label").count(), "label")
        .orderBy(F.abs(F.col("draw").cast("double")) * F.col("count"), "draw")
        .limit(max_rows)
        .select("draw")
    )
    sample = valid_examples.join(
        F.broadcast(sampled_hashes), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    return sample.select(*valid_examples.columns)
