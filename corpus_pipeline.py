"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a session, the previous stage's output, and the input table directory. Its result
is materialized as Parquet on shared storage and read back by the next stage, so losing an
executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm import mixing, sharding
from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.jaccard import drop_near_duplicates
from stallbook.llm.language_id import drop_unidentified, train_language_classifier
from stallbook.operators.sizing import repartition_if_small
from stallbook.storage.scratch import materialize, create_scratch_folder

SOURCE_WEIGHTS = (3, 1, 2)
VOLUME = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 8


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language prediction.

    The classifier is trained on the documents' `lang` labels; unlabeled documents are still scored.
    """
    return drop_unidentified(
        repartition_if_small(docs), train_language_classifier(docs)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. An empty benchmark drops nothing."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Repeated documents keep their original id.
    """
    word_counts = mixing.compute_word_counts(docs)
    weights = mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(word_counts, weights, VOLUME, MAX_EPOCHS)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeats, a `virtual_slot`, `shard` and in-shard `position`."""
    slot_map = sharding.rebalance(
        docs, create_scratch_folder(spark, "slot-map"), NUM_SHARDS
    )
    return sharding.assign_shards(docs, slot_map)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
