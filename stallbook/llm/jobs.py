"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains Parquet tables: `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality, toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Jobs that train a
model hold out a fixed fraction of the documents and flag them, so the results can be validated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import (
    decontamination,
    jaccard,
    language_id,
    language_model,
    maxscore,
    mixing,
    quality,
    sharding,
    toxicity,
)
from stallbook.llm.labelled import join_labels
from stallbook.llm.token_files import read_token_files, write_token_files
from stallbook.llm.tokenizing import TextEncoder
from stallbook.operators.sizing import repartition_if_small
from stallbook.storage.scratch import create_scratch_folder


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`. Fold assignment depends only on `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a hidden Markov model and a unigram baseline.

    Both models are trained on six sevenths of the documents.
    """
    docs = repartition_if_small(_read_table(spark, data_dir, "documents"))
    return language_model.score_texts(docs, held_out=_in_fold(7, 2))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is a multiple of 50.

    Components are first quantized down to multiples of 1/256, so scores are exact integers.
    """
    vector = maxscore.quantize(F.col("embedding"), 256).alias("vector")
    vectors = _read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return maxscore.top_k_search(vectors, vectors.filter("vec_id % 50 = 0"), k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a calibrated confidence, holding out a third of the rows."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = language_id.train_language_classifier(docs.filter(~held_out))
    return language_id.identify_languages(repartition_if_small(docs), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with an exact or near match of a benchmark item, and report which item."""
    docs = repartition_if_small(_read_table(spark, data_dir, "documents"))
    return decontamination.flag_contaminated(
        docs, _read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score toxicity from insulting and threatening clauses, holding out a third of the labels."""
    docs = repartition_if_small(_read_table(spark, data_dir, "documents"))
    held_out = _in_fold(3, 1)
    examples = join_labels(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(examples))
    return _select_predictions(scored, held_out, threshold, "matched_clauses")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score quality by nearest-neighbour voting, holding out a fifth of the labels."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    examples = join_labels(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    model = quality.train_quality_classifier(examples)
    return _select_predictions(
        quality.score_quality(repartition_if_small(docs), model), held_out, threshold
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all texts as packed token ids, then read back each text's location and checksum.

    The vocabulary is `word_bpe_49k.json` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
    """
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    output_path = output_dir or create_scratch_folder(spark, "token-ids")
    encoder = TextEncoder(vocabulary_path, end_id=1, word_by_word=True)
    write_token_files(_read_table(spark, data_dir, "documents"), output_path, encoder)
    return read_token_files(spark, output_path, with_ids=False)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the words each document contributes to a mix with cyclic source weights 3, 1, 2."""
    word_counts = mixing.compute_word_counts(_read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        word_counts,
        mixing.assign_cyclic_weights(word_counts, (3, 1, 2)),
        volume,
        max_epochs,
        seed,
    )
    return mixing.with_copy_counts(word_counts, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Assign each document a shard, balanced by bytes, and a position (`slot`) within that shard.

    The slot map is stored in `output_dir`. If one already exists there, it is updated.
    """
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    slot_map = sharding.rebalance(
        docs, output_dir or create_scratch_folder(spark, "slot-map"), shards
    )
    return sharding.assign_shards(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's near-duplicate group and link count, by shingle Jaccard similarity."""
    return jaccard.find_similar_documents(
        _read_table(spark, data_dir, "documents"), shingle_words, threshold
    )
