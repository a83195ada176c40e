"""Tests for the built-in jobs and the corpus pipeline on sample and edge-case tables."""

import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from stallbook.llm import jobs, sql
from stallbook.storage.scratch import materialize
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import create_documents_df, replace_random_words, generate_text
from tests.tables import create_df


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_vectors, sql.NEAREST_VECTORS_SQL),
        (jobs.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["nearest_vectors", "near_duplicate_groups"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
        )
    assert_rows_equal(job(spark, sample_dir), connection.sql(statement).fetchall())


@pytest.mark.parametrize(
    ("job", "table", "truth", "answer", "min_recall"),
    [
        (jobs.document_languages, "documents", "lang", "lang_pred", 0.97),
        (jobs.quality_scores, "labels", "quality", "predicted", 0.85),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0.7),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_per_class_recall_meets_minimum_on_held_out_documents(
    spark, sample_dir, job, table, truth, answer, min_recall
):
    labels_df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
    predictions_df = job(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    recall_df = (
        predictions_df.selectExpr(truth, f"int({truth} = {answer}) AS hit")
        .groupBy(truth)
        .avg("hit")
    )
    assert min(recall for _, recall in collect_sorted_rows(recall_df)) >= min_recall


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    item = generate_text(rng, 20, "bb")
    benchmark = create_df(spark, "item_id long, text string", [(1, item)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [
        (
            n,
            generate_text(rng, 150, lang),
            lang if n > 1 else None,
            ["x", "y", None][n % 3],
        )
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    contaminated = [(60, f"{generate_text(rng, 20_000, 'bb')} {item}", "bb", "x")]
    duplicates = [clean[0], (61, clean[1][1], "bb", "y")]
    duplicates.append((None, replace_random_words(rng, clean[2][1], 1), "aa", "x"))
    unidentifiable = [
        (70, None, "aa", "x"),
        (71, "", None, None),
        (72, "1 2 3", "bb", "y"),
    ]
    docs = create_documents_df(
        spark,
        clean + contaminated + duplicates + unidentifiable,
        "lang string, source string",
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes or name == "sharding"
        results.append(collect_sorted_rows(docs["doc_id", "text", "lang", "source"]))
    identified, deduplicated, decontaminated, mixed, sharded = results
    assert_rows_equal(identified, clean + contaminated + duplicates)
    assert_rows_equal(deduplicated, clean + contaminated)
    assert_rows_equal(decontaminated, clean)
    assert Counter(source for *_, source in mixed) == {"x": 40, "y": 17, None: 33}
    assert sharded == mixed and docs.select(
        "shard", "position"
    ).distinct().count() == len(mixed)


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{sample_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and result_df.columns[-2:] == ["shard", "position"]
