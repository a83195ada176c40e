"""Tests for the language and quality classifiers and their training data sampling."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm.labelled import sample_balanced, join_labels
from stallbook.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_classifier,
)
from stallbook.llm.quality import (
    QualityClassifier,
    score_quality,
    train_quality_classifier,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
)
from tests.tables import create_df


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    rows += [rows[0], (None, None, "dd"), (900, "123", "dd"), (901, "no label", None)]
    return train_language_classifier(create_documents_df(spark, rows, "lang string"))


def test_sample_is_bounded_distinct_balanced_and_deterministic(spark):
    rows = [(n, f"text {n}", "common" if n > 9 else "rare") for n in range(900)]
    rows += [rows[500]] * 400 + [(1, None, "rare"), (2, "unlabelled", None)]
    examples = create_documents_df(spark, rows, "lang string")
    sample = collect_sorted_rows(sample_balanced(examples, "lang", 50))
    assert len(set(sample)) == 50
    assert Counter(label for _, label, _ in sample) == {"rare": 10, "common": 40}
    assert (
        collect_sorted_rows(sample_balanced(examples.repartition(5), "lang", 50))
        == sample
    )


def test_join_labels_keeps_only_labeled_documents(spark):
    labels = create_df(
        spark, "doc_id long, quality int", [(1, 0), (2, None), (None, 1), (9, 1)]
    )
    docs = create_documents_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert collect_sorted_rows(join_labels(docs, labels, "quality")) == [("a", 0)]
    large_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'a' AS text", "1 AS quality"
    )
    assert (
        400 < join_labels(large_df, large_df, "quality", max_labels=500).count() < 600
    )


def test_identifies_held_out_texts_and_rejects_texts_without_letters(spark, languages):
    rng = random.Random(2)
    true_labels = {
        generate_text(rng, 20, lang).upper(): lang for lang in list(SYLLABLES) * 20
    }
    true_labels[
        f"{generate_text(rng, 5000, 'aa')} {generate_text(rng, 50_000, 'cc')}"
    ] = "cc"
    rows = build_rows_with_edge_cases(true_labels)
    docs = create_documents_df(spark, rows)
    predictions = collect_sorted_rows(
        identify_languages(docs, languages)["text", "lang_pred", "score", "accepted"]
    )

    assert languages.languages == tuple(SYLLABLES) and len(predictions) == len(rows)
    for text, language, score, accepted in predictions:
        if text in true_labels:
            assert language == true_labels[text] and 0.9 < score <= 1 and accepted
        elif any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score, accepted) == ("und", 0, False)
    identified_df = drop_unidentified(docs, languages)
    assert identified_df.dtypes == docs.dtypes and identified_df.count() == sum(
        row[-1] for row in predictions
    )


@pytest.mark.parametrize("first_letter", "αאაก一")
def test_rejects_repetitive_texts_in_unseen_script(languages, first_letter):
    rng = random.Random(4)
    alphabet = [chr(ord(first_letter) + n) for n in range(20)]
    texts = [("".join(rng.choices(alphabet, k=12)) + " ") * 100 for _ in range(200)]
    assert languages.predict(pa.array(texts), 0.6)["accepted"].mean() <= 0.01


def test_confidence_is_calibrated_and_threshold_filters_errors(languages):
    rng = random.Random(3)
    true_labels = list(SYLLABLES) * 300
    predictions = languages.predict(
        pa.array([generate_text(rng, 1, lang)[:3] for lang in true_labels]), 0.6
    )
    is_correct = predictions["lang_pred"] == np.array(true_labels)
    assert abs(predictions["score"].mean() - is_correct.mean()) < 0.1
    assert is_correct[predictions["accepted"]].mean() > 0.97
    unseen_script_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=6)) for _ in range(3000)
    )
    assert not languages.predict(pa.array([unseen_script_text]), 0.6)["accepted"][0]


def test_empty_training_set_predicts_und_and_accepts_texts_with_letters(spark):
    empty_df = create_documents_df(spark, [], "lang string")
    model = train_language_classifier(empty_df)
    assert (
        collect_sorted_rows(identify_languages(empty_df, model).select("score")) == []
    )
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "word"), (2, "5")]), model
    )
    predictions = collect_sorted_rows(predictions_df["lang_pred", "score", "accepted"])
    assert predictions == [("und", 0, False), ("und", 0, True)]


def _generate_labeled_texts(rng: random.Random, count: int) -> dict[str, int]:
    """Generate clean texts (label 1) and deliberately corrupted texts (label 0)."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: word + rng.choice(["$$$", "###"]),
        lambda word: " ".join([word] * 9),
    ]
    labels_by_text = {}
    for _ in range(count):
        text = generate_text(rng, 80, rng.choice(["aa", "bb"]))
        corrupt = rng.choice([None] * 8 + corruptions)
        labels_by_text[" ".join(map(corrupt, text.split())) if corrupt else text] = int(
            not corrupt
        )
    return labels_by_text


def test_quality_model_classifies_held_out_texts_and_scores_edge_cases(spark):
    rng = random.Random(4)
    train_rows = [
        (n, *example)
        for n, example in enumerate(_generate_labeled_texts(rng, 400).items())
    ]
    train_rows += [train_rows[0], (None, None, 1), (1, "unlabelled", None)]
    model = train_quality_classifier(
        create_documents_df(spark, train_rows, "quality int"), sample_rows=250
    )
    true_labels = _generate_labeled_texts(rng, 100) | {generate_text(rng, 50_000): 1}
    rows = build_rows_with_edge_cases(true_labels)
    scores = collect_sorted_rows(
        score_quality(create_documents_df(spark, rows), model)["text", "score"]
    )

    assert len(model.labels) == 250 and len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        round(score) == true_labels[text]
        for text, score in scores
        if text in true_labels
    )
    assert {score for text, score in scores if text in EDGE_CASE_TEXTS[:3]} == {
        model.labels.mean()
    }


def test_knn_votes_are_cosine_weighted_and_include_ties():
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96], [-1, 0]])
    model = QualityClassifier(np.empty((0, 2)), vectors, np.array([1.0, 0, 1, 0, 0]))
    near_weight, far_weight = 0.6**8, 0.28**8
    for k, total_weight in [
        (2, 1 + 2 * near_weight),
        (9, 1 + 2 * near_weight + far_weight),
    ]:
        assert model.vote(vectors[:1], k) == pytest.approx(
            [(1 + near_weight) / total_weight], rel=1e-9
        )


def test_empty_training_set_gives_neutral_quality_score(spark):
    empty_df = create_documents_df(spark, [], "quality int")
    model = train_quality_classifier(empty_df)
    assert collect_sorted_rows(score_quality(empty_df, model).select("score")) == []
    assert collect_sorted_rows(
        score_quality(create_documents_df(spark, [(1, "a")]), model).select("score")
    ) == [(0.5,)]
