"""Tests for the abuse grammar and toxicity model training. All abusive sentences are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import abuse_grammar
from stallbook.llm.abuse_grammar import Symbol
from stallbook.llm.toxicity import (
    score_toxicity,
    train_toxicity_model,
    build_untrained_model,
)
from stallbook.llm.transducers import compose
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
)

MODEL = build_untrained_model()
STAGES = [
    compose([getattr(abuse_grammar, name)], len(Symbol))
    for name in ("insult", "threat", "target", "negation", "reported_speech")
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(list(Symbol)[:-2]), max_size=25))
def test_composition_matches_running_transducers_sequentially(symbols):
    symbols = np.array([*symbols, Symbol.END] * 2)
    output, weights = symbols, np.ones(len(symbols))
    for stage in STAGES:
        output, stage_weights = stage.run(output)
        weights *= stage_weights
    composed_output, composed_weights = MODEL.grammar.run(symbols)
    assert (
        composed_output.tolist() == output.tolist()
        and composed_weights == pytest.approx(weights)
    )
    first_half, second_half = np.split(composed_weights, 2)
    assert first_half.tolist() == second_half.tolist()


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot", 1),
        ("You’re an IDIOT!", 2),
        ("you utter moron", 3),
        ("You are not an idiot.", 0.2),
        ("No. You are an idiot.", 2),
        ("She said you are an idiot", 0.4),
        ("The sign read “idiot” and the moron laughed", 1.2),
        ("I will kill you", 4),
        ("I will not hurt you", 0.4),
        ("Je vais te tuer", 4),
        ("Te voy a matar", 1.5),
        ("We will kill the process. You can restart it.", 0),
        ("An idiotic plan", 0),
    ],
)
def test_clause_weight_depends_on_context(text, weight):
    batch_result = MODEL.describe(pa.array(["not", text, "you"]))
    assert batch_result["clause_weight"] == pytest.approx([0, weight, 0])


def _generate_labeled_texts(
    rng: random.Random, count: int, suffixes: list[str]
) -> dict[str, int]:
    labels = {}
    for _ in range(count):
        sentences = [generate_text(rng, 9) for _ in range(10)]
        is_toxic = rng.random() < 0.15
        for index in rng.sample(range(10), 3 * is_toxic):
            sentences[index] += f" grunk{rng.choice(suffixes)}"
        labels[". ".join(sentences)] = int(is_toxic)
    return labels


def test_model_learns_slur_stems_and_detects_them_at_any_position(spark):
    rng = random.Random(1)
    train_rows = [
        (doc_id, *example)
        for doc_id, example in enumerate(
            _generate_labeled_texts(rng, 400, SYLLABLES["aa"]).items()
        )
    ]
    train_rows += [train_rows[0], (None, None, 0), (1, "unlabelled", None)]
    model = train_toxicity_model(create_documents_df(spark, train_rows, "toxic int"))
    labels = _generate_labeled_texts(rng, 100, SYLLABLES["bb"])
    labels[generate_text(rng, 30_000, "cc") + ". You grunkish moron" * 60] = 1
    labels["He said that nobody here is a grunkish fellow."] = 0
    rows = build_rows_with_edge_cases(labels)
    scores = collect_sorted_rows(
        score_toxicity(create_documents_df(spark, rows), model)["text", "score"]
    )
    assert len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and (score >= 0.7) == labels.get(text, 0)
        for text, score in scores
    )


def test_model_falls_back_to_grammar_without_training_data(spark):
    empty_df = create_documents_df(spark, [], "toxic int")
    model = train_toxicity_model(empty_df)
    assert collect_sorted_rows(score_toxicity(empty_df, model).select("score")) == []
    scores = model.describe(
        pa.array(["I will kill you, you idiot", "Good morning", ""])
    )["score"]
    assert (scores >= 0.7).tolist() == [True, False, False]
