"""Test the HMM against brute-force path enumeration, and corpus scoring against unigram counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook.llm.batches import lengths_to_offsets
from stallbook.llm.hmm import HiddenMarkovModel
from stallbook.llm.language_model import run_baum_welch_step, score_texts
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)
from tests.tables import create_df

MODEL = HiddenMarkovModel.perturbed(np.array([5.0, 3, 2, 1]), states=3, seed=1)
SEQUENCES = [[2], [0, 1, 3, 3, 0], [1, 1], [3, 2, 1, 0, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = lengths_to_offsets([len(s) for s in SEQUENCES])


def _compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.initial[path[0]]
        * math.prod(MODEL.transition[transition] for transition in pairwise(path))
        * math.prod(MODEL.emission[emission] for emission in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(_compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_expected_counts_weight_paths_by_posterior_probability():
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        path_probabilities = _compute_path_probabilities(sequence)
        for path, probability in path_probabilities.items():
            cells = [(0, path[0])]
            cells += [(1 + state, next_state) for state, next_state in pairwise(path)]
            cells += [(4 + symbol, state) for symbol, state in zip(sequence, path)]
            for cell in cells:
                expected[cell] += probability / sum(path_probabilities.values())
    assert MODEL.expected_counts(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_long_sequence_does_not_underflow():
    uniform_model = HiddenMarkovModel(
        MODEL.initial, MODEL.transition, np.full((10, 3), 0.1)
    )
    (score,) = uniform_model.log10_likelihoods(
        np.arange(50_000) % 10, np.array([0, 50_000])
    )
    assert score == pytest.approx(-50_000)


def test_distributed_baum_welch_step_matches_local_training(spark):
    rows = [(np.array(sequence, np.uint16).tobytes(),) for sequence in SEQUENCES]
    distributed_model = run_baum_welch_step(
        create_df(spark, "symbols binary", rows), MODEL, segment_tokens=3
    )
    segment_offsets = np.array([0, 1, 4, 6, 8, 11, 13])
    local_model = HiddenMarkovModel.from_counts(
        MODEL.expected_counts(SYMBOLS, segment_offsets), 0.05
    )
    assert distributed_model.emission == pytest.approx(local_model.emission)
    assert distributed_model.transition == pytest.approx(local_model.transition)
    score_before, score_after = (
        model.log10_likelihoods(SYMBOLS, segment_offsets).sum()
        for model in (MODEL, distributed_model)
    )
    assert score_after > score_before


def test_counts_are_exact_and_hmm_beats_unigram_baseline_on_held_out_texts(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 150, rng.choice(["aa", "bb", "cc"])).capitalize()
        for _ in range(200)
    ]
    rows = build_rows_with_edge_cases([*texts, generate_text(rng, 20_000)])
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 5 == 2
    }
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in held_out_ids
        for token in tokens
    )
    total = counts.total()

    scored_rows = collect_sorted_rows(
        score_texts(create_documents_df(spark, rows), F.col("doc_id") % 5 == 2)
    )
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    assert_rows_equal([row[:6] for row in scored_rows], expected)
    held_out_rows = [row for row in scored_rows if row[1] and row[2] > 100]
    assert all(baseline < score < 0 for *_, baseline, score, _ in held_out_rows)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(
        create_documents_df(spark, [(1, "a b")]), F.lit(True), iterations=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert (
        collect_sorted_rows(
            score_texts(create_documents_df(spark, []), F.lit(False), iterations=1)
        )
        == []
    )
