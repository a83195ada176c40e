"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

A text is represented by the mean embedding of its words' character 2-, 3- and 4-grams, and
classified by a linear softmax. Confidence is calibrated on held-out examples using a temperature
that increases for short texts, so thresholding it rejects predictions that are likely to be wrong.

A softmax can only choose among the training languages. Subwords from any other script hash to
effectively random buckets, so the confidence is also multiplied by the probability that the text's
buckets come from the predicted language rather than from a uniform distribution.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    ColumnArrays,
    add_text_features,
    lengths_to_offsets,
    pack_segments,
    broadcast_model,
)
from stallbook.llm.labelled import sample_balanced

UNDETERMINED = "und"

_BUCKET_BITS = 14
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXT_BATCH_SIZE = 32
_CALIBRATION_FOLDS = 5

# A text's sparse subword counts, as (bucket indices, count per bucket).
_SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained language classifier. `half_trust` is the subword count at which logits are halved.

    `familiarity` holds each language's log odds against a uniform distribution, per bucket.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    familiarity: np.ndarray
    temperature: float
    half_trust: float

    def predict(self, texts: pa.Array, min_confidence: float) -> ColumnArrays:
        """Return the prediction columns that `identify_languages` adds."""
        counts = count_subwords(texts)
        n_subwords = counts.sum(axis=1)
        has_letters = n_subwords > 0
        if not self.languages:
            undetermined = [UNDETERMINED] * len(texts)
            return {
                "lang_pred": undetermined,
                "score": np.zeros(len(texts)),
                "accepted": has_letters,
            }
        logits = (
            counts @ self.embeddings @ self.weights / np.maximum(n_subwords, 1)[:, None]
        )
        probs = _calibrated_softmax(
            logits, n_subwords, self.temperature, self.half_trust
        )
        predicted_ids = probs.argmax(axis=1)
        log_odds = (counts @ self.familiarity)[np.arange(len(texts)), predicted_ids]
        score = probs.max(axis=1) * np.exp(-np.logaddexp(0, -log_odds)) * has_letters
        return {
            "lang_pred": np.where(
                has_letters,
                np.array(self.languages, object)[predicted_ids],
                UNDETERMINED,
            ),
            "score": score,
            "accepted": has_letters & (score >= min_confidence),
        }


def train_language_classifier(
    examples: DataFrame,
    label_col: str = "lang",
    sample_rows: int = 3000,
    dimensions: int = 16,
    steps: int = 12_000,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier on the full text of at most `sample_rows` labelled examples.

    Examples are deduplicated, and those with no label or no letters are dropped. Executors reduce
    each sampled text to at most 16,384 subword counts, and only those are collected to the driver.
    """
    sample = add_text_features(
        sample_balanced(examples, label_col, sample_rows),
        _pack_sparse_counts,
        "buckets binary, counts binary",
        _TEXT_BATCH_SIZE,
    )
    rows = sorted(sample.select("draw", "label", "buckets", "counts").collect())
    rows = [row for row in rows if row.buckets]
    bags = [
        (np.frombuffer(r.buckets, np.uint16), np.frombuffer(r.counts, np.int32))
        for r in rows
    ]
    languages = sorted({row.label for row in rows})
    label_ids = np.array([languages.index(row.label) for row in rows], int)

    is_calibration = np.zeros(len(rows), bool)
    for label_id in range(len(languages)):
        class_rows = np.flatnonzero(label_ids == label_id)
        is_calibration[class_rows[_CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS]] = True
    rng = np.random.default_rng(seed)
    train_set, calibration_set = (
        [(bags[row], label_ids[row]) for row in np.flatnonzero(mask)]
        for mask in (~is_calibration, is_calibration)
    )
    embeddings, weights = _train_sgd(train_set, len(languages), dimensions, steps, rng)
    calibration_params = _calibrate(
        calibration_set or train_set, embeddings @ weights, rng
    )
    bucket_log_odds = _compute_bucket_log_odds(
        train_set + calibration_set, len(languages)
    )
    return LanguageClassifier(
        tuple(languages), embeddings, weights, bucket_log_odds, *calibration_params
    )


def identify_languages(
    docs: DataFrame, model: LanguageClassifier, min_confidence: float = 0.6
) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and an `accepted` flag.

    A text that is null or has no letters gets `und` with score 0 and is rejected. Ties between
    languages are broken alphabetically. A model trained on no languages always predicts `und` and
    accepts any text with letters. Each row is scored independently on its full text, so duplicate
    rows get the same prediction. A text in a script not seen in training is still assigned one of
    the training languages, but with a score near 0.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return add_text_features(
        docs,
        lambda texts: model_broadcast.value.predict(texts, min_confidence),
        "lang_pred string, score double, accepted boolean",
        _TEXT_BATCH_SIZE,
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageClassifier, min_confidence: float = 0.6
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        identify_languages(rows, model, min_confidence)
        .filter("accepted")
        .select("row.*")
    )


def count_subwords(texts: pa.Array) -> np.ndarray:
    """Return one row of subword bucket counts per text. Any non-letter is a word boundary."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("<U1"))
    code_points = code_points * is_letter
    row_start = np.repeat(
        np.arange(len(padded)) * _BUCKETS, [len(text) for text in padded]
    )
    within_word = (
        is_letter[:-1] | is_letter[1:],
        is_letter[1:-1],
        is_letter[1:-2] & is_letter[2:-1],
    )

    counts = np.zeros((len(padded), _BUCKETS))
    hashes = (code_points + np.uint32(1)) * _HASH_MULTIPLIER
    for offset, is_valid in enumerate(within_word, start=1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> np.uint32(32 - _BUCKET_BITS)) * is_valid
        np.add.at(counts.reshape(-1), row_start[: len(buckets)] + buckets, 1.0)
    counts[:, 0] = 0  # Discard bucket 0, which collects the n-grams that span words.
    return counts


def _pack_sparse_counts(texts: pa.Array) -> ColumnArrays:
    counts = count_subwords(texts)
    rows, buckets = np.nonzero(counts)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return {
        "buckets": pack_segments(buckets.astype(np.uint16), offsets),
        "counts": pack_segments(counts[rows, buckets].astype(np.int32), offsets),
    }


def _subsample_subwords(bag: _SubwordBag, rng: np.random.Generator) -> _SubwordBag:
    """Sample between 4 and 512 subwords from across a text to simulate a short text."""
    buckets, counts = bag
    cum_counts = np.cumsum(counts)
    positions = rng.integers(
        cum_counts[-1], size=min(int(2 ** rng.uniform(2, 9)), cum_counts[-1])
    )
    return np.unique(
        buckets[np.searchsorted(cum_counts, positions, "right")], return_counts=True
    )


def _train_sgd(
    examples: list[tuple[_SubwordBag, int]],
    n_languages: int,
    dimensions: int,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy by stochastic gradient descent, one subsampled example per step."""
    embeddings = np.zeros((_BUCKETS, dimensions))
    weights = rng.normal(0, dimensions**-0.5, (dimensions, n_languages))
    for learning_rate in np.linspace(1, 0, steps if examples else 0):
        bag, label_id = examples[rng.integers(len(examples))]
        buckets, counts = _subsample_subwords(bag, rng)
        frequencies = counts / counts.sum()
        mean_embedding = frequencies @ embeddings[buckets]
        error = _softmax(mean_embedding @ weights)
        error[label_id] -= 1
        # Each embedding gets only a fraction of the gradient, so it uses a higher learning rate.
        embeddings[buckets] -= (
            2 * learning_rate * np.outer(frequencies, weights @ error)
        )
        weights -= 0.05 * learning_rate * np.outer(mean_embedding, error)
    return embeddings, weights


def _compute_bucket_log_odds(
    examples: list[tuple[_SubwordBag, int]], n_languages: int
) -> np.ndarray:
    """Compute log odds per bucket and language against a uniform distribution.

    Smoothing allows for half of a text being names, code or foreign-language quotes.
    """
    frequencies = np.zeros((_BUCKETS, n_languages))
    for (buckets, counts), label_id in examples:
        frequencies[buckets, label_id] += counts / counts.sum()
    return np.log(0.5 + 0.5 * _BUCKETS * frequencies / frequencies.sum(axis=0))


def _calibrate(
    examples: list[tuple[_SubwordBag, int]],
    bucket_logits: np.ndarray,
    rng: np.random.Generator,
) -> tuple[float, float]:
    """Grid-search `temperature` and `half_trust` by log loss on full and subsampled examples."""
    if not examples:
        return 1.0, 0.0
    examples = examples + [
        (_subsample_subwords(bag, rng), label_id) for bag, label_id in examples * 3
    ]
    n_subwords = np.array([counts.sum() for (_, counts), _ in examples])
    logits = np.array(
        [counts @ bucket_logits[buckets] for (buckets, counts), _ in examples]
    )
    logits /= n_subwords[:, None]
    # Label smoothing (Platt, 1999) keeps the temperature finite when every prediction is correct.
    smoothing = 1 / (len(examples) + 2)
    n_languages = bucket_logits.shape[1]
    targets = (
        np.eye(n_languages)[[label_id for _, label_id in examples]] * (1 - smoothing)
        + smoothing / n_languages
    )

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            targets * np.log(_calibrated_softmax(logits, n_subwords, *params) + 1e-6)
        ).sum()

    return min(
        product(np.geomspace(0.05, 20, 27).tolist(), (0, 4, 8, 16, 32, 64, 128)),
        key=log_loss,
    )


def _calibrated_softmax(
    logits: np.ndarray, n_subwords: np.ndarray, temperature: float, half_trust: float
) -> np.ndarray:
    length_scale = n_subwords / np.maximum(n_subwords + half_trust, 1)
    return _softmax(logits * (length_scale / temperature)[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
