"""Score document quality with a k-nearest-neighbour classifier in a latent semantic space.

A text's terms are its words, word shapes ("Xx," or "X!!"), shape bigrams, and repeated-word
indicators. TF-IDF vectors are projected onto the leading singular vectors of the labelled sample.
The sample's embeddings are broadcast and compared with every document by exact search.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallbook.llm.batches import (
    ColumnArrays,
    add_text_features,
    pack_segments,
    broadcast_model,
    unpack_segments,
)
from stallbook.llm.labelled import sample_balanced
from stallbook.llm.words import combine_hashes, hash_words, split_words

# Each term type has its own range of feature columns.
_WORD_COLUMNS = 509
_SHAPE_COLUMNS = 251
_PAIR_COLUMNS = 257
_REPEAT_DISTANCES = 7
_NUM_FEATURES = _WORD_COLUMNS + _SHAPE_COLUMNS + _PAIR_COLUMNS + _REPEAT_DISTANCES
_TEXT_BATCH_SIZE = 512
# Votes are weighted by this power of the cosine, so a few close examples outweigh many distant ones.
_SIMILARITY_SHARPNESS = 8

# Maps each UTF-8 byte to its shape: X for uppercase, 0 for digits, x for lowercase or non-ASCII.
_BYTE_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"0" * 10 + b"x" * (26 + 128),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: labelled unit `vectors` and the `projection` from term to latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a latent unit vector, or a zero vector if it has no known terms."""
        return _l2_normalize(compute_term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = vectors @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        # The tolerance keeps floating-point error in the product from breaking ties.
        min_cosine = np.partition(cosines, kth, axis=1)[:, kth] - 1e-12
        rows, neighbour_indices = np.nonzero(
            cosines >= np.maximum(min_cosine, 1e-9)[:, None]
        )
        weights = cosines[rows, neighbour_indices] ** _SIMILARITY_SHARPNESS
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        default_scores = np.full(len(vectors), self.labels.mean())
        return np.divide(
            positive_weight, total_weight, out=default_scores, where=total_weight > 0
        )


def train_quality_classifier(
    examples: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 4096,
    dimensions: int = 48,
) -> QualityClassifier:
    """Fit the classifier on the full text of at most `sample_rows` examples labelled 0 or 1.

    The sample is roughly class-balanced. Examples are deduplicated, and those without a label or
    text are dropped. Only 1,024 term weights per sampled text are collected to the driver.
    """
    sample = add_text_features(
        sample_balanced(examples, label_col, sample_rows),
        _pack_term_vectors,
        "terms binary",
        _TEXT_BATCH_SIZE,
    )
    sample = sample.select("draw", "label", "terms").toArrow().sort_by("draw")
    term_vectors = unpack_segments(sample["terms"], np.float32)[0].reshape(
        -1, _NUM_FEATURES
    )
    idf = 1 + np.log(
        (len(term_vectors) + 1) / (np.count_nonzero(term_vectors, axis=0) + 1)
    )
    tfidf = _l2_normalize(term_vectors * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    labels = sample["label"].to_numpy().astype(float)
    return QualityClassifier(
        projection, _l2_normalize(term_vectors @ projection), labels
    )


def score_quality(
    docs: DataFrame, model: QualityClassifier, neighbours: int = 15
) -> DataFrame:
    """Add a `score` from 0 to 1: the similarity-weighted mean label of the nearest neighbours.

    All examples tied with the k-th neighbour are included. A text that is null, empty or dissimilar
    to every example gets the sample's mean label, or 0.5 if there were no examples. Each row is
    scored independently on its full text, so duplicate rows get the same score.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> ColumnArrays:
        return {
            "score": model_broadcast.value.vote(
                model_broadcast.value.embed(texts), neighbours
            )
        }

    return add_text_features(docs, score_batch, "score double", _TEXT_BATCH_SIZE)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text, holding the square roots of its hashed term counts."""
    words = split_words(texts)
    text_indices = words.owners()
    shape_hashes = _hash_word_shapes(texts)

    def count_hashed_terms(
        rows: np.ndarray, hashes: np.ndarray, num_columns: int
    ) -> np.ndarray:
        flat_indices = rows * num_columns + (hashes % np.uint64(num_columns)).astype(
            np.int64
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_columns).reshape(
            -1, num_columns
        )

    def count_repeats(distance: int) -> np.ndarray:
        repeats = np.flatnonzero(words.codes[distance:] == words.codes[:-distance])
        repeats = repeats[text_indices[repeats] == text_indices[repeats + distance]]
        return np.bincount(text_indices[repeats], minlength=len(texts))

    same_text = text_indices[1:] == text_indices[:-1]
    bigram_hashes = combine_hashes(shape_hashes[:-1], shape_hashes[1:])
    counts = [
        count_hashed_terms(
            text_indices, hash_words(words.distinct)[words.codes], _WORD_COLUMNS
        ),
        count_hashed_terms(text_indices, shape_hashes, _SHAPE_COLUMNS),
        count_hashed_terms(
            text_indices[1:][same_text], bigram_hashes[same_text], _PAIR_COLUMNS
        ),
        *map(count_repeats, range(1, _REPEAT_DISTANCES + 1)),
    ]
    return np.sqrt(np.column_stack(counts), dtype=np.float32)


def _hash_word_shapes(texts: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing runs of uppercase, lowercase or digit characters."""
    data, offsets = unpack_segments(texts, np.uint8)
    shape_bytes = np.frombuffer(data.tobytes().translate(_BYTE_SHAPE_TABLE), np.uint8)
    shapes, codes, _ = split_words(
        pack_segments(shape_bytes, offsets).cast(pa.string())
    )
    for char_class in "Xx0":
        shapes = pc.replace_substring_regex(shapes, f"{char_class}+", char_class)
    return hash_words(shapes)[codes]


def _pack_term_vectors(texts: pa.Array) -> ColumnArrays:
    return {
        "terms": pack_segments(
            compute_term_vectors(texts).ravel(),
            np.arange(len(texts) + 1) * _NUM_FEATURES,
        )
    }


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-3)
