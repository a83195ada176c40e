"""Score toxicity by matching clauses against a weighted grammar of insults and threats.

The grammar is fixed (see `build_abuse_grammar`). Training learns two things from the labels: which
words and stems are slurs in this corpus, regardless of language, and how to map the weight of a
text's matched clauses to a probability.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.abuse_grammar import WORDS_BY_SYMBOL, Symbol, build_abuse_grammar
from stallbook.llm.batches import (
    ColumnArrays,
    add_text_features,
    map_batches,
    split_batches,
    broadcast_model,
    sanitized_text,
)
from stallbook.llm.transducers import Transducer
from stallbook.llm.words import TokenizedTexts, split_words
from stallbook.storage.scratch import materialize

_STEM_LENGTHS = range(4, 8)
_CLAUSE_TERMINATORS = ".!?;\n"
_OTHER_PUNCTUATION = "".join(
    sorted(set(string.punctuation) - set(_CLAUSE_TERMINATORS + "'\""))
)
_PUNCTUATION_TABLE = bytes.maketrans(
    (_CLAUSE_TERMINATORS + _OTHER_PUNCTUATION).encode(),
    b"." * len(_CLAUSE_TERMINATORS) + b" " * len(_OTHER_PUNCTUATION),
)
_TYPOGRAPHIC_REPLACEMENTS = {"[“”„«»]": '"', "’": "'", "[¡¿…–—‘\xa0]": " "}

# Untrained coefficients: the intercept, then slopes for log total weight and log weight per hundred
# words. Training is regularized towards these to limit overfitting when there are few labels.
_PRIOR_COEFFICIENTS = (-5.0, 3.5, 0.8)
_PRIOR_STRENGTH = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, its lexicon (`entries`, `classes`, `strengths`) and logistic coefficients."""

    grammar: Transducer
    entries: pa.Array
    classes: np.ndarray
    strengths: np.ndarray
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def describe(self, texts: pa.Array) -> ColumnArrays:
        """Compute the columns that `score_toxicity` adds."""
        words = _tokenize_clauses(texts)
        lexicon_indices = pc.coalesce(
            *(
                pc.index_in(form, self.entries)
                for form in _iter_word_forms(words.distinct)
            )
        )
        lexicon_indices = lexicon_indices.fill_null(len(self.entries)).to_numpy()[
            words.codes
        ]
        symbols = np.append(self.classes, np.uint8(Symbol.WORD))[lexicon_indices]

        # Only clauses containing a slur or a violence term can match, so skip all others.
        clause_ends = np.flatnonzero(symbols == Symbol.END)
        trigger_positions = np.flatnonzero(
            (symbols == Symbol.SLUR) | (symbols == Symbol.VIOLENCE)
        )
        is_candidate = (
            np.bincount(
                np.searchsorted(clause_ends, trigger_positions),
                minlength=len(clause_ends),
            )
            > 0
        )
        candidate_positions = np.flatnonzero(
            np.repeat(is_candidate, np.diff(clause_ends, prepend=-1))
        )
        output_symbols, weights = self.grammar.run(symbols[candidate_positions])
        weights *= np.append(self.strengths, 1.0)[lexicon_indices[candidate_positions]]
        weights *= np.isin(output_symbols, (Symbol.INSULT, Symbol.THREAT))

        clause_weights = np.bincount(
            np.searchsorted(clause_ends, candidate_positions), weights, len(clause_ends)
        ).astype(float)
        clause_offsets = np.searchsorted(clause_ends, words.offsets)
        total_weights = np.add.reduceat(clause_weights, clause_offsets[:-1])
        word_counts = np.diff(words.offsets) - np.diff(clause_offsets)
        return {
            "score": _sigmoid(
                _build_features(total_weights, word_counts) @ self.coefficients
            ),
            "matched_clauses": np.add.reduceat(
                clause_weights > 0, clause_offsets[:-1], dtype=np.int64
            ),
            "clause_weight": total_weights,
            "n_words": word_counts,
        }


def build_untrained_model(slurs: Mapping[str, float] | None = None) -> ToxicityModel:
    """Build a model from the built-in lexicon and optional lowercase slurs mapped to strengths.

    A prefix of four to seven letters followed by `*` matches all longer words with that prefix.
    """
    lexicon = {
        slur: (Symbol.SLUR, strength) for slur, strength in (slurs or {}).items()
    }
    for symbol, words in {
        **WORDS_BY_SYMBOL,
        Symbol.END: ".",
        Symbol.QUOTE: '"',
    }.items():
        lexicon |= dict.fromkeys(words.split(), (symbol, 1.0))
    classes, strengths = zip(*lexicon.values(), strict=True)
    return ToxicityModel(
        build_abuse_grammar(),
        pa.array(list(lexicon)),
        np.array(classes, np.uint8),
        np.array(strengths),
    )


def train_toxicity_model(
    examples: DataFrame, label_col: str = "toxic", max_slurs: int = 2000
) -> ToxicityModel:
    """Learn up to `max_slurs` slurs and the logistic coefficients from examples labelled 0 or 1.

    Rows with a null label are ignored, and duplicate rows are each counted. If there are no
    examples, the result is the untrained model.
    """
    examples = examples.filter(F.isnotnull(label_col)).select(
        sanitized_text().alias("text"), F.col(label_col).cast("boolean").alias("toxic")
    )
    model = build_untrained_model(_learn_slurs(examples, max_slurs))
    # Rounding the logs limits the collected result to a few thousand rows for any input size.
    weight_bin, length_bin = (
        F.round(F.log1p(column), 1) for column in ("clause_weight", "n_words")
    )
    bin_counts = (
        score_toxicity(examples, model)
        .groupBy(weight_bin, length_bin, "toxic")
        .count()
        .collect()
    )
    log_weight, log_length, labels, counts = (
        np.array(sorted(bin_counts), float).reshape(-1, 4).T
    )
    features = _build_features(np.expm1(log_weight), np.expm1(log_length))
    return replace(
        model, coefficients=_fit_logistic_regression(features, labels, counts)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and the supporting `matched_clauses`, `clause_weight` and `n_words`.

    A null or empty text gets the same low score as any other text with no matches. Each row is
    scored independently on its full text, so duplicate rows get the same score.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "score double, matched_clauses long, clause_weight double, n_words long"
    return add_text_features(
        docs, lambda texts: model_broadcast.value.describe(texts), schema
    )


def _tokenize_clauses(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and quotation marks, with "." after each clause and text."""
    for pattern, replacement in _TYPOGRAPHIC_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    normalized_texts = [
        text.lower()
        .translate(_PUNCTUATION_TABLE)
        .replace(b".", b" . ")
        .replace(b'"', b' " ')
        + b" ."
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(normalized_texts, pa.binary()).cast(pa.string()))
    lowercased = pc.utf8_lower(words.distinct).dictionary_encode()
    return TokenizedTexts(
        lowercased.dictionary, lowercased.indices.to_numpy()[words.codes], words.offsets
    )


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null unless the word exceeds that length)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 1 << 30, "*")
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnArrays]:
    """Count the toxic and clean texts that contain each word and stem, one chunk at a time."""
    for chunk in split_batches(batches):
        words = _tokenize_clauses(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        doc_keys = words.owners() << 32
        for form in _iter_word_forms(words.distinct):
            encoded = form.dictionary_encode(null_encoding="encode")
            terms = encoded.dictionary
            doc_term_keys = np.sort(doc_keys | encoded.indices.to_numpy()[words.codes])
            doc_term_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0]
            term_label_bins = (
                2 * (doc_term_keys & 0xFFFFFFFF) + is_toxic[doc_term_keys >> 32]
            )
            counts = np.bincount(term_label_bins, minlength=2 * len(terms))
            yield {"entry": terms, "clean": counts[::2], "toxic": counts[1::2]}


def _learn_slurs(
    examples: DataFrame,
    max_slurs: int,
    min_precision: float = 0.85,
    min_llr: float = 6.0,
) -> dict[str, float]:
    """Return strengths for words and stems that occur almost exclusively in toxic texts.

    Significance is measured by the log-likelihood ratio (LLR) against the base rate. Near-duplicates
    of one toxic text make its rare words look predictive too, so a term reaches full strength only
    if it occurs in a large enough fraction of all toxic texts.
    """
    doc_frequencies = materialize(
        map_batches(
            examples,
            _count_document_frequencies,
            "entry string, clean long, toxic long",
        )
        .filter("entry IS NOT NULL")
        .groupBy("entry")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "mentions",
    )
    # Every text contains the "." token, so the maximum toxic count is the number of toxic texts.
    totals = doc_frequencies.agg(F.sum("toxic"), F.sum("clean"), F.max("toxic"))
    toxic_total, clean_total, n_toxic_texts = totals.first()
    if not toxic_total or not clean_total:
        return {}
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = toxic_total / (toxic_total + clean_total)
    precision = (toxic + 0.25) / (toxic + clean + 0.5)
    llr = toxic * F.log(precision / base_rate) + clean * F.log(
        (1 - precision) / (1 - base_rate)
    )
    strength = precision * F.pow(F.least(toxic / (0.01 * n_toxic_texts), F.lit(1.0)), 2)
    slurs = (
        doc_frequencies.filter(
            (precision > max(min_precision, base_rate)) & (llr >= min_llr)
        )
        .orderBy(llr.desc(), "entry")
        .limit(max_slurs)
    )
    return dict(slurs.select("entry", strength).collect())


def _build_features(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    per_hundred_words = 100 * weights / (word_counts + 20)
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(per_hundred_words)]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior, using clipped Newton steps."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(200):
        probabilities = _sigmoid(features @ coefficients)
        penalty_gradient = _PRIOR_STRENGTH * (coefficients - _PRIOR_COEFFICIENTS)
        gradient = features.T @ (counts * (probabilities - labels)) + penalty_gradient
        hessian = (features.T * counts * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(_PRIOR_COEFFICIENTS)), gradient
        )
        coefficients -= step / max(2 * np.linalg.norm(step), 1)
    return tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
