"""Text scoring with a hidden Markov language model trained on the corpus itself.

A text is tokenized into its words, with A-Z lowercased, followed by an end token. Hidden states
emit symbols. The most frequent tokens have dedicated symbols; any other word is emitted in two
steps: first a hash bucket based on its prefix and suffix, then the word according to its count
within the bucket. All unseen words in a bucket are treated as a single word.

The model's tables therefore have a fixed size and can be broadcast. The full vocabulary grows with
the corpus and stays in a DataFrame, so counts for rare words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    ColumnArrays,
    map_batches,
    lengths_to_offsets,
    pack_segments,
    split_batches,
    broadcast_model,
    sum_segments,
    unpack_segments,
    sanitized_text,
)
from stallbook.llm.hmm import HiddenMarkovModel
from stallbook.llm.words import TokenizedTexts, split_words
from stallbook.storage.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_TOKEN_BUCKET_BITS = 11
_TOKEN_BUCKETS = 1 << _TOKEN_BUCKET_BITS
_MAX_DEDICATED_SYMBOLS = 16_384
_MIN_COMMON_COUNT = 8
_SMOOTHING = 0.05
_SYMBOL_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class _Lexicon:
    """Common tokens by descending count. `mass` is each symbol's add-one smoothed word count."""

    tokens: pa.Array
    counts: np.ndarray
    mass: np.ndarray
    corpus_tokens: int
    corpus_vocabulary: int

    def encode(self, texts: pa.Array) -> ColumnArrays:
        """Return each text's symbols, the score terms for its common tokens, and its rare words."""
        unique_tokens, codes, offsets = _tokenize(texts)
        rank = (
            pc.index_in(unique_tokens, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        is_common = rank < len(self.tokens)
        has_dedicated_symbol = is_common & (rank < _MAX_DEDICATED_SYMBOLS)
        symbols = np.where(
            has_dedicated_symbol,
            _TOKEN_BUCKETS + rank,
            _hash_token_buckets(unique_tokens),
        ).astype(np.uint16)
        log_counts = np.log10(np.append(self.counts, 0)[rank] + 1.0)
        is_rare = ~is_common[codes]
        return {
            "symbols": pack_segments(symbols[codes], offsets),
            "n_tokens": np.diff(offsets),
            "n_common": sum_segments(~is_rare, offsets),
            "log_common": np.add.reduceat(log_counts[codes], offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[offsets], unique_tokens.take(codes[is_rare])
            ),
        }


def score_texts(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 8,
    iterations: int = 6,
    segment_tokens: int = 512,
    max_common_words: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (the log10 probability under an add-one smoothed unigram model), `score` (the log10
    probability under the hidden Markov model) and its `perplexity`.

    Each Baum-Welch iteration covers all training tokens, in segments of at most `segment_tokens`;
    scoring treats each text as a single sequence. Counts are broadcast only for words that make up
    at least 1 / `max_common_words` of the corpus, which bounds the broadcast size.

    A null or empty text consists of just the end token, and a null `held_out` is treated as false.
    Duplicate rows and null ids are counted and returned like any others. If the training set is
    empty, no token is known and `base_score` is 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitized_text().alias("text"),
    )
    vocabulary = materialize(count_tokens(texts.filter("NOT held_out")), "vocabulary")
    lexicon = _build_lexicon(vocabulary, max_common_words)
    encoded = materialize(_encode(texts, lexicon), "symbols")
    model = HiddenMarkovModel.perturbed(lexicon.mass, n_states, seed)
    for _ in range(iterations):
        model = run_baum_welch_step(
            encoded.filter("NOT held_out"), model, segment_tokens
        )

    rare_token_stats = (
        encoded.select("row", F.explode("rare").alias("token"))
        .join(vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_common") + F.coalesce("log_rare", F.lit(0.0))
    log_total = log10(lexicon.corpus_tokens + lexicon.corpus_vocabulary + 1)
    score = F.col("log_symbols") + log_counts
    return (
        _score_symbols(encoded, model, lexicon.mass)
        .join(rare_token_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(lexicon.corpus_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
        )
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct `token`, its hash bucket (`family`) and `count`, combined map-side."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for chunk in split_batches(batches, max_bytes=16 << 20):
            unique_tokens, codes, _ = _tokenize(chunk["text"])
            yield {
                "token": unique_tokens,
                "family": _hash_token_buckets(unique_tokens),
                "count": np.bincount(codes),
            }

    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = map_batches(
        texts, count_partition, "token string, family int, count long"
    )
    return partial_counts.groupBy("token", "family").agg(F.sum("count").alias("count"))


def run_baum_welch_step(
    sequences: DataFrame, model: HiddenMarkovModel, segment_tokens: int
) -> HiddenMarkovModel:
    """Run one Baum-Welch iteration on 16-bit `symbols`, summing per-partition expected counts."""
    model_broadcast = broadcast_model(sequences.sparkSession, model)
    columns = [f"state_{state}" for state in range(len(model.initial))]
    shape = (1 + len(columns) + len(model.emission), len(columns))

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        counts = np.zeros(shape)
        for chunk in split_batches(batches, "symbols", _SYMBOL_CHUNK_BYTES):
            symbols, offsets = unpack_segments(chunk["symbols"], np.uint16)
            counts += model_broadcast.value.expected_counts(
                symbols, _split_long_sequences(offsets, segment_tokens)
            )
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield {
            "line": row_indices,
            **dict(zip(columns, counts[row_indices].T, strict=True)),
        }

    schema = ", ".join(["line long", *(f"{column} double" for column in columns)])
    totals = (
        map_batches(sequences.select("symbols"), compute_expected_counts, schema)
        .groupBy("line")
        .sum(*columns)
    )
    row_indices, *state_sums = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    model_broadcast.unpersist()
    counts = np.zeros(shape)
    counts[row_indices] = np.column_stack(state_sums)
    return HiddenMarkovModel.from_counts(counts, _SMOOTHING)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    unique_words, codes, offsets = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([unique_words, pa.array([_END_TOKEN], unique_words.type)]),
        np.insert(codes, offsets[1:], len(unique_words)),
        offsets + np.arange(len(offsets)),
    )


def _hash_token_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash each token to a bucket using its first two bytes and its last byte."""
    data, offsets = unpack_segments(tokens, np.uint8)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = offsets[1:] - 1
    hashes = np.zeros(len(tokens), np.uint32)
    for position in (first, np.minimum(first + 1, last), last):
        hashes = (hashes + data[position] * (last >= first)) * np.uint32(0x9E3779B1)
    return (hashes >> np.uint32(32 - _TOKEN_BUCKET_BITS)).astype(np.int32)


def _split_long_sequences(offsets: np.ndarray, max_length: int) -> np.ndarray:
    long_rows = np.flatnonzero(np.diff(offsets) > max_length)
    split_points = [
        np.arange(offsets[row], offsets[row + 1], max_length) for row in long_rows
    ]
    return np.unique(np.concatenate([offsets, *split_points]))


def _build_lexicon(vocabulary: DataFrame, max_common_words: int) -> _Lexicon:
    mass = np.ones(_TOKEN_BUCKETS)
    total_tokens = 0
    vocab_size = 0
    bucket_stats = vocabulary.groupBy("family").agg(F.sum("count"), F.count("*"))
    for bucket, n_tokens, n_distinct in bucket_stats.collect():
        mass[bucket] += n_tokens + n_distinct
        total_tokens = total_tokens + n_tokens
        vocab_size = vocab_size + n_distinct
    common_tokens = (
        vocabulary.filter(
            F.col("count") >= max(total_tokens / max_common_words, _MIN_COMMON_COUNT)
        )
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    counts = common_tokens["count"].to_numpy()
    dedicated_mass = counts[:_MAX_DEDICATED_SYMBOLS] + 1.0
    np.subtract.at(
        mass,
        common_tokens["family"].to_numpy()[:_MAX_DEDICATED_SYMBOLS],
        dedicated_mass,
    )
    mass = np.concatenate([mass, dedicated_mass])
    return _Lexicon(
        common_tokens["token"].combine_chunks(), counts, mass, total_tokens, vocab_size
    )


def _encode(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    lexicon_broadcast = broadcast_model(texts.sparkSession, lexicon)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for chunk in split_batches(batches):
            passthrough = {name: chunk[name] for name in ("doc_id", "held_out")}
            yield {**passthrough, **lexicon_broadcast.value.encode(chunk["text"])}

    schema = (
        "doc_id long, held_out boolean, symbols binary, n_tokens long, n_common long, "
        "log_common double, rare array<string>"
    )
    return map_batches(texts, encode_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _score_symbols(
    encoded: DataFrame, model: HiddenMarkovModel, mass: np.ndarray
) -> DataFrame:
    """Add `log_symbols`, the text's log10 probability excluding the per-token count terms."""
    model_broadcast = broadcast_model(encoded.sparkSession, (model, np.log10(mass)))

    @F.arrow_udf("double")
    def score_sequences(sequences: pa.Array) -> pa.Array:
        (hmm, log_mass), scores = model_broadcast.value, []
        batch = pa.record_batch({"symbols": sequences})
        for chunk in split_batches([batch], "symbols", 2 * _SYMBOL_CHUNK_BYTES):
            symbols, offsets = unpack_segments(chunk["symbols"], np.uint16)
            log_normalizer = np.add.reduceat(log_mass[symbols], offsets[:-1])
            scores.append(hmm.log10_likelihoods(symbols, offsets) - log_normalizer)
        return pa.array(np.concatenate(scores))

    return encoded.withColumn("log_symbols", score_sequences("symbols"))
