"""Build shingle sets for a corpus's distinct texts, ranked by ascending document frequency.

A similarity join is cheap only if it starts from rare shingles, but one row per shingle would be
many times the size of the corpus. Instead, texts are hash-partitioned into text buckets (`shelf`)
of a few megabytes, and shingle hashes into the same number of count partitions (`ledger`). Each
bucket sends each count partition one packed list of partial counts, four bytes per distinct
shingle, and receives one byte per shingle: its log-scaled document frequency in the whole corpus.
A bucket emits each shingle only once, however frequent it is.

Counts are keyed on a truncated hash. Collisions can overestimate a count, which costs a little
extra work downstream, but a count of one guarantees that no other text contains the shingle.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    ColumnArrays,
    map_batches,
    map_groups,
    lengths_to_offsets,
    pack_segments,
    sum_segments,
    unpack_segments,
    sanitized_text,
)
from stallbook.llm.words import combine_hashes, hash_words, split_words

# A count entry packs a 24-bit hash and an 8-bit count. The hash width suits buckets of this size.
TEXT_BUCKET_BYTES = 4 << 20
_HASH_BITS = np.uint64(24)
_COUNT_BITS = np.uint64(8)
_MAX_COUNT = 255
_FREQUENCY_BINS_PER_DOUBLING = 8
_NUM_LOCALITY_KEYS = 8

_PACKED_TEXT_SCHEMA = "digest string, first_id long, copies long, packed binary"
_COUNT_MESSAGE_SCHEMA = "shelf int, ledger int, lines binary"
_SHINGLE_SET_SCHEMA = (
    "digest string, first_id long, copies long, n_shingles long, "
    "shared binary, rarest array<long>, affinities array<long>, typicality long"
)


def text_digest() -> Column:
    """Return the SHA-224 digest that identifies a text. Null text is treated as empty."""
    return F.sha2(sanitized_text(), 224).alias("digest")


def min_overlap(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum number of shingles a set must share with another to meet `threshold`."""
    return -(-size * threshold.numerator // threshold.denominator)


def build_ranked_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    bucket_bytes: int = TEXT_BUCKET_BYTES,
) -> DataFrame:
    """Return each distinct text's `digest`, minimum id `first_id`, `copies` and `n_shingles`.

    The remaining columns are null if a text has too many unique shingles to match any other:

    - `shared`: the sorted hashes that may also occur in other texts.
    - `rarest`: the prefix-filter hashes. Any similar text has one of them in its own prefix.
    - `affinities`: locality keys. Similar texts tend to share the first key, unless an edit
      promotes a later one.
    - `typicality`: a score that tends to be highest for the least edited of near-duplicates.
    """
    corpus_bytes = (
        docs.agg(F.sum(F.octet_length(sanitized_text()) + 100)).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(-(-corpus_bytes // bucket_bytes), parallelism)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), text_digest()
    )
    bucketed = map_batches(
        texts, _deduplicate_and_compress, _PACKED_TEXT_SCHEMA
    ).withColumn("shelf", F.pmod(F.xxhash64("digest"), F.lit(num_buckets)).cast("int"))
    shingle_kwargs = {"shingle_words": shingle_words, "ledgers": num_buckets}
    counts = map_groups(
        [bucketed],
        ["shelf"],
        partial(_emit_partial_counts, **shingle_kwargs),
        _COUNT_MESSAGE_SCHEMA,
    )
    freq_bins = map_groups(
        [counts], ["ledger"], _bin_document_frequencies, _COUNT_MESSAGE_SCHEMA
    )
    rank_bucket = partial(_rank_shingles, **shingle_kwargs, threshold=threshold)
    return map_groups(
        [bucketed, freq_bins], ["shelf"], rank_bucket, _SHINGLE_SET_SCHEMA
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text's single shingle needs no special case.
    pad_indices = np.repeat(words.offsets[1:], shingle_words)
    padded = np.insert(hash_words(words.distinct)[words.codes], pad_indices, 0)
    ngram_hashes = padded
    for shift in range(1, shingle_words):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], padded[shift:])

    starts = words.offsets[:-1] + shingle_words * np.arange(len(lengths))
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    spans = zip(starts.tolist(), (starts + counts).tolist(), strict=True)
    hashes = np.concatenate([np.sort(ngram_hashes[start:end]) for start, end in spans])
    offsets = lengths_to_offsets(counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def _merge_duplicates(table: pa.Table, payload_col: str) -> pa.Table:
    """Aggregate to one row per digest, sorted by digest."""
    merged = (
        table.append_column("row", [np.arange(table.num_rows)])
        .group_by("digest", use_threads=False)
        .aggregate([("first_id", "min"), ("copies", "sum"), ("row", "min")])
        .sort_by("digest")
    )
    columns = [merged[name] for name in ("digest", "first_id_min", "copies_sum")]
    return pa.table(
        [*columns, table[payload_col].take(merged["row_min"])],
        ["digest", "first_id", "copies", payload_col],
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnArrays]:
    """Deduplicate each batch before the shuffle, and compress texts better than its codec would."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        table = pa.table(batch.columns, ["first_id", "text", "digest"])
        merged = _merge_duplicates(
            table.append_column("copies", [np.ones(len(table), int)]), "text"
        )
        compressed = [
            compress(text) for text in merged["text"].cast(pa.binary()).to_pylist()
        ]
        yield {**merged.drop_columns("text").to_pydict(), "packed": compressed}


def _unpack_text_bucket(
    shelf: pa.Table, shingle_words: int, ledgers: int
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct texts, their shingle hashes and offsets, and each hash's count key.

    A count key combines the count partition id with the truncated hash.
    """
    shelf = _merge_duplicates(shelf, "packed")
    texts = map(zstandard.ZstdDecompressor().decompress, shelf["packed"].to_pylist())
    hashes, offsets = hash_shingles(
        pa.array(texts, pa.binary()).cast(pa.string()), shingle_words
    )
    partition_ids = ((hashes >> np.uint64(32)) * np.uint64(ledgers)) >> np.uint64(32)
    return (
        shelf,
        hashes,
        offsets,
        partition_ids << _HASH_BITS | hashes & np.uint64((1 << _HASH_BITS) - 1),
    )


def _emit_partial_counts(
    shelf: pa.Table, shingle_words: int, ledgers: int
) -> ColumnArrays:
    *_, count_keys = _unpack_text_bucket(shelf, shingle_words, ledgers)
    count_keys, counts = np.unique(count_keys, return_counts=True)
    partition_ids, starts = np.unique(count_keys >> _HASH_BITS, return_index=True)
    packed = (count_keys << _COUNT_BITS).astype(np.uint32)
    packed |= np.minimum(counts, _MAX_COUNT).astype(np.uint32)
    return {
        "shelf": np.full(len(partition_ids), shelf["shelf"][0].as_py()),
        "ledger": partition_ids,
        "lines": pack_segments(packed, np.append(starts, len(count_keys))),
    }


def _bin_document_frequencies(reports: pa.Table) -> ColumnArrays:
    """Sum partial counts and return each entry's bin: 0 for one text, plus 8 per doubling."""
    packed, offsets = unpack_segments(reports["lines"], np.uint32)
    _, key_indices = np.unique(packed >> _COUNT_BITS, return_inverse=True)
    doc_freqs = np.bincount(key_indices, packed & _MAX_COUNT)
    freq_bins = np.minimum(
        _FREQUENCY_BINS_PER_DOUBLING * np.log2(doc_freqs), 255
    ).astype(np.uint8)
    replies = pack_segments(freq_bins[key_indices], offsets)
    return {"shelf": reports["shelf"], "ledger": reports["ledger"], "lines": replies}


def _rank_shingles(
    shelf: pa.Table,
    replies: pa.Table,
    shingle_words: int,
    ledgers: int,
    threshold: Fraction,
) -> ColumnArrays:
    shelf, hashes, offsets, count_keys = _unpack_text_bucket(
        shelf, shingle_words, ledgers
    )
    bins_by_key, _ = unpack_segments(replies.sort_by("ledger")["lines"], np.uint8)
    freq_bins = bins_by_key[np.unique(count_keys, return_inverse=True)[1]]

    sizes = np.diff(offsets)
    num_unique = sum_segments(freq_bins == 0, offsets)
    # Prefix filter: similar sets overlap within this many of their rarest shingles (Bayardo et al., 2007).
    prefix_lengths = np.minimum(sizes - min_overlap(sizes, threshold) + 1, sizes)
    shared, rarest, locality_keys, typicality = ([None] * len(sizes) for _ in range(4))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if num_unique[row] < prefix_lengths[row]:
            shared_indices = start + np.flatnonzero(freq_bins[start:end])
            by_freq = shared_indices[
                np.argsort(freq_bins[shared_indices], kind="stable")
            ]
            shared[row] = hashes[shared_indices].tobytes()
            rarest[row] = hashes[by_freq[: prefix_lengths[row] - num_unique[row]]].view(
                np.int64
            )
            # A MinHash over shingles of near-median frequency ignores both boilerplate and edits.
            distance = np.abs(
                freq_bins[shared_indices].astype(int)
                - freq_bins[by_freq[len(shared_indices) // 2]]
            )
            typical_indices = shared_indices[distance < _FREQUENCY_BINS_PER_DOUBLING]
            locality_keys[row] = hashes[typical_indices[:_NUM_LOCALITY_KEYS]].view(
                np.int64
            )
            typicality[row] = 2 * len(typical_indices) - sizes[row]
    return {
        **{name: shelf[name] for name in ("digest", "first_id", "copies")},
        "n_shingles": sizes,
        "shared": shared,
        "rarest": rarest,
        "affinities": locality_keys,
        "typicality": typicality,
    }
