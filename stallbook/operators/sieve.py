"""Semi and anti joins that shuffle only those rows of a large table that may have a match.

The right side's keys are broadcast as a Bloom filter of bounded size. The filter has no false
negatives, but its false positive rate grows as it fills, so an exact join follows. The right side
is read several times and should be cheap to recompute.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import semi_join, anti_join
from stallbook.operators.sizing import scans_at_least

_WORTH_SIFTING_BYTES = 1 << 20
# The filter is a table of 64-bit words. Each key sets a few bits in one of them.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4
_MOST_WORDS = 1 << 20


def should_use_bloom_filter(rows: DataFrame) -> bool:
    """Return whether shuffling all rows would cost more than building a Bloom filter."""
    return scans_at_least(rows, _WORTH_SIFTING_BYTES)


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in `rows`, so hashes match across tables."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def bloom_prefilter(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose keys occur in `right`, without shuffling `rows`."""
    if not should_use_bloom_filter(rows):
        return rows
    return rows.join(*_build_bloom_filter(right, key_hash(rows, keys)), "left_semi")


def bloom_semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the same rows as `semi_join`, optimized for when few rows match."""
    return semi_join(bloom_prefilter(rows, right, keys), right, keys)


def bloom_anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the same rows as `anti_join`, optimized for when few rows match."""
    if not should_use_bloom_filter(rows):
        return anti_join(rows, right, keys)
    bloom_filter = _build_bloom_filter(right, key_hash(rows, keys))
    false_positives = anti_join(rows.join(*bloom_filter, "left_semi"), right, keys)
    return rows.join(*bloom_filter, "left_anti").unionByName(false_positives)


def _build_bloom_filter(
    right: DataFrame, hash_expr: Column
) -> tuple[DataFrame, Column]:
    """Return the filter as a broadcast table of words, and the join condition that probes it."""
    num_words = min(right.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = F.pmod(F.shiftright(hash_expr, 6 * _BITS_PER_KEY), num_words)
    bit_offsets = (
        F.shiftright(hash_expr, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = right.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return F.broadcast(words), (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
