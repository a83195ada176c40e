"""Fuzzy string joins by edit distance, without a cross join.

Both sides get blocking keys such that any two strings within the maximum distance share a key.
The equi-join on those keys therefore misses no match, and the exact distance is then computed on
the full strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Deletion variants are the most selective keys for short strings, but their count grows
# polynomially with the length.
_SHORT_TEXT_LENGTH = 20


def edit_distance_join(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct row pairs within `max_distance` edits and their Levenshtein `distance`."""
    probe = F.col(left_column)
    target = F.col(right_column)
    empty_array = F.array().cast("array<string>")
    right_keys = F.when(
        F.length(target) <= _SHORT_TEXT_LENGTH, _deletion_variants(target, max_distance)
    ).otherwise(_segment_substrings(target, F.length(target), max_distance, slack=0))
    candidate_lengths = F.sequence(
        F.length(probe) - max_distance, F.length(probe) + max_distance
    )
    left_keys = F.concat(
        F.when(
            F.length(probe) <= _SHORT_TEXT_LENGTH + max_distance,
            _deletion_variants(probe, max_distance),
        ).otherwise(empty_array),
        _flat_map(
            F.filter(candidate_lengths, lambda length: length > _SHORT_TEXT_LENGTH),
            lambda length: _segment_substrings(
                probe, length, max_distance, slack=max_distance
            ),
        ),
    )
    return (
        left.withColumn("_key", F.explode(F.array_distinct(left_keys)))
        .join(right.withColumn("_key", F.explode(right_keys)), "_key")
        .withColumn("distance", F.levenshtein(probe, target, max_distance))
        .filter("distance >= 0")
        .drop("_key")
        .distinct()
    )


def _flat_map(values: Column, func) -> Column:
    return F.flatten(F.transform(values, func))


def _deletion_variants(text: Column, max_edits: int) -> Column:
    """Return all variants of `text` with up to `max_edits` characters deleted.

    Any two strings within that edit distance share at least one variant.
    """

    def delete_at_most_one_char(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions,
            lambda position: F.overlay(variant, F.lit(""), position, F.lit(1)),
        )

    variants = F.array(text)
    for _ in range(max_edits):
        variants = F.array_distinct(_flat_map(variants, delete_at_most_one_char))
    return variants


def _segment_substrings(
    text: Column, length: Column, max_edits: int, slack: int
) -> Column:
    """Return the substrings of `text` at each segment offset, shifted by up to `slack` characters.

    The offsets split a string of the given `length` into `max_edits + 1` segments. Applying up to
    `max_edits` edits leaves at least one segment intact and shifts it by at most `max_edits`.
    """
    segment_length = F.floor(length / (max_edits + 1)).cast("int")
    return F.array(
        *(
            text.substr(segment_length * segment_index + (1 + shift), segment_length)
            for segment_index in range(max_edits + 1)
            for shift in range(-slack, slack + 1)
            if segment_index or shift >= 0
        )
    )
