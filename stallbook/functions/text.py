"""String column helpers for whitespace, blank values, file names and string arrays."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.columns import ColumnOrName, reusable

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PADDED_PATTERN = rf"(?s)^(?:{WHITESPACE_PATTERN}|.*+(?<={WHITESPACE_PATTERN}))"


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, preserving nulls."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


@reusable
def strip(cell: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, replacing null with ''.

    Checks for padding first, since few values are padded and the check is several times cheaper
    than trimming. This evaluates the input twice, so use `trim` for computed expressions.
    """
    return F.coalesce(
        F.when(F.rlike(cell, F.lit(_PADDED_PATTERN)), trim(cell)), cell, F.lit("")
    )


@reusable
def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


@reusable
def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty, or '' if there is none."""
    return F.coalesce(*map(non_empty, texts[:-1]), texts[-1], F.lit(""))


def full_match_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the whole string, allowing surrounding whitespace."""
    return rf"^{WHITESPACE_PATTERN}*+(?:{pattern}){WHITESPACE_PATTERN}*+\z"


@reusable
def is_blank(cell: ColumnOrName) -> Column:
    """Return whether a value is null, empty or only whitespace."""
    return F.isnull(cell) | F.rlike(cell, F.lit(full_match_pattern("")))


def extract_and_convert(
    text: ColumnOrName, pattern: str, convert: Callable[[Column], Column]
) -> Column:
    """Apply `convert` to the first capture group of `pattern`, or return null if there is no match.

    Passing the match through a lambda evaluates it once, however often `convert` references it.
    It also keeps parsers out of the whole-stage codegen method, which just a few of them would
    push past the JVM's 8 KB limit for JIT compilation.
    """
    return F.get(F.transform(F.regexp_extract_all(text, F.lit(pattern)), convert), 0)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings."""
    return reduce(or_, (F.contains(text, F.lit(substring)) for substring in substrings))


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def join_sorted(texts: ColumnOrName, separator: str) -> Column:
    """Sort a string array in ascending order and join it with `separator`."""
    return F.array_join(F.sort_array(texts), separator)
