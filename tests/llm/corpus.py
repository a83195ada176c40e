"""Helpers for building small test corpora. All languages, texts and toxic terms are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

SYLLABLES = {
    "aa": "ka lo mi tu ra ne shi wo pa li no ta".split(),
    "bb": "sch ter ung ein ßt ver ach ö keit zu pf ge".split(),
    "cc": "да ни ко ва ст ро ли жу ме ты по чё".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words É\x1cé",
    "12 34 ?!",
    "🍪 \x00 字",
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "score row size label draw key words hash digest shard position copies target weight count "
    "group start item seed accepted lang_pred held_out identity centre a.b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` random words in the given synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def build_rows_with_edge_cases(texts: Iterable[str | None]) -> list[tuple]:
    """Build (id, text) rows, adding edge cases, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, `extra_schema` and columns with conflicting names."""
    docs = create_df(
        spark, ", ".join(filter(None, ["doc_id long, text string", extra_schema])), rows
    )
    conflicting_cols = (
        F.lit("clash").alias(name)
        for name in _CONFLICTING_COLUMNS
        if name not in docs.columns
    )
    return docs.coalesce(3).select("*", *conflicting_cols)
