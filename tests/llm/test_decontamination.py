"""Test SimHash and its index against plain Python, and detection of injected benchmark items."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stallbook.llm.decontamination import (
    MIN_QUOTE_WORDS,
    WINDOW_SIZES,
    find_contaminated_passages,
    drop_contaminated,
    flag_contaminated,
)
from stallbook.llm.simhash import index_keys, with_fingerprint, with_lookup_keys
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_text,
    build_rows_with_edge_cases,
)
from tests.tables import create_df


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _compute_simhash(hashes: list[int]) -> int:
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return _to_signed_int64(sum(1 << bit for bit in majority_bits))


def _create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows).withColumn(
        "words", F.lit("clash")
    )


def test_fingerprint_is_bitwise_majority_of_window_hashes(spark):
    rng = random.Random(1)
    windows = [
        [_to_signed_int64(rng.getrandbits(64)) for _ in range(size)]
        for size in list(WINDOW_SIZES) * 5
    ]
    df = create_df(spark, "n int, hashes array<long>", list(enumerate(windows)))
    assert collect_sorted_rows(with_fingerprint(df, "hashes")) == list(
        enumerate(map(_compute_simhash, windows))
    )


@pytest.mark.parametrize("radius", [3, 7])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(2)
    evenly_spread_bits = [16 * (n % 4) + n for n in range(radius)]
    pairs = []
    for n, flipped_bits in enumerate(
        [evenly_spread_bits, *(rng.sample(range(64), radius) for _ in range(300))]
    ):
        bits = rng.getrandbits(64)
        pairs.append(
            (
                n,
                _to_signed_int64(bits),
                _to_signed_int64(bits ^ sum(1 << bit for bit in flipped_bits)),
            )
        )
    df = create_df(spark, "n int, fingerprint long, near long", pairs)
    index = df.select("n", F.explode(index_keys(F.lit(5), radius)).alias("key"))
    probes = with_lookup_keys(df.selectExpr("n", "near AS fingerprint"), F.lit(5))
    assert probes.join(index, ["n", "key"]).select("n").distinct().count() == len(pairs)


@pytest.mark.parametrize("max_index_rows", [10**6, 20_000])
def test_finds_items_of_every_length_at_every_offset(spark, max_index_rows):
    rng = random.Random(3)
    items = {
        length: generate_text(rng, length, "bb") for length in [*range(5, 42), 200]
    }
    cases = [(length, offset) for length in items for offset in range(9)]
    texts = [
        f"{generate_text(rng, offset)} {items[length].upper().replace(' ', ',\n')} {generate_text(rng, offset % 2)}"
        for length, offset in cases
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    benchmark = _create_benchmark_df(spark, list(items.items()))
    matches_df = find_contaminated_passages(
        docs, benchmark, max_index_rows=max_index_rows
    )
    expected = [(n, length, 1.0, offset) for n, (length, offset) in enumerate(cases)]
    assert_rows_equal(matches_df.drop("text_hash"), expected)


def test_similarity_is_weighted_jaccard_and_downweights_shared_template(spark):
    rng = random.Random(4)
    template = generate_text(rng, 45, "cc")
    items = [f"{template} {generate_text(rng, 15, 'bb')}" for _ in range(8)]
    texts = [" ".join([*items[0].split()[:-3], "changed", *items[0].split()[-2:]])]
    texts.append(f"{template} {generate_text(rng, 15)}")
    texts.append(" ".join([*items[0].split()[:-7], "changed", *items[0].split()[-6:]]))

    def build_shingles(text: str) -> set:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    item_frequency = Counter(
        shingle for item in items for shingle in build_shingles(item)
    )

    def compute_similarity(passage: str) -> float:
        item_shingles = build_shingles(items[0])
        passage_shingles = build_shingles(passage)
        shared_weight, item_weight = (
            sum(1 / item_frequency[shingle] for shingle in shingles)
            for shingles in (item_shingles & passage_shingles, item_shingles)
        )
        return shared_weight / (item_weight + len(passage_shingles - item_shingles))

    # In the first text, no item shingle follows the edit, so the matched passage ends there.
    end_edit_score = compute_similarity(texts[0].partition(" changed")[0])
    inner_edit_score = compute_similarity(texts[2])
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert_rows_equal(
        flag_contaminated(docs, _create_benchmark_df(spark, list(enumerate(items)))),
        [
            (0, True, 1, 0, end_edit_score),
            (1, False, 0, None, 0.0),
            (2, True, 1, 0, inner_edit_score),
        ],
    )


def test_finds_any_quote_covering_over_half_of_an_item(spark):
    rng = random.Random(6)
    items = {
        length: [f"w{length}x{n}" for n in range(length)]
        for length in range(14, 160, 4)
    }
    texts, expected = [], []
    for length, words in items.items():
        quote_length = max(length // 2 + 1, MIN_QUOTE_WORDS)
        for offset in range(10):
            quote_start = rng.randint(0, length - quote_length)
            quote = " ".join(words[quote_start : quote_start + quote_length])
            expected.append(
                (len(texts), length, (quote_length - 2) / (length - 2), offset)
            )
            texts.append(
                f"{generate_text(rng, offset)} {quote} {generate_text(rng, 100 * (offset % 2))}"
            )
        texts.append(f"{' '.join(words[: length // 2])} {generate_text(rng, 100)}")
    benchmark = _create_benchmark_df(
        spark, [(length, " ".join(words)) for length, words in items.items()]
    )
    matches_df = find_contaminated_passages(
        create_documents_df(spark, list(enumerate(texts))), benchmark
    )
    assert_rows_equal(matches_df.drop("text_hash"), expected)


def test_recall_is_high_with_one_in_fifteen_words_replaced(spark):
    rng = random.Random(7)
    items = [generate_text(rng, length, "bb") for length in range(20, 70)]
    edited_items = [
        replace_random_words(rng, item, len(item.split()) // 15) for item in items * 4
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {edited_item} {generate_text(rng, 20)}"
        for edited_item in edited_items
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    false_negatives_df = drop_contaminated(
        docs, _create_benchmark_df(spark, list(enumerate(items)))
    )
    assert false_negatives_df.count() <= 0.02 * len(texts)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(5)
    item = generate_text(rng, 25, "bb")
    texts = [
        item,
        f"{generate_text(rng, 40_000)} {item}",
        generate_text(rng, 900, "bb"),
    ]
    rows = [*build_rows_with_edge_cases(texts), (None, item)]
    ignored_items = [(9, None), (10, "one"), (None, "")]
    benchmark = _create_benchmark_df(
        spark, [(7, item), (7, item), (8, item), *ignored_items]
    )
    docs = create_documents_df(spark, rows)
    flagged_df = flag_contaminated(docs, benchmark)
    contaminated_result = (True, 2, 7, 1.0)
    clean_result = (False, 0, None, 0.0)
    expected = [
        (n, *(contaminated_result if item in (text or "") else clean_result))
        for n, text in rows
    ]
    assert_rows_equal(flagged_df, expected)

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert_rows_equal(
        clean_df["doc_id", "text"], [row for row in rows if item not in (row[1] or "")]
    )


def test_window_search_uses_codegen_within_jit_method_size_limit(spark, capsys):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(1, "a b c d e")]
    flagged_df = flag_contaminated(
        create_documents_df(no_aqe_session, rows),
        _create_benchmark_df(no_aqe_session, rows),
    )
    flagged_df.explain("codegen")
    codegen_output = capsys.readouterr().out
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", codegen_output)
    assert (
        2000
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < 8000
    )


def test_handles_empty_benchmark_and_empty_documents(spark):
    docs = create_documents_df(spark, [(1, "a b c d e")])
    assert collect_sorted_rows(
        flag_contaminated(docs, _create_benchmark_df(spark, []))
    ) == [(1, False, 0, None, 0)]
    assert (
        collect_sorted_rows(
            flag_contaminated(
                docs.limit(0), _create_benchmark_df(spark, [(1, "a b c d e")])
            )
        )
        == []
    )
