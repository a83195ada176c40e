"""Benchmark decontamination of training documents, using only DataFrame functions.

1. Documents are split into overlapping windows sized to the benchmark items, and each window gets
   a SimHash fingerprint. To cover all items with a few sizes, each item uses the largest size in
   `WINDOW_SIZES` that fits within it, allowing for the stride. Items are fingerprinted at every
   offset, so a document that quotes an item always has a window identical to one of the item's.
   A second size, based on half the item's length, does the same for partial and edited copies.
2. Multi-index hashing over bit blocks finds all item fingerprints within the Hamming radius.
3. Each candidate is expanded to the item's full length, trimmed of non-matching words at both
   ends, and verified by exact weighted Jaccard similarity over word shingles. A shingle's weight
   is 1 / the number of items that contain it, which downweights shared templates.

Words are case-insensitive runs of letters and digits. The index is broadcast in bounded-size
shards; documents are only scanned, and only candidate passages are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.simhash import (
    MAX_WINDOW,
    index_keys,
    with_fingerprint,
    with_lookup_keys,
)
from stallbook.operators.joins import look_up, union_all
from stallbook.operators.sizing import broadcast_if_small
from stallbook.storage.scratch import materialize

# Maps each window size to the stride between document windows, both in words.
WINDOW_SIZES = {
    1: 1,
    3: 1,
    5: 1,
    7: 2,
    11: 3,
    15: 4,
    23: 5,
    31: 6,
    39: 7,
    47: 8,
    MAX_WINDOW: 10,
}
# Shorter partial quotes aren't searched for, as that would need a window at almost every word.
MIN_QUOTE_WORDS = 13

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    radius: int = 7,
    shingle_words: int = 3,
    min_item_words: int = 5,
    max_index_rows: int = 1_000_000,
) -> DataFrame:
    """Return the best-matching passage for each document and benchmark item.

    Rows have the document key (`doc_id`, `text_hash`), `item_id`, `similarity` and the 0-based
    `first_word`. A verbatim copy of an item is always found. A verbatim quote of over half an item
    and at least `MIN_QUOTE_WORDS` words always reaches verification, as does an edited copy with a
    window within `radius` bits. Items that are null or shorter than `min_item_words` words are
    ignored because they would match by chance. Duplicate rows count once. An index larger than
    `max_index_rows` is broadcast in shards, with one document scan per shard.
    """
    items = _prepare_benchmark_items(benchmark, shingle_words, max(min_item_words, 1))
    index = _build_benchmark_index(items, radius)
    row_count_by_size = dict(index.groupBy("size").count().collect())
    num_shards = max(-(-sum(row_count_by_size.values()) // max_index_rows), 1)

    tokenized_docs = docs.select("doc_id", _text_hash(), _extract_words())
    windows = with_lookup_keys(
        _explode_document_windows(tokenized_docs, sorted(row_count_by_size)),
        F.col("size"),
    )
    first_word = F.greatest(F.col("start") - F.col("offset"), F.lit(0))
    candidates = union_all(
        windows.join(
            F.broadcast(
                index.filter(f"pmod(lot, {num_shards}) = {shard}").drop("size")
            ),
            "key",
        )
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
            <= radius
        )
        .select(
            *_DOCUMENT_KEY,
            "item",
            first_word.alias("first_word"),
            F.slice("words", first_word + 1, F.col("length")).alias("words"),
        )
        for shard in range(num_shards)
    )
    passages = candidates.groupBy(*_DOCUMENT_KEY, "item", "words").agg(
        F.min("first_word").alias("first_word")
    )
    best_first_word = F.min_by(
        "first_word", F.struct(-F.col("similarity"), "first_word")
    )
    return (
        _with_similarity(passages, items, shingle_words)
        .groupBy(*_DOCUMENT_KEY, "item_id")
        .agg(
            F.max("similarity").alias("similarity"), best_first_word.alias("first_word")
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best `item_id` and `similarity` per row.

    `match_options` are passed to `find_contaminated_passages`. Ties go to the smaller item ID.
    Clean rows, including those with null or empty text, have a null `item_id` and similarity 0.
    Duplicate rows are preserved. If the benchmark is empty, every row is clean.
    """
    matches_per_doc = (
        find_contaminated_passages(docs, benchmark, **match_options)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        look_up(docs.select("doc_id", _text_hash()), matches_per_doc, _DOCUMENT_KEY)
        .fillna(0, ["n_items", "similarity"])
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "similarity"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the rest unchanged."""
    passages = find_contaminated_passages(docs, benchmark, **match_options)
    contaminated_keys = materialize(
        passages.select(*_DOCUMENT_KEY).distinct(), "contaminated"
    )
    keyed_docs = docs.select("doc_id", _text_hash(), F.struct("*").alias("row"))
    return look_up(
        keyed_docs, broadcast_if_small(contaminated_keys), _DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _extract_words() -> Column:
    # Uppercasing also normalizes letters with two lowercase forms, such as ß and ss.
    upper_text = F.upper(F.coalesce("text", F.lit("")))
    return F.regexp_extract_all(upper_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _word_ngrams(n: int) -> Column:
    """Return the n-grams of `words` in order. Fewer than `n` words form a single n-gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, n), " ")
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _fingerprint_windows(windows: DataFrame) -> DataFrame:
    window_hashes = F.slice("hashes", F.col("start") + 1, F.col("size"))
    return with_fingerprint(windows.withColumn("hashes", window_hashes), "hashes")


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, min_words: int
) -> DataFrame:
    """Return deduplicated items with `item_id`, `words` and `weighted` shingles, keyed by `item`."""
    items = (
        benchmark.select("item_id", _extract_words())
        .filter(F.size("words") >= min_words)
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
    )
    shingle = F.explode(F.array_distinct(_word_ngrams(shingle_words))).alias("shingle")
    shingles = items.select("item", "words", shingle)
    weights = shingles.groupBy("shingle").agg(
        (1 / F.count_distinct(F.xxhash64("words"))).alias("weight")
    )
    weighted_shingles = (
        shingles.join(weights, "shingle")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weighted"
            )
        )
    )
    return materialize(items.join(weighted_shingles, "item"), "benchmark-items")


def _window_size(span_words: Column) -> Column:
    """Return the largest size for which any span of `span_words` words contains a full window."""
    return F.greatest(
        *(
            F.when(span_words >= size + stride - 1, size)
            for size, stride in WINDOW_SIZES.items()
        )
    )


def _build_benchmark_index(items: DataFrame, radius: int) -> DataFrame:
    length = F.size("words")
    min_quote_length = F.least(
        length, F.greatest(F.floor(length / 2) + 1, F.lit(MIN_QUOTE_WORDS))
    )
    sizes = F.array_distinct(
        F.array(_window_size(length), _window_size(min_quote_length))
    )
    items_with_sizes = _with_word_hashes(items).select(
        "item", "hashes", length.alias("length"), F.explode(sizes).alias("size")
    )
    windows = items_with_sizes.withColumn(
        "start", F.explode(F.expr("sequence(0, length - size)"))
    )
    entries = _fingerprint_windows(windows).select(
        F.explode(index_keys(F.col("size"), radius)).alias("key"),
        F.col("fingerprint").alias("item_fingerprint"),
        F.col("start").alias("offset"),
        F.hash("item", "start").alias("lot"),
        "item",
        "length",
        "size",
    )
    return materialize(entries, "benchmark-index")


def _explode_document_windows(tokenized_docs: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per window. Codegen passes `words` by reference, so it is not copied."""
    size_stride_sql = ", ".join(
        f"struct({size}, {WINDOW_SIZES[size]})" for size in sizes or [MAX_WINDOW]
    )
    windows = (
        _with_word_hashes(tokenized_docs)
        .selectExpr("*", f"inline(array({size_stride_sql})) AS (size, stride)")
        .filter("size(hashes) >= size")
        .selectExpr("*", "explode(sequence(0, size(hashes) - size, stride)) AS start")
    )
    return _fingerprint_windows(windows)


def _with_trimmed_shingles(passages: DataFrame, shingle_words: int) -> DataFrame:
    """Add the passage's `shingles`, trimming leading and trailing ones that aren't in the item."""

    def count_leading_unmatched(ngrams: Column) -> Column:
        first_shared = F.get(F.array_intersect(ngrams, "weighted.shingle"), 0)
        return F.coalesce(F.array_position(ngrams, first_shared) - 1, F.lit(0)).cast(
            "int"
        )

    ngrams = F.col("runs")
    num_leading = F.col("lead")
    num_trailing = F.col("tail")
    trimmed_ngrams = F.slice(
        ngrams, num_leading + 1, F.size(ngrams) - num_leading - num_trailing
    )
    return (
        passages.withColumn("runs", _word_ngrams(shingle_words))
        .withColumns(
            {
                "lead": count_leading_unmatched(ngrams),
                "tail": count_leading_unmatched(F.reverse(ngrams)),
            }
        )
        .withColumn("shingles", F.array_distinct(trimmed_ngrams))
        .withColumn("first_word", F.col("first_word") + num_leading)
    )


def _with_similarity(
    passages: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the weighted Jaccard `similarity`. Shingles that aren't in the item have weight 1."""

    def sum_weights(column: str) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda acc, entry: acc + entry["weight"])

    shared_shingles = F.filter(
        "weighted", lambda entry: F.array_contains("shingles", entry["shingle"])
    )
    num_unmatched = F.size("shingles") - F.size("shared")
    return (
        passages.join(broadcast_if_small(items.drop("words")), "item")
        .transform(_with_trimmed_shingles, shingle_words)
        .withColumn("shared", shared_shingles)
        .withColumn(
            "similarity",
            sum_weights("shared") / (sum_weights("weighted") + num_unmatched),
        )
    )
