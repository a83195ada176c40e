"""SimHash fingerprints of word windows, with lookup within a Hamming radius, in Spark SQL.

Each fingerprint bit is the majority vote of the window's word hashes (Charikar, 2002). All 64 bits
are counted in parallel by a tree of bitwise full adders, which compiles to straight-line code.

Lookup uses multi-index hashing, which splits a fingerprint into blocks. Two fingerprints within
the radius differ in at most radius // blocks bits of some block, so indexing every such variant of
every block gives no false negatives (Norouzi, Punjani and Fleet, 2012).
"""

from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With a wider counter, the generated methods would be too large for the JVM to compile.
_COUNTER_BITS = 6
MAX_WINDOW = (1 << _COUNTER_BITS) - 1

_BLOCKS, _BLOCK_BITS = 4, 16


def with_fingerprint(df: DataFrame, hashes_col: str) -> DataFrame:
    """Replace an array of 64-bit hashes, of odd length up to `MAX_WINDOW`, with `fingerprint`."""
    other_cols = [column for column in df.columns if column != hashes_col]
    # Pad missing words with alternating all-zero and all-one hashes, preserving each majority.
    votes = [
        f"coalesce(get({hashes_col}, {n}), {-(n % 2)}L) AS vote_{n}"
        for n in range(MAX_WINDOW)
    ]
    df = _split_codegen_method(df.selectExpr(*other_cols, *votes))
    # Columns in digits[d] have weight 2^d. The top digit is set where over half the votes are set.
    digits = [
        [f"vote_{n}" for n in range(MAX_WINDOW)],
        *[[] for _ in range(_COUNTER_BITS - 1)],
    ]
    num_adders = 0
    while not digits[-1]:
        next_digits, exprs = [[] for _ in digits], []
        for digit, digit_cols in enumerate(digits):
            for inputs in batched(digit_cols, 3):
                if len(inputs) < 3:
                    next_digits[digit] += inputs
                    exprs += inputs
                    continue
                (a, b, c), num_adders = inputs, num_adders + 1
                next_digits[digit].append(f"sum_{num_adders}")
                next_digits[digit + 1].append(f"carry_{num_adders}")
                exprs.append(f"{a} ^ {b} ^ {c} AS sum_{num_adders}")
                exprs.append(f"({a} & {b}) | ({c} & ({a} ^ {b})) AS carry_{num_adders}")
        df, digits = df.selectExpr(*other_cols, *exprs), next_digits
    return df.selectExpr(*other_cols, f"{digits[-1][0]} AS fingerprint")


def index_keys(namespace: Column, radius: int) -> Column:
    """Return the index keys for a `fingerprint`. Keys only match within the same `namespace`."""
    keys = ", ".join(
        f"({_block_key_sql(str(block))} ^ {sum(1 << bit for bit in flipped_bits)})"
        for block in range(_BLOCKS)
        for num_flips in range(radius // _BLOCKS + 1)
        for flipped_bits in combinations(range(_BLOCK_BITS), num_flips)
    )
    return F.transform(
        F.expr(f"array({keys})"), lambda key: _namespace_key(key, namespace)
    )


def with_lookup_keys(df: DataFrame, namespace: Column) -> DataFrame:
    """Explode each row into one row per `fingerprint` block, with that block's lookup `key`."""
    blocks = df.withColumn("block", F.explode(F.lit(list(range(_BLOCKS)))))
    return blocks.withColumn(
        "key", _namespace_key(F.expr(_block_key_sql("block")), namespace)
    ).drop("block")


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Add a no-op explode, since Spark codegen starts a new method at every generator."""
    return df.withColumn("once", F.explode(F.array(F.lit(0)))).drop("once")


def _block_key_sql(block_expr: str) -> str:
    bits = f"shiftright(fingerprint, {block_expr} * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1}"
    return f"(({bits}) | shiftleft({block_expr}, {_BLOCK_BITS}))"


def _namespace_key(key: Column, namespace: Column) -> Column:
    return namespace.cast("long") * (_BLOCKS << _BLOCK_BITS) + key
