"""Arrow helpers for passing text to NumPy code on executors in bounded-size chunks."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CHUNK_BYTES = 4 << 20
MAX_CHUNK_ROWS = 1 << 14

ColumnArrays = Mapping[str, object]


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def iter_chunk_slices(
    sizes: np.ndarray, max_size: int, max_rows: int = MAX_CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `max_bytes` of `column`, which must not contain nulls."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric segment into one binary value, which Spark handles as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_segments(
    segments: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat `dtype` array and its segment offsets."""
    if isinstance(segments, pa.ChunkedArray):
        segments = segments.combine_chunks()
    if not len(segments):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    segments = segments.cast(pa.large_binary())
    _, byte_offsets, data = segments.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        segments.offset : segments.offset + len(segments) + 1
    ]
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnArrays]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to array-like."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(apply_with_schema, schema)


def map_groups(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    func: Callable[..., ColumnArrays],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group of one DataFrame or cogroup of two. Group size must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(dict(func(*tables)), arrow_schema)

    grouped, *others = (df.groupBy(*keys) for df in dfs)
    if others:
        return grouped.cogroup(*others).applyInArrow(
            lambda left, right: apply_with_schema(left, right), schema
        )
    return grouped.applyInArrow(lambda table: apply_with_schema(table), schema)


def add_text_features(
    docs: DataFrame,
    feature_fn: Callable[[pa.Array], ColumnArrays],
    schema: str,
    max_rows: int = MAX_CHUNK_ROWS,
) -> DataFrame:
    """Add the columns that `feature_fn` computes from `text`. Only `text` is sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def features_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(
            pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES, max_rows
        )
        batches = [
            pa.RecordBatch.from_pydict(dict(feature_fn(texts[chunk])), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    features = features_udf(sanitized_text())
    return docs.withColumns({name: features[name] for name in spark_schema.names})


class _PickleByValue:
    """Wrapper that uses cloudpickle to serialize a value's code, which a plain broadcast omits."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all of its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
