"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by `doc_id`.

A directory holds one `.s8b` file per `doc_id` range and a Parquet table `index` that lists them.
Each task attempt writes to a unique file name, and only attempts that Spark commits are added to
the index, so a lost executor cannot corrupt or duplicate a file.

A file is a sequence of frames of a few megabytes each. A frame contains the magic number, the
length of each array as a 64-bit integer, and then the arrays in `_FRAME_LAYOUT`. All values are
little-endian.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    ColumnArrays,
    map_batches,
    lengths_to_offsets,
    split_batches,
    broadcast_model,
    sanitized_text,
)
from stallbook.llm.simple8b import PackedIds, decode, encode
from stallbook.llm.tokenizing import TextEncoder
from stallbook.storage.location import Location

_FRAME_BYTES = 8 << 20  # Bytes of input text per frame.
_MAGIC = b"S8BIDS01"
_FRAME_LAYOUT = {
    "doc_ids": "<i8",
    "lengths": "<i8",
    "id_is_null": "?",
    "words": "<u8",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "escapes": "<u4",
    "table": "<u4",
}
_INDEX_SCHEMA = "file string, part int, n_tokens long"


class Frame(NamedTuple):
    """A batch of consecutive documents with their token counts and packed token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    id_is_null: np.ndarray
    packed: PackedIds


def write_token_files(docs: DataFrame, output_dir: str, encoder: TextEncoder) -> None:
    """Tokenize each text in full and write the token ids to a directory that has no index yet.

    A null or empty text is encoded as just the end token. Rows with a null `doc_id` sort first.
    Rows with duplicate ids are all written, ordered by a hash of their text. Empty input produces
    an empty index.
    """
    location = Location(docs.sparkSession, output_dir)
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    uri = location.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        # Spark allocates one core per task, but the tokenizer defaults to a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        frames = (
            _encode_frame(chunk, broadcast_encoder.value)
            for chunk in split_batches(batches, "text", _FRAME_BYTES)
        )
        if first_frame := next(frames, None):
            partition_id = TaskContext.get().partitionId()
            file_name = f"part-{partition_id:06}-{uuid4().hex}.s8b"
            fs, path = FileSystem.from_uri(uri)
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                n_tokens = sum(
                    write_frame(sink, frame) for frame in chain([first_frame], frames)
                )
            yield {"file": [file_name], "part": [partition_id], "n_tokens": [n_tokens]}

    sorted_docs = docs.orderBy("doc_id", F.xxhash64("text"))
    texts = sorted_docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    map_batches(texts, write_partition, _INDEX_SCHEMA).write.parquet(
        (location / "index").path
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read a directory of token files into one row per document.

    The columns are `doc_id`, `start`, `n_tokens`, `ids_crc32` and, if `with_ids` is set, `ids`.
    `start` is the total token count of all preceding documents. The checksum is computed over the
    token ids as little-endian 32-bit integers.
    """
    location = Location(spark, input_dir)
    uri = location.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                for frame in read_frames(source):
                    yield _decode_frame(frame, start)
                    start += int(frame.lengths.sum())
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} doesn't hold the ids that the index lists"
                )

    # The index has only one row per file, so a single-partition window is cheap.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet((location / "index").path)
        .withColumn("start", cumulative_tokens - F.col("n_tokens"))
        .repartition(2 * spark.sparkContext.defaultParallelism)
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        index, read_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def write_frame(sink: BinaryIO, frame: Frame) -> int:
    """Append a frame to a file and return its token count."""
    arrays = [frame.doc_ids, frame.lengths, frame.id_is_null, *frame.packed]
    sink.write(_MAGIC + np.array([len(array) for array in arrays], "<u8").tobytes())
    for array, dtype in zip(arrays, _FRAME_LAYOUT.values(), strict=True):
        sink.write(array.astype(dtype, copy=False).tobytes())
    return int(frame.lengths.sum())


def read_frames(source: BinaryIO) -> Iterator[Frame]:
    """Yield the frames of an open file without unpacking their token ids.

    Raises ValueError if the file is truncated or is not a token file.
    """

    def read_array(count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            source.read(count * np.dtype(dtype).itemsize), dtype, count
        )

    while magic := source.read(len(_MAGIC)):
        if magic != _MAGIC:
            raise ValueError("Not a frame of token ids")
        counts = read_array(len(_FRAME_LAYOUT), "<u8").tolist()
        doc_ids, lengths, id_is_null, *packed = map(
            read_array, counts, _FRAME_LAYOUT.values()
        )
        yield Frame(doc_ids, lengths, id_is_null, PackedIds(*packed))


def _encode_frame(docs: pa.RecordBatch, encoder: TextEncoder) -> Frame:
    ids, lengths = encoder.encode(docs["text"])
    id_is_null = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
    return Frame(
        docs["doc_id"].fill_null(0).to_numpy(), lengths, id_is_null, encode(ids)
    )


def _decode_frame(frame: Frame, start: int) -> ColumnArrays:
    ids = decode(frame.packed).astype("<u4", copy=False)
    offsets = lengths_to_offsets(frame.lengths)
    return {
        "doc_id": pa.array(frame.doc_ids, mask=frame.id_is_null),
        "start": start + offsets[:-1],
        "n_tokens": frame.lengths,
        "ids_crc32": [zlib.crc32(ids[begin:end]) for begin, end in pairwise(offsets)],
        "ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
    }
