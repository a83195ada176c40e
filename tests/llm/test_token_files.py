"""Tests that packed token IDs round-trip and match the tokenizer library's output."""

import io
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm.simple8b import IDS_PER_BLOCK, SELECTOR_COUNTS, decode, encode
from stallbook.llm.token_files import (
    Frame,
    read_frames,
    read_token_files,
    write_frame,
    write_token_files,
)
from stallbook.llm.tokenizing import TextEncoder
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    build_rows_with_edge_cases,
)

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
WORD_ENCODER = TextEncoder(
    TOKENIZER_PATH, end_id=1, word_by_word=True, remembered_words=50
)
FULL_TEXT_ENCODER = TextEncoder(TOKENIZER_PATH, end_id=1)


def _ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 17), st.integers(1, 1500)), max_size=6),
    st.sampled_from([0, 3, 1023, 1 << 20]),
)
def test_ids_round_trip_in_full_and_per_block(runs, table_size):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(1 << bits, size=n) for bits, n in runs)]
    ).astype("u4")
    packed = encode(ids, table_size)
    assert decode(packed).tolist() == ids.tolist()
    for block, start in enumerate(range(0, len(ids), IDS_PER_BLOCK)):
        assert (
            decode(packed, block, block + 1).tolist()
            == ids[start:][:IDS_PER_BLOCK].tolist()
        )


def test_encode_packs_max_codes_per_word_and_escapes_rare_ids():
    packed = encode(
        np.array([7] * 59 + [49_000] + [7, 8, 9] * 10, np.uint32), table_size=3
    )
    assert SELECTOR_COUNTS[packed.words >> np.uint64(60)].tolist() == [60, 30]
    assert packed.words[0] == (2 << 60) | (1 << 59) - 1
    assert (packed.table.tolist(), packed.escapes.tolist()) == ([7, 8, 9], [49_000])


_TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0~'sΣİé7字🍪\x00.",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]
_TEXT_STRATEGY = st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text()


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(_TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_and_full_text_encoding_match_tokenizer(texts):
    for encoder in (WORD_ENCODER, FULL_TEXT_ENCODER):
        ids, lengths = encoder.encode(pa.array(texts))
        assert ids.tolist() == [token for text in texts for token in _ids(text)]
        assert lengths.tolist() == [len(_ids(text)) for text in texts]


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    rng = random.Random(1)
    rows = build_rows_with_edge_cases(
        generate_text(rng, length) for length in [*range(200), 40_000]
    )
    rng.shuffle(rows)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    output_dir = tmp_path / "token ids é"
    write_token_files(
        create_documents_df(session, rows),
        str(output_dir),
        TextEncoder(TOKENIZER_PATH, 1, True),
    )
    assert len(list(output_dir.glob("*.s8b"))) > 1
    (output_dir / "part-000000-lost.s8b").write_bytes(
        b"what a lost executor left behind"
    )

    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in stored],
        [(doc_id, _ids(text)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    offset = 0
    for row in stored:
        assert row[1:4] == (offset, len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        offset += len(row.ids)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), TextEncoder(TOKENIZER_PATH, 1)
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []


def test_read_frames_rejects_truncated_or_unrecognized_files():
    buffer = io.BytesIO()
    write_frame(
        buffer, Frame(*map(np.array, ([5], [2], [False])), encode(np.array([3, 1])))
    )
    for content in (buffer.getvalue()[:-1], b"something else"):
        with pytest.raises(ValueError):
            list(read_frames(io.BytesIO(content)))
