"""Simple-8b word-aligned encoding of token ids (Anh and Moffat, 2010).

The top four bits of each 64-bit word select the count and width of the codes in its other 60 bits.
A frequent id is encoded as its index in a lookup table, so it needs few bits. Any other id is
encoded as the escape code 0 and stored in full in a separate array, so it doesn't increase the bit
width of its neighbours. No word spans two blocks, and each block's offsets are stored, so any range
of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from stallbook.llm.batches import lengths_to_offsets

IDS_PER_BLOCK = 1024

# The Simple-8b format: codes per word and bits per code, by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)
_ESCAPE_CODE = 0
_TOO_WIDE = 255


class PackedIds(NamedTuple):
    """Block `b` is `words[word_offsets[b]:word_offsets[b + 1]]`, and likewise for escapes."""

    words: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    escapes: np.ndarray
    table: np.ndarray


def encode(ids: np.ndarray, table_size: int = 1023) -> PackedIds:
    """Encode vocabulary indices, escaping all but the `table_size` most frequent."""
    frequency = np.bincount(ids)
    table = np.argsort(-frequency, kind="stable")[
        : min(table_size, np.count_nonzero(frequency))
    ]
    id_to_code = np.full(len(frequency), _ESCAPE_CODE, np.uint32)
    id_to_code[table] = np.arange(1, len(table) + 1)
    codes = id_to_code[ids]

    starts, selectors = _choose_selectors(np.frexp(id_to_code)[1].astype(np.uint8)[ids])
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for offset in range(count):
            payload |= codes[offset:][group_starts].astype(np.uint64) << np.uint64(
                offset * width
            )
        words[word_indices] |= payload

    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    escaped = np.flatnonzero(codes == _ESCAPE_CODE)
    word_offsets, escape_offsets = (
        np.searchsorted(pos, block_bounds) for pos in (starts, escaped)
    )
    parts = (word_offsets, escape_offsets, ids[escaped], table)
    return PackedIds(words, *(part.astype(np.uint32) for part in parts))


def decode(packed: PackedIds, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the ids in blocks `first_block` to `end_block` (exclusive), by default all blocks."""
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    codes = np.zeros(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = words[word_indices]
        for offset in range(count):
            codes[offset:][group_starts] = payload & np.uint64((1 << width) - 1)
            payload >>= np.uint64(width)
    ids = np.insert(packed.table, _ESCAPE_CODE, 0)[codes]
    escape_slice = slice(
        packed.escape_offsets[first_block], packed.escape_offsets[end_block]
    )
    ids[codes == _ESCAPE_CODE] = packed.escapes[escape_slice]
    return ids


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, code count and bit width for each used selector with a payload."""
    used = np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_COUNTS)) * SELECTOR_BIT_WIDTHS
    )
    return [
        (
            np.flatnonzero(selectors == s),
            int(SELECTOR_COUNTS[s]),
            int(SELECTOR_BIT_WIDTHS[s]),
        )
        for s in used.tolist()
    ]


def _choose_selectors(bit_widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and selector, greedily packing the most codes per word."""
    block_starts = np.arange(0, len(bit_widths), IDS_PER_BLOCK)
    # An oversized sentinel after each block stops words from crossing block boundaries.
    max_widths = np.append(
        np.insert(bit_widths, block_starts[1:], _TOO_WIDE), np.uint8(_TOO_WIDE)
    )
    best_selectors = np.full(len(max_widths), len(SELECTOR_COUNTS), np.uint8)
    window_size = 1
    for count, width in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_BIT_WIDTHS[::-1].tolist(), strict=True
    ):
        if shift := count - window_size:
            max_widths[:-shift] = np.maximum(max_widths[:-shift], max_widths[shift:])
        best_selectors -= max_widths <= width
        window_size = count

    # Advance through all blocks in lockstep, one word at a time.
    is_word_start = np.zeros(len(best_selectors), bool)
    step_sizes = np.append(SELECTOR_COUNTS, 0)
    positions = block_starts + np.arange(len(block_starts))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + step_sizes[best_selectors[positions]]
        positions = positions[best_selectors[positions] < len(SELECTOR_COUNTS)]
    positions = np.flatnonzero(is_word_start)
    return positions - positions // (IDS_PER_BLOCK + 1), best_selectors[positions]
