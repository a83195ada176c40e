"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stallbook.llm.batches import lengths_to_offsets, pack_segments, unpack_segments
from stallbook.llm.words import split_words

_WORDS_PER_CALL = 128
# Inserted between words that are encoded in one call, so their ids can be split afterwards.
_WORD_SEPARATOR = "~"


class TextEncoder:
    """Encodes texts without truncation or special tokens, and appends `end_id` to each.

    Set `word_by_word` if the tokenizer discards ASCII whitespace and never uses context across it.
    Each distinct word is then encoded once and up to `remembered_words` words are cached, which
    produces the same ids several times faster.
    """

    def __init__(
        self,
        path: str,
        end_id: int,
        word_by_word: bool = False,
        remembered_words: int = 2_000_000,
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._word_by_word = word_by_word
        self._remembered_words = remembered_words
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids, offsets = (
            self._by_word(texts)
            if self._word_by_word
            else self._each(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text) for text in texts]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, codes, offsets = split_words(texts)
        distinct_words = distinct_words.cast(pa.large_binary())
        # Hash this batch's words and probe with the much larger cache to keep the hash table small.
        batch_indices = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )

        words = self._known_words
        word_ids = self._known_ids
        if len(cache_misses):
            words = pa.concat_arrays([words, distinct_words.take(cache_misses)])
            word_ids = pa.concat_arrays(
                [word_ids, self._new_words(words[-len(cache_misses) :])]
            )
            self._known_words = words[: self._remembered_words]
            self._known_ids = word_ids[: self._remembered_words]
        ids, word_offsets = unpack_segments(
            word_ids.take(cache_indices).take(codes), np.uint32
        )
        return ids, word_offsets[offsets]

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, batching words to amortize tokenizer call overhead."""
        separator_ids = self._ids(_WORD_SEPARATOR)
        all_ids = []
        lengths = []
        for word_batch in batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            ids = self._ids(f" {_WORD_SEPARATOR} ".encode().join(word_batch).decode())
            is_separator = (
                ids == separator_ids[0]
                if len(separator_ids) == 1
                else np.zeros(len(ids), bool)
            )
            bounds = np.concatenate([[-1], np.flatnonzero(is_separator), [len(ids)]])
            if len(bounds) == len(word_batch) + 1:
                ids = ids[~is_separator]
                offsets = bounds - np.arange(len(bounds))
            else:  # The separator occurs in a word or is not a single token.
                ids, offsets = self._each([word.decode() for word in word_batch])
            all_ids.append(ids)
            lengths.append(np.diff(offsets))
        segments = pack_segments(
            np.concatenate(all_ids), lengths_to_offsets(np.concatenate(lengths))
        )
        return segments.cast(pa.large_binary())
