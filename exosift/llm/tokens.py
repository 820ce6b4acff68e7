"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each word."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from exosift.llm.arrays import counts_to_offsets, concat_ranges
from exosift.llm.batches import flatten_bytes, to_binaries
from exosift.llm.text import hash_spans

# Size limit for an encoder's cached words. Total memory with token ids and hash slots is 8x this.
_MEMORY_BYTES = 12 * 1024 * 1024
_SLOT_BITS = 22
_WORDS_PER_CALL = 256


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges whitespace with the preceding word. Texts are split at
    those boundaries and only cache misses are sent to the tokenizer, which is several times
    faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        if not self._keeps_words_apart():
            return self._encode_whole(texts.fill_null(""))
        data, text_starts = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binaries(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_starts = self._offsets[cache_indices]
        token_counts = (self._offsets[cache_indices + 1] - token_starts)[word_indices]
        token_ids = self._ids[concat_ranges(token_starts[word_indices], token_counts)]
        return (
            token_ids,
            counts_to_offsets(token_counts)[np.searchsorted(boundaries, text_starts)],
        )

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                not (token.lstrip or token.rstrip)
                and all("!" <= c <= "~" for c in token.content)
                for token in added_tokens.values()
            )
        )

    def _forget(self) -> None:
        """Reset the cache to hold only the empty word, with every hash slot pointing to it."""
        self._words = pa.array([b""])
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(2, np.int64)
        self._word_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and caching any misses."""
        if self._words.nbytes > _MEMORY_BYTES:
            self._forget()
        data, starts = flatten_bytes(words)
        slots = hash_spans(data, starts[:-1], np.diff(starts)) >> (64 - _SLOT_BITS)
        cache_indices = self._word_in_slot[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = self._word_in_slot[slots[is_miss]] = len(
            self._words
        ) + np.arange(len(new_words))

        data, starts = flatten_bytes(new_words)
        is_chunk_start = ~_find_word_boundaries(data)[starts]
        is_chunk_start[::_WORDS_PER_CALL] = True
        token_ids, _ = self._encode_whole(
            to_binaries(data, starts[is_chunk_start]).cast(pa.string())
        )
        token_ends = np.searchsorted(
            counts_to_offsets(self._token_bytes[token_ids]), starts[1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + token_ends])
        self._ids = np.concatenate([self._ids, token_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            np.array(encoding.ids, "<u4")
            for text in texts.to_pylist()
            for encoding in self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        token_counts = np.fromiter(map(len, token_ids), int)
        return np.concatenate([np.zeros(0, "<u4"), *token_ids]), counts_to_offsets(
            token_counts
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow non-whitespace.

    In UTF-8, all non-ASCII whitespace begins with one of the bytes C2, E1, E2 and E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary
