"""Vectorised splitting and 64-bit hashing of words, characters and n-grams, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exosift.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix,
    counts_to_offsets,
    concat_ranges,
)
from exosift.llm.batches import flatten_bytes

WHITE_SPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of a single UTF-8 byte array.

    Text ``i`` begins at byte ``text_starts[i]`` and contains words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> "Words":
        """Split texts on runs of the given ASCII characters. A null text has no words."""
        data, text_starts = flatten_bytes(texts)
        data = np.insert(data, text_starts[1:], ord(separators[0]))
        text_starts = text_starts + np.arange(len(text_starts))
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            b"\0" + data.tobytes().translate(word_byte_table), bool
        )
        starts, ends = (
            np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of every word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of a byte array, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            remaining,
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ),
    )
    return hashes


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and the per-text offsets."""
    utf32_bytes = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), counts_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` entries along the last axis."""
    window_count = max(values.shape[-1] - width + 1, 0)
    hashes = values[..., :window_count].astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[..., shift : shift + window_count]
    return mix(hashes)


def hash_shingles(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each segment of a ragged array, and return them with their offsets.

    A segment shorter than `width`, even an empty one, is padded to produce one shingle.
    """
    lengths = np.diff(offsets)
    pad_lengths = np.maximum(width - lengths, 0)
    if pad_lengths.any():
        values = np.insert(
            values, np.repeat(offsets[1:], pad_lengths), np.iinfo(values.dtype).max
        )
        lengths = lengths + pad_lengths
    hashes = hash_windows(values.astype(np.uint64, copy=False), width)
    within_segment = np.ones(len(hashes), bool)
    within_segment[np.cumsum(lengths)[:-1, None] - np.arange(1, width)] = False
    return hashes[within_segment], counts_to_offsets(lengths - width + 1)
