"""Find duplicate hash keys in a large collection of mostly unique keys.

Each text has dozens of keys, such as the bands of a signature. The overhead of one Spark row per
key would far exceed the key itself, so keys are shuffled in packed arrays and matched by sorting.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exosift.llm.arrays import combine_hashes, find_group_offsets
from exosift.llm.batches import (
    SLICE_BYTES,
    Batches,
    column_to_numpy,
    flatten_bytes,
    slice_by_text_bytes,
    to_binaries,
    rebatch_by_group,
)
from exosift.llm.frames import repartition_and_sort

# Maps texts to their concatenated unsigned 64-bit keys and the offsets of each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SORTED_AT_ONCE = 1 << 19
_MIN_SLOT_BITS = 9

# A key with more entries than this in one chunk is hot. In its slot, one marker replaces them.
_HOT_KEY_THRESHOLD = 8
_MARKER = np.iinfo(np.int64).min


def find_shared_keys(
    texts_df: DataFrame,
    extract_keys: KeyExtractor,
    expected_key_count: int,
    *,
    within_item: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``key``, ``bucket`` and ``item`` for every item of each key shared by multiple items.

    `texts_df` has a long ``item`` and its ``text``; rows of one item must have the same text. With
    `within_item`, a key repeated within a single item also counts. A bucket identifies a set of
    items, so keys with the same items usually share a bucket. The result may contain duplicate rows.

    Keys are partitioned into slots by their leading bits, and `expected_key_count` determines the
    number of slots. To avoid skew, a key that is hot in a sorted chunk sends only a marker to its
    slot. Its entries need no further matching, so they are salted and routed to another slot.
    """
    slot_bits = max(
        (expected_key_count // _SORTED_AT_ONCE).bit_length(), _MIN_SLOT_BITS
    )

    def iter_chunks(batches: Batches) -> Iterator[np.ndarray]:
        buffer, num_buffered = [], 0
        for batch in slice_by_text_bytes(batches, slice_bytes):
            batch = batch.take(find_group_offsets(column_to_numpy(batch, "item"))[:-1])
            keys, offsets = extract_keys(batch["text"])
            items = np.repeat(column_to_numpy(batch, "item"), np.diff(offsets))
            buffer.append(np.column_stack([keys.view(np.int64), items]))
            num_buffered += len(keys)
            if num_buffered >= _SORTED_AT_ONCE:
                yield np.concatenate(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield np.concatenate(buffer)

    def pack_entries(entries: np.ndarray, salt: int) -> pa.RecordBatch:
        slots = ((entries[:, 0] >> (64 - slot_bits)) ^ salt) % (1 << slot_bits)
        offsets = find_group_offsets(slots)
        return pa.record_batch(
            {"slot": slots[offsets[:-1]], "entries": to_binaries(entries, offsets)}
        )

    def partition_keys(batches: Batches) -> Batches:
        for chunk in map(_sort_by_key, iter_chunks(batches)):
            offsets = find_group_offsets(chunk[:, 0])
            counts = np.diff(offsets)
            is_hot = np.repeat(counts > _HOT_KEY_THRESHOLD, counts)
            hot_entries = chunk.compress(is_hot, axis=0)
            marker_idx = offsets[:-1][counts > _HOT_KEY_THRESHOLD]
            chunk[marker_idx, 1], is_hot[marker_idx] = _MARKER, False
            yield pack_entries(chunk.compress(~is_hot, axis=0), salt=0)
            hot_entries = _sort_by_key(np.concatenate([hot_entries, chunk[marker_idx]]))
            yield pack_entries(hot_entries, salt=int(hot_entries[:, 1].sum()))

    def match_keys(batches: Batches) -> Batches:
        for batch, slot_offsets in rebatch_by_group(batches, ["slot"]):
            data, offsets = flatten_bytes(batch["entries"])
            for slot_data in np.split(data, offsets[slot_offsets[1:-1]]):
                yield _filter_shared_key_entries(
                    slot_data.view(np.int64).reshape(-1, 2), within_item
                )

    # Sorting makes chunk boundaries deterministic across task retries and puts duplicates together.
    sorted_df = texts_df.select("item", "text").sortWithinPartitions("item")
    packed_df = sorted_df.mapInArrow(partition_keys, "slot long, entries binary")
    return repartition_and_sort(packed_df, ["slot"]).mapInArrow(
        match_keys, "key long, bucket long, item long"
    )


def _sort_by_key(entries: np.ndarray) -> np.ndarray:
    return entries.take(np.argsort(entries[:, 0]), axis=0)


def _filter_shared_key_entries(
    entries: np.ndarray, within_item: bool
) -> pa.RecordBatch:
    # Sorting only the keys is several times faster than sorting entries. The low bits of duplicate
    # keys then prefilter the entries down to a few candidates.
    keys, items = entries.T
    sorted_keys = np.sort(keys)
    bitmask = (1 << len(keys).bit_length()) - 1
    is_candidate = np.zeros(bitmask + 1, bool)
    is_candidate[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & bitmask] = True
    candidate_idx = np.flatnonzero(is_candidate[keys & bitmask])
    candidate_idx = candidate_idx[
        np.lexsort((items[candidate_idx], keys[candidate_idx]))
    ]
    occurrences = np.diff(find_group_offsets(keys[candidate_idx]))
    distinct_idx = candidate_idx[
        find_group_offsets(keys[candidate_idx], items[candidate_idx])[:-1]
    ]
    keys = keys[distinct_idx]
    items = items[distinct_idx]

    offsets = find_group_offsets(keys)
    starts = offsets[:-1]
    item_counts = np.diff(offsets)
    set_hashes = np.add.reduceat(combine_hashes(items.view(np.uint64), 1), starts).view(
        np.int64
    )
    buckets = np.repeat(
        np.where(items[starts] == _MARKER, keys[starts], set_hashes), item_counts
    )
    is_shared = np.repeat(
        (occurrences if within_item else item_counts) > 1, item_counts
    ) & (items != _MARKER)
    return pa.record_batch({"key": keys, "bucket": buckets, "item": items}).filter(
        is_shared
    )
