"""Arrow rebatching helpers that keep a task's memory use independent of the input batch size."""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exosift.llm.arrays import counts_to_offsets, find_group_offsets

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 512 * 1024


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a column that contains no nulls to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def list_column_to_numpy(
    batch: pa.RecordBatch, column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(batch[column]).fill_null(0).to_numpy()
    return batch[column].flatten().to_numpy(zero_copy_only=False), counts_to_offsets(
        lengths
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of array rows, delimited by `offsets`, into one binary value."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * row_bytes).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_text_bytes(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of ``text``, excluding their first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        # Add a fixed per-row overhead, since even a short text uses working memory.
        for start, stop in itertools.pairwise(
            find_group_offsets(np.cumsum(sizes + 128) // max_bytes)
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_rows(batches: Batches, rows: int) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into batches of `rows` rows. Only the last batch may be smaller."""
    buffer, num_buffered = [], 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch.slice(0, rows - num_buffered))
            batch = batch.slice(buffer[-1].num_rows)
            num_buffered += buffer[-1].num_rows
            if num_buffered == rows:
                yield pa.concat_batches(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so no group is split. Yield each batch with its group offsets.

    Each group is buffered in memory, so the keys must bound its size.
    """

    def with_offsets(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, find_group_offsets(*(column_to_numpy(batch, key) for key in keys))

    buffer = []
    for batch, offsets in map(with_offsets, filter(len, batches)):
        last_group_start = offsets[-2]
        if last_group_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield with_offsets(
                pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            )
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield with_offsets(pa.concat_batches(buffer))


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by `keys`."""
    for batch, offsets in rebatch_by_group(batches, keys):
        for start, stop in itertools.pairwise(offsets):
            yield batch.slice(start, stop - start)
