"""Remove long duplicate passages using a sparse suffix array.

A *window* is any `min_words` consecutive words of a document. A word is removed if it lies in a
window that also occurs earlier in the corpus, so the first occurrence of a passage is kept.

A window's *minimiser* is the position of its smallest seed hash, which depends only on content.
Identical windows have the same minimiser, so only the suffixes at minimisers need sorting, about
one in eighteen. Suffix matches are extended in both directions to their window boundaries, and
the overlapping matches of a long passage are then merged into one span.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.arrays import combine_hashes, concat_ranges, find_group_offsets
from exosift.llm.batches import (
    Batches,
    column_to_numpy,
    list_column_to_numpy,
    flatten_bytes,
    rebatch_by_rows,
    slice_by_text_bytes,
    to_binaries,
)
from exosift.llm.collisions import find_shared_keys
from exosift.llm.frames import (
    document_key,
    estimate_text_bytes,
    stage,
    stage_and_clean_shuffle,
    unpack_row,
    sanitize_text,
    pack_row,
)
from exosift.llm.text import Words, hash_windows

SUFFIXES_PER_BLOCK = 16_384

_DOCUMENT_KEY_COLUMNS = ["doc_key", "text_key"]
_BYTES_PER_WORD = 5
_SUFFIX_SCHEMA = (
    "seed long, after binary, before binary, doc_key long, text_key long, position long, "
    "least_before long, most_before long"
)
_SPAN_SCHEMA = "doc_key long, text_key long, start long, end long, window long"
_SPAN_TYPE = pa.struct({"first_word": pa.int64(), "words": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


class _Anchors(NamedTuple):
    """Minimisers, each with its minimum and maximum word offset in the windows that select it."""

    texts: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    least_before: np.ndarray
    most_before: np.ndarray


@dataclass(frozen=True)
class SparseSuffixIndex:
    """Finds all duplicate passages of at least `min_words` words, using `seed_words`-word seeds."""

    min_words: int = 50
    seed_words: int = 16
    block_rows: int = SUFFIXES_PER_BLOCK

    def __post_init__(self):
        if not 0 < self.seed_words < self.min_words:
            raise ValueError("seed_words must lie strictly between 0 and min_words")

    @property
    def reach(self) -> int:
        """The number of words in a window that lie outside its seed."""
        return self.min_words - self.seed_words

    def seeds(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed hashes at the minimisers of each text, and their offsets."""
        words = Words.of(texts)
        anchors = self._anchors(words.hashes(), words.offsets)
        return anchors.seeds, np.searchsorted(anchors.texts, np.arange(len(texts) + 1))

    def _anchors(self, word_hashes: np.ndarray, offsets: np.ndarray) -> _Anchors:
        seeds = hash_windows(word_hashes, self.seed_words)
        # Pack the position into the low 32 bits so each minimum also gives its leftmost index.
        rolling_min = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.min_words + 1, 0)
        )
        minimisers = (rolling_min[starts] & 0xFFFFFFFF).view(np.int64)
        run_offsets = find_group_offsets(minimisers)
        positions = minimisers[run_offsets[:-1]]
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        left_bounds = (
            positions - starts[run_offsets[1:] - 1],
            positions - starts[run_offsets[:-1]],
        )
        return _Anchors(text_indices, positions, seeds[positions], *left_bounds)

    def suffixes(self, batches: Batches) -> Batches:
        """Yield the suffixes at the minimisers whose seed is among a document's shared ``seeds``.

        ``after`` and ``before`` hold 32-bit hashes of the words around the seed, nearest first,
        up to the boundaries of the suffix's windows.
        """
        for batch in slice_by_text_bytes(batches):
            words = Words.of(batch["text"])
            word_hashes = words.hashes()
            anchors = self._anchors(word_hashes, words.offsets)
            shared_seeds, _ = list_column_to_numpy(batch, "seeds")
            shared_indices = np.flatnonzero(
                np.isin(anchors.seeds.view(np.int64), shared_seeds)
            )
            padded = np.pad(word_hashes.astype(np.uint32), self.reach)
            context_by_end = sliding_window_view(padded, self.reach)
            for chunk_start in range(0, len(shared_indices), self.block_rows):
                chunk_indices = shared_indices[
                    chunk_start : chunk_start + self.block_rows
                ]
                chunk = _Anchors(*(field[chunk_indices] for field in anchors))
                distances = np.arange(self.reach)
                row_offsets = np.arange(len(chunk.words) + 1)
                after = context_by_end[chunk.words + self.min_words]
                after *= distances < self.reach - chunk.least_before[:, None]
                before = context_by_end[chunk.words, ::-1] * (
                    distances < chunk.most_before[:, None]
                )
                yield pa.record_batch(
                    {
                        "seed": chunk.seeds.view(np.int64),
                        "after": to_binaries(after, row_offsets),
                        "before": to_binaries(before, row_offsets),
                        **{
                            name: column_to_numpy(batch, name)[chunk.texts]
                            for name in _DOCUMENT_KEY_COLUMNS
                        },
                        "position": chunk.words - words.offsets[chunk.texts],
                        "least_before": chunk.least_before,
                        "most_before": chunk.most_before,
                    }
                )

    def matches(self, batches: Batches) -> Batches:
        """Yield the spans that duplicate an earlier span in the same block of sorted suffixes.

        A block's first and last seed may also occur in other blocks. Their windows with no earlier
        match in this block are also yielded, with a hash in ``window`` for cross-block matching.
        """
        for block in rebatch_by_rows(batches, self.block_rows):
            yield from self._match_block(block)

    def _match_block(self, block: pa.RecordBatch) -> Batches:
        seeds = column_to_numpy(block, "seed")
        after = self._context(block, "after")
        lcp_lengths = np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(
            axis=1
        )
        lcp_lengths = np.append(-1, np.where(seeds[1:] == seeds[:-1], lcp_lengths, -1))
        is_boundary = (seeds == seeds[0]) | (seeds == seeds[-1])

        sort_keys = [*_DOCUMENT_KEY_COLUMNS, "position"]
        order = np.lexsort(
            [column_to_numpy(block, name) for name in reversed(sort_keys)]
        )
        order = order[
            find_group_offsets(
                *(column_to_numpy(block, name)[order] for name in sort_keys)
            )[:-1]
        ]
        block, after, is_boundary = block.take(order), after[order], is_boundary[order]
        before = self._context(block, "before")
        positions = column_to_numpy(block, "position")
        min_left = column_to_numpy(block, "least_before")
        max_left = column_to_numpy(block, "most_before")

        left_hashes = column_to_numpy(block, "seed").view(np.uint64)
        starts, ends = positions.copy(), positions.copy()
        for left_len in range(self.reach + 1):
            # Suffixes share this window if they are in the same sorted run with a sufficient
            # longest common prefix (LCP), and also match on the `left_len` words before the seed.
            rows = np.flatnonzero((min_left <= left_len) & (left_len <= max_left))
            run_ids = np.cumsum(lcp_lengths < self.reach - left_len)[order[rows]]
            first_indices = np.unique(
                combine_hashes(left_hashes[rows], run_ids), return_index=True
            )[1]
            duplicates = np.delete(rows, first_indices)
            starts[duplicates] = positions[duplicates] - left_len
            ends[duplicates] = np.maximum(
                ends[duplicates], starts[duplicates] + self.min_words
            )

            unresolved = rows[first_indices][is_boundary[rows[first_indices]]]
            content = np.column_stack(
                [left_hashes[unresolved], after[unresolved, : self.reach - left_len]]
            )
            window_hashes = hash_windows(content, content.shape[1])[:, 0].view(np.int64)
            window_starts = positions[unresolved] - left_len
            yield _build_span_batch(
                block,
                unresolved,
                window_starts,
                window_starts + self.min_words,
                pa.array(window_hashes),
            )
            if left_len < self.reach:
                left_hashes = combine_hashes(left_hashes, before[:, left_len])
        rows = np.flatnonzero(ends > starts)
        yield _build_span_batch(
            block, rows, starts[rows], ends[rows], pa.nulls(len(rows), pa.int64())
        )

    def _context(self, block: pa.RecordBatch, side: str) -> np.ndarray:
        return flatten_bytes(block[side])[0].view(np.uint32).reshape(-1, self.reach)


def _build_span_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window_hashes: pa.Array,
) -> pa.RecordBatch:
    document_keys = {
        name: column_to_numpy(block, name)[rows] for name in _DOCUMENT_KEY_COLUMNS
    }
    return pa.record_batch(
        {**document_keys, "start": starts, "end": ends, "window": window_hashes}
    )


def find_duplicate_spans(
    docs: DataFrame, index: SparseSuffixIndex = SparseSuffixIndex()
) -> DataFrame:
    """Return ``doc_key``, ``text_key`` and word ranges ``start``, ``end`` that repeat earlier text.

    The ranges may overlap. A suffix with a unique seed cannot match any other, so it is filtered
    out before the sort. The range partitioning key includes the position, which avoids skew even
    when a passage occurs in most documents.
    """
    keyed = docs.select(*document_key(), sanitize_text()).withColumn(
        "item", F.xxhash64(*_DOCUMENT_KEY_COLUMNS)
    )
    estimated_words = estimate_text_bytes(docs) // _BYTES_PER_WORD
    shared_seeds = find_shared_keys(
        keyed, index.seeds, 2 * estimated_words // (index.reach + 2), within_item=True
    )
    shared_seeds = stage(
        shared_seeds.groupBy("item").agg(F.collect_set("key").alias("seeds")), "seeds"
    )
    suffixes = keyed.join(shared_seeds, "item").mapInArrow(
        index.suffixes, _SUFFIX_SCHEMA
    )
    suffixes = stage_and_clean_shuffle(suffixes, "suffixes")

    sort_keys = ["seed", "after", *_DOCUMENT_KEY_COLUMNS, "position"]
    suffix_array = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    matches = stage_and_clean_shuffle(
        suffix_array.mapInArrow(index.matches, _SPAN_SCHEMA), "matches"
    )

    unresolved = matches.where("window IS NOT NULL").withColumn(
        "place", F.struct(*_DOCUMENT_KEY_COLUMNS, "start")
    )
    window_stats = unresolved.groupBy("window").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    cross_block_matches = unresolved.join(
        stage(window_stats.where("n > 1"), "windows"), "window"
    ).where("place != first")
    columns = [*_DOCUMENT_KEY_COLUMNS, "start", "end"]
    return (
        matches.where("window IS NULL")
        .select(columns)
        .union(cross_block_matches.select(columns))
    )


def remove_duplicate_passages(
    docs: DataFrame, index: SparseSuffixIndex = SparseSuffixIndex()
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``removed_words`` and ``removed_spans``.

    Words are split on ASCII whitespace and compared by case-sensitive hash. The first occurrence
    by ``doc_id`` and then position is kept, so duplicates within a document are also removed. Each
    span is removed with its trailing whitespace, and is reported as the zero-based index of its
    first word and its word count.

    Null and short texts are unchanged. Null ids sort last. Rows with the same id and text are
    treated as one document and get the same result. Other columns pass through, unless they share
    a name with an output column, in which case they are overwritten.
    """

    @F.arrow_udf("text string, spans array<struct<first_word: long, words: long>>")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [{"text": None, "spans": []}] * len(texts)
        for row in pc.indices_nonzero(spans.is_valid()).to_pylist():
            starts, ends = (field.to_numpy() for field in spans[row].values.flatten())
            results[row] = _remove_spans(texts.slice(row, 1), starts, ends)
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans = stage(
        find_duplicate_spans(docs, index)
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(sorted_spans),
        "spans",
    )
    docs_with_spans = docs.select(pack_row(), *document_key()).join(
        spans, _DOCUMENT_KEY_COLUMNS, "left"
    )
    affected_text = F.when(F.isnotnull("spans"), F.make_valid_utf8("row.text"))
    output_columns = {
        "text": F.coalesce("new.text", "row.text"),
        "removed_words": F.expr(
            "aggregate(new.spans, 0L, (total, span) -> total + span.words)"
        ),
        "removed_spans": F.col("new.spans"),
    }
    return unpack_row(
        docs_with_spans.select(
            "row", remove_spans_udf(affected_text, "spans").alias("new")
        ),
        output_columns,
    )


def _remove_spans(text: pa.Array, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Merge the sorted word ranges of a single text, and remove them from it."""
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    words = Words.of(text)
    data = words.data[:-1].tobytes()
    byte_offsets = np.append(words.starts, len(data))
    retained_ranges = zip([0, *byte_offsets[ends]], [*byte_offsets[starts], len(data)])
    return {
        "text": b"".join(data[start:end] for start, end in retained_ranges),
        "spans": list(zip(starts.tolist(), (ends - starts).tolist())),
    }
