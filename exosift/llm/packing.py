"""Pack tokenised documents into sequences using shortest-pack-first (Krell et al., 2021).

Packing is solved on the histogram of chunk lengths, whose size is independent of the corpus.
The resulting patterns are then joined back to the chunks by length and rank within that length.
Token ids are stored in binary columns as little-endian uint32 values.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exosift.functions.sql import constant
from exosift.llm.arrays import concat_ranges
from exosift.llm.batches import Batches, slice_by_text_bytes, to_binaries
from exosift.llm.frames import stage, unpack_row, sanitize_text, pack_row, with_salt
from exosift.llm.tokens import Encoder
from exosift.operators.reshape import create_small_dataframe

SEQUENCE_LENGTH = 1024

# The chunks of one sequence, as (chunk length, number of chunks) pairs.
PackingPattern = tuple[tuple[int, int], ...]

_ID_BYTES = 4
_TOKENISE_BATCH_BYTES = 2 * 1024 * 1024
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def tokenise_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each row, append `eos_token_id`, and split into chunks of at most `capacity` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per chunk. Null or empty
    text yields only the EOS token. Duplicate rows are chunked independently, and other columns
    are ignored. `tokenizer_file` is read only on the driver.
    """
    # Python workers cache broadcast values across tasks, so the encoder's word cache is reused.
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches, _TOKENISE_BATCH_BYTES):
            if "encoder" not in worker_cache.value:
                worker_cache.value["encoder"] = Encoder(
                    worker_cache.value["definition"]
                )
            ids, offsets = worker_cache.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            chunk_offsets = np.append(offsets[rows] + rows + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": token_counts[rows],
                    "ids": to_binaries(ids, chunk_offsets),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (pattern, sequence count) pairs that cover every chunk in a length histogram.

    Chunks are assigned longest first to the shortest packs that have room. Any that do not fit
    go into new packs, each filled with as many chunks of that length as possible.
    """
    packs: list[tuple[int, PackingPattern, int]] = []

    def push_pack(used_tokens: int, pattern: PackingPattern, count: int) -> None:
        if used_tokens and count:
            heapq.heappush(packs, (used_tokens, pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        while remaining and packs and packs[0][0] + length <= capacity:
            used_tokens, pattern, count = heapq.heappop(packs)
            extended_pattern = dict(pattern)
            extended_pattern[length] = extended_pattern.get(length, 0) + 1
            num_assigned = min(count, remaining)
            push_pack(
                used_tokens + length, tuple(extended_pattern.items()), num_assigned
            )
            push_pack(used_tokens, pattern, count - num_assigned)
            remaining -= num_assigned
        chunks_per_pack = capacity // length
        full_packs, remainder = divmod(remaining, chunks_per_pack)
        push_pack(chunks_per_pack * length, ((length, chunks_per_pack),), full_packs)
        push_pack(remainder * length, ((length, remainder),), 1)
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate chunks each get
    their own slot. Other columns pass through one shuffle; existing columns with the same name
    as an output column are overwritten.
    """
    chunks = stage(chunks, "pieces")
    histogram = dict(chunks.groupBy("length").count().collect())
    # Each length adds at most two patterns, so this table's size is bounded by the capacity alone.
    slots = list(_iter_slots(shortest_pack_first(histogram, capacity)))
    slots = create_small_dataframe(
        chunks.sparkSession, slots, dict.fromkeys(_SLOT_COLUMNS, "bigint")
    )
    joined = _rank_within_length(chunks, histogram, capacity).join(
        F.broadcast(slots), "length"
    )
    output_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) DIV repeats"),
        "offset": F.expr("first_offset + (rank - first_rank) % repeats * length"),
    }
    return unpack_row(
        joined.where("rank >= first_rank AND rank < end_rank"), output_columns
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return ``sequence_id``, ``doc_ids``, ``offsets``, ``tokens`` and ``ids`` for each sequence.

    Token ids are zero-padded to `capacity`, unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = (
        "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids))"
    )
    padded_bytes = f"int({_ID_BYTES} * IF(bit_count(tokens) = 1, tokens, {capacity}))"
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("tokens"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "tokens",
            f"rpad({concatenated_ids}, {padded_bytes}, X'00') AS ids",
        )
    )


def _iter_slots(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_COLUMNS` rows that map each length's rank ranges to sequences and offsets."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in pattern:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * count
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += count


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each chunk a unique zero-based rank among the chunks of the same length.

    To avoid skew, the n chunks of a length are hashed into sqrt(n) blocks. This keeps the window
    partitions small, both within and across blocks, even if most chunks are full length or are
    duplicates of a single chunk.
    """
    blocks_per_length = [
        math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)
    ]
    block_count = F.expr(f"{constant(blocks_per_length, 'array<long>')}[int(length)]")
    key_columns = ["row.doc_id", "row.start", "salt"]
    salted = with_salt(chunks.select(pack_row(), "length"), ["doc_id", "start"])
    salted = salted.withColumn("block", F.pmod(F.xxhash64(*key_columns), block_count))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    block_offsets = (
        salted.groupBy("length", "block").count().withColumn("shift", preceding_count)
    )
    block_window = Window.partitionBy("length", "block").orderBy(*key_columns)
    return (
        salted.withColumn("number", F.row_number().over(block_window))
        .join(block_offsets, ["length", "block"])
        .selectExpr("row", "length", "shift + number - 1 AS rank")
    )
