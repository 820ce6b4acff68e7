"""Tests for tokenisation against the reference tokenizer and for lossless sequence packing."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from exosift.llm import queries, tokens
from exosift.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    assign_chunks_to_sequences,
    shortest_pack_first,
)
from tests.llm.support import (
    preserves_clashing_columns,
    make_documents_df,
    make_random_words,
    with_clashing_columns,
)

FRAGMENTS = [*" \n\t\r\x00\x1c\x85\xa0   　aé1.'中😀", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_file())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    tokenizer_json = (
        Path(queries.get_tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    for batch_size in [0, 1, 300, 300, 0, 300, 300]:
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array([*texts, None], pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            reference.encode(text, add_special_tokens=False).ids
            for text in [*texts, ""]
        ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_packing_matches_sequential_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 32:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    length_counts = Counter()
    pack_size_counts = Counter()
    for pattern, count in shortest_pack_first(histogram, 32):
        pack_size_counts[sum(length * repeats for length, repeats in pattern)] += count
        length_counts.update({length: repeats * count for length, repeats in pattern})
    assert (length_counts, pack_size_counts) == (
        Counter(histogram),
        Counter(pack_sizes),
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(2)
    rows = [
        (n, " ".join(make_random_words(rng, rng.randint(1, 40)))) for n in range(200)
    ]
    rows += [
        rows[0],
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "long text, " * 50_000),
    ]
    chunks_df = tokenise_and_chunk(
        make_documents_df(spark, rows), queries.get_tokenizer_file(), capacity=48
    )
    assigned_chunks = assign_chunks_to_sequences(
        with_clashing_columns(chunks_df), capacity=48
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_chunks, capacity=48).collect()
    }
    assigned_chunks = sorted(assigned_chunks.collect(), key=lambda row: row.offset)

    token_counts = defaultdict(int)
    actual = Counter()
    expected = Counter()
    for chunk in assigned_chunks:
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids.tolist()] += 1
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, n, len(ids), *ids[n : n + 48]) for n in range(0, len(ids), 48)
        )
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, sequence in sequences.items():
        assert sequence.tokens == token_counts[sequence_id] <= 48
        assert len(sequence.ids) == 4 * (
            48 if sequence.tokens.bit_count() > 1 else sequence.tokens
        )
    assert preserves_clashing_columns(assigned_chunks)


def test_sample_packs_with_minimal_padding(spark, sample_dir):
    chunks_df = queries.packed_pieces(spark, sample_dir)
    (packing_efficiency,) = chunks_df.selectExpr(
        "sum(length) / 1024 / count(DISTINCT sequence_id)"
    ).first()
    assert packing_efficiency > 0.99


def test_empty_table(spark):
    assert (
        assign_chunks_to_sequences(
            tokenise_and_chunk(
                make_documents_df(spark, []), queries.get_tokenizer_file()
            )
        ).collect()
        == []
    )


def test_many_duplicate_chunks_fill_sequences_without_overlap(spark):
    columns = [
        "IF(id < 2000, NULL, id) AS doc_id",
        "0L AS start",
        "256L AS length",
        "X'FF' AS ids",
    ]
    assigned_chunks = assign_chunks_to_sequences(
        spark.range(3000).selectExpr(*columns)
    ).collect()
    positions = sorted((row.sequence_id, row.offset) for row in assigned_chunks)
    assert positions == [(n // 4, n % 4 * 256) for n in range(3000)]
    assert sum(row.doc_id is None for row in assigned_chunks) == 2000
