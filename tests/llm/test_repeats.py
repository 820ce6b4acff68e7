"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest

from exosift.llm.queries import documents_without_repeated_passages, read_documents
from exosift.llm.repeats import SparseSuffixIndex, remove_duplicate_passages
from tests.llm.support import (
    preserves_clashing_columns,
    make_documents_df,
    make_random_words,
    to_sorted_tuples,
    with_clashing_columns,
)


def assert_matches_brute_force_dedup(rows, actual, window_size):
    seen, actual = set(), {row.doc_id: row for row in actual}
    assert len(actual) == len(rows)
    for doc_id, text in sorted(rows):
        words, duplicate_positions, row = text.split(), set(), actual[doc_id]
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        removed_positions = [
            n for first, count in row.removed_spans for n in range(first, first + count)
        ]
        assert removed_positions == sorted(duplicate_positions)
        assert row.removed_words == len(duplicate_positions)
        assert row.text.split() == [
            word for n, word in enumerate(words) if n not in duplicate_positions
        ]


@pytest.mark.parametrize("block_rows", [10_000, 23])
def test_dedup_matches_brute_force_on_small_vocabulary(spark, block_rows):
    rng = random.Random(1)
    passage = make_random_words(rng, 25)
    texts = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(90)]
    for words in texts[::3]:
        words[5:5] = passage[rng.randint(0, 8) : rng.randint(17, 25)]
    texts += [["la"] * 80, ["to", "and", "fro"] * 30]
    rows = list(enumerate(map(" ".join, texts)))
    index = SparseSuffixIndex(min_words=12, seed_words=3, block_rows=block_rows)
    actual = remove_duplicate_passages(make_documents_df(spark, rows), index).collect()
    assert_matches_brute_force_dedup(rows, actual, 12)


def test_dedup_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    actual = documents_without_repeated_passages(spark, sample_dir).collect()
    assert_matches_brute_force_dedup(rows, actual, 50)


def test_suffix_index_is_sparse():
    seeds, _ = SparseSuffixIndex().seeds(
        pa.array([" ".join(make_random_words(random.Random(2), 50_000))])
    )
    assert len(seeds) == pytest.approx(50_000 / 18, rel=0.1)


def test_edge_case_rows(spark):
    words = make_random_words(random.Random(3), 200_000)
    long_text = " ".join(words)
    at_threshold = "\n".join(words[-50:])
    below_threshold = " ".join(words[:49])
    duplicate_text = " ".join(make_random_words(random.Random(4), 70))
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, long_text, long_text, 0),
        (4, f" 😀\t{at_threshold}  end ", " 😀\tend ", 50),
        (5, f"{below_threshold} end", f"{below_threshold} end", 0),
        (6, duplicate_text, duplicate_text, 0),
        (6, duplicate_text, duplicate_text, 0),
        (None, long_text, "", len(words)),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    actual = remove_duplicate_passages(docs_df).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.removed_words) for row in actual
    ) == to_sorted_tuples(
        (doc_id, text, removed_words) for doc_id, _, text, removed_words in cases
    )
    assert preserves_clashing_columns(actual)


def test_empty_table(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).collect() == []
