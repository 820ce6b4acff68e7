"""Tests comparing fuzzy line deduplication with brute-force pairwise matching."""

import random

import numpy as np
import pyarrow as pa
import pytest

from exosift.llm.line_dedup import (
    CharacterShingles,
    deduplicate_lines,
    remove_duplicate_lines,
)
from tests.llm.support import (
    preserves_clashing_columns,
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    make_random_words,
    to_sorted_tuples,
    with_clashing_columns,
)


def shingle_set(line):
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("length", [14, 50, 200, 2000])
def test_lsh_bands_find_pairs_at_similarity_threshold(length):
    rng = random.Random(length)
    measure = CharacterShingles()
    lines = [
        " ".join(make_random_words(rng, length // 3 + 1))[:length] for _ in range(500)
    ]
    truncated_lines = [line[(length - 4) // 5 :] for line in lines]
    assert all(
        jaccard(shingle_set(a), shingle_set(b)) < 0.82
        for a, b in zip(lines, truncated_lines)
    )
    matches = measure.signatures(pa.array(lines)) == measure.signatures(
        pa.array(truncated_lines)
    )
    assert abs(matches.mean() - 0.8) < 0.02
    assert np.mean(matches.reshape(len(lines), measure.bands, -1).all(2).any(1)) >= 0.98


@pytest.mark.parametrize("block_texts", [128, 5])
def test_keeps_first_line_per_component(spark, block_texts):
    rng = random.Random(3)
    templates = [make_random_words(rng, rng.randint(1, 30)) for _ in range(12)]

    def make_line():
        if rng.random() < 0.3:
            return " ".join(make_random_words(rng, rng.randint(0, 9)))
        words = rng.choice(templates[: rng.choice([1, 12])])
        return " ".join(
            apply_random_edits(rng, words, min(rng.randint(0, 2), len(words)))
        )

    documents = [[make_line() for _ in range(rng.randint(1, 8))] for _ in range(70)]
    shingles = {
        (doc_id, n): shingle_set(line)
        for doc_id, lines in enumerate(documents)
        for n, line in enumerate(lines)
        if line
    }
    components = find_connected_components(
        shingles, lambda a, b: jaccard(shingles[a], shingles[b]) >= 0.8
    )
    expected = []
    for doc_id, lines in enumerate(documents):
        retained_lines = [
            line
            for n, line in enumerate(lines)
            if not line or components[doc_id, n] == (doc_id, n)
        ]
        expected.append(
            (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        )

    docs_df = make_documents_df(spark, enumerate(map("\n".join, documents)))
    actual = remove_duplicate_lines(docs_df, block_texts=block_texts).collect()
    assert sorted(map(tuple, actual)) == expected


def test_handles_edge_cases(spark):
    long_text = " ".join(make_random_words(random.Random(4), 150_000))
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "x\n\n \t\nx\n\n😀", "x\n\n \t\n\n😀", 1),
        (4, "same row", "same row", 0),
        (4, "same row", "same row", 0),
        (5, "😀\nsame row", "", 2),
        (None, "x\nnew\n", "new\n", 1),
        (6, long_text, long_text, 0),
        (7, f"{long_text} and more\nend", "end", 1),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    actual = remove_duplicate_lines(
        docs_df.selectExpr("*", "'old' AS removed_lines")
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.removed_lines) for row in actual
    ) == to_sorted_tuples(
        (doc_id, text, num_removed) for doc_id, _, text, num_removed in cases
    )
    assert preserves_clashing_columns(actual)


def test_drops_emptied_documents_and_handles_many_lines_in_linear_time(spark):
    blank_lines = "\n" * 300_000
    docs_df = make_documents_df(
        spark, [(1, f"once{blank_lines}\nonce"), (2, "once\n "), (3, ""), (4, None)]
    )
    assert sorted(deduplicate_lines(docs_df).collect()) == [
        (1, f"once{blank_lines}"),
        (3, ""),
        (4, None),
    ]


def test_empty_table(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).collect() == []
