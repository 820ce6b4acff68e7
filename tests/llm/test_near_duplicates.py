"""Tests for BagMinHash signatures and near-duplicate clustering, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from exosift.llm import similarity
from exosift.llm.arrays import mix
from exosift.llm.bag_minhash import compute_bag_signatures
from exosift.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    preserves_clashing_columns,
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    make_random_words,
    to_sorted_tuples,
    with_clashing_columns,
)


def compute_signatures(bags, signature_size):
    bag_ids = np.array([bag_id for bag_id, bag in enumerate(bags) for _ in bag])
    elements = mix(np.array([element for bag in bags for element in bag], np.uint64))
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_bag_signatures(bag_ids, elements, weights, len(bags), signature_size)


def weighted_jaccard(left, right):
    left, right = Counter(left), Counter(right)
    return (left & right).total() / (left | right).total()


def shingle_bag(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1}, {1: 2}),
        ({1: 5}, {1: 7}),
        ({1: 1000, 2: 3}, {1: 701, 3: 250}),
        ({1: 3_000_000}, {1: 2_100_001}),
        ({n: 1 for n in range(1, 900)}, {n: 1 + n % 3 for n in range(100, 1000)}),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    signature_size = 8192
    expected = weighted_jaccard(one, other)
    left_signature, right_signature = compute_signatures([one, other], signature_size)
    standard_error = (expected * (1 - expected) / signature_size) ** 0.5
    assert (
        abs((left_signature == right_signature).mean() - expected) <= 4 * standard_error
    )


def test_union_signature_is_elementwise_minimum():
    left = Counter({1: 9, 2: 1, 3: 77})
    right = Counter({1: 3, 3: 130, 4: 2})
    signatures = compute_signatures([left, right], 160)
    assert (signatures.min(axis=0) == compute_signatures([left | right], 160)[0]).all()
    assert (signatures[0] == compute_signatures([left], 160)[0]).all()


@pytest.mark.parametrize("block_texts", [128, 4])
def test_clusters_match_brute_force(spark, block_texts):
    rng = random.Random(1)
    texts = [make_random_words(rng, rng.randint(1, 60)) for _ in range(40)]
    for num_copies in (2, 3, 10, 70):
        original = make_random_words(rng, 120)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(num_copies)
        ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    # These texts have the same shingle set but different shingle counts.
    texts += [["to", "and", "fro"] * repeats for repeats in (10, 11, 40)]
    rng.shuffle(texts)
    texts = [" ".join(words) for words in texts]
    bags = [shingle_bag(text) for text in texts]
    expected = find_connected_components(
        range(len(bags)), lambda a, b: weighted_jaccard(bags[a], bags[b]) >= 0.8
    )
    cluster_sizes = Counter(expected.values())

    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), block_texts=block_texts
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    ]


def test_large_duplicate_clusters_use_small_tiles_and_linear_work(spark, monkeypatch):
    rng, group_size = random.Random(5), 3000
    original = make_random_words(rng, 150)
    texts = [apply_random_edits(rng, original, 1) for _ in range(group_size)] + [
        make_random_words(rng, 20)
    ] * group_size
    texts += [make_random_words(rng, 20) for _ in range(group_size - 20)]
    texts += [apply_random_edits(rng, original, 7) for _ in range(20)]
    original_links_fn = similarity._links
    tile_sizes = []

    def record_tile_sizes(tiles_df, *args):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return original_links_fn(tiles_df, *args)

    monkeypatch.setattr(similarity, "_links", record_tile_sizes)
    actual = cluster_near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert {row.class_id for row in actual if row.doc_id < 2 * group_size} == {
        0,
        group_size,
    }
    assert (
        max(tile_sizes) < 2 * similarity.BLOCK_TEXTS
        and sum(tile_sizes) < 4 * group_size
    )


def test_handles_edge_cases(spark):
    words = make_random_words(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (None, "A  b"),
        (4, "c"),
    ]
    rows += [
        (5, " ".join(words)),
        (6, " ".join(words[9000:])),
        (7, " ".join(words[:100_000])),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    assert to_sorted_tuples(
        cluster_near_duplicates(docs_df).collect()
    ) == to_sorted_tuples(
        [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
        + [(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (4, 4, 1, True)]
        + [(5, 5, 2, True), (6, 5, 2, False), (7, 7, 1, True)]
    )
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert sorted(row.doc_id for row in deduplicated) == [1, 4, 4, 5, 7]
    assert preserves_clashing_columns(deduplicated)


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
