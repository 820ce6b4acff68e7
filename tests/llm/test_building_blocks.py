"""Tests for shared operator utilities: connected components, key collisions and batch handling."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from exosift.llm import arrays, collisions
from exosift.llm.batches import iter_groups
from exosift.llm.components import connected_components
from exosift.llm.text import Words


def test_connected_components_of_chain_star_and_pair_with_small_blocks(spark):
    chain, spokes = range(300), range(1000, 1200)
    edges = [
        *itertools.pairwise(chain),
        *((-1, n) for n in spokes),
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_block=60
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(components_df.collect()):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-1, *spokes],
        list(chain),
        [500, 501],
    ]


def test_shared_keys_are_found_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(collisions, "_SORTED_AT_ONCE", 16)
    rng = random.Random(2)
    keys_by_item = {
        item: [rng.randrange(1500) for _ in range(4)] + [0] * (item % 3)
        for item in range(300)
    }
    items_by_key = defaultdict(set)
    for item, keys in keys_by_item.items():
        for key in keys:
            items_by_key[key].add(item)

    def extract_keys(texts):
        words = Words.of(texts)
        return words.hashes(), words.offsets

    rows = [(item, " ".join(map(str, keys))) for item, keys in keys_by_item.items()] * 2
    texts_df = spark.createDataFrame(rows, "item long, text string")
    actual = defaultdict(set)
    for key, _, item in collisions.find_shared_keys(
        texts_df, extract_keys, 1500, slice_bytes=512
    ).collect():
        actual[key].add(item)
    expected = [items for items in items_by_key.values() if len(items) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 20)))
def test_iter_groups_merges_groups_across_batch_boundaries(keys, split_indices):
    batches = [
        pa.record_batch({"key": chunk})
        for chunk in np.split(np.sort(keys), sorted(split_indices))
    ]
    actual = [group["key"].to_pylist() for group in iter_groups(batches, ["key"])]
    assert actual == [list(group) for _, group in itertools.groupby(sorted(keys))]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n\xa0", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    expected_words = [(text or "").encode().split() for text in texts]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert np.diff(words.offsets).tolist() == list(map(len, expected_words))
    pairs = set(zip(itertools.chain(*expected_words), words.hashes()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_intersection_sizes_across_multiple_chunks(monkeypatch):
    monkeypatch.setattr(arrays, "_MATRIX_CELLS", 50)
    rng = np.random.default_rng(3)
    elements = arrays.mix(rng.integers(200, size=400, dtype=np.uint64))
    set_ids = rng.integers(7, size=400)
    sets = [set(elements[set_ids == n]) for n in range(8)]
    expected = [[len(left & right) for right in sets] for left in sets]
    assert arrays.intersection_sizes(elements, set_ids, 8).tolist() == expected
