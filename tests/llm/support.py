"""Helpers for building small synthetic corpora, and reference implementations of operator logic."""

import itertools
import random
import string

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their internal columns.
CLASHING_NAMES = [
    "row",
    "place",
    "item",
    "doc_key",
    "text_key",
    "cut",
    "spans",
    "cell",
    "a.b",
]


def make_random_words(rng: random.Random, count: int) -> list[str]:
    letters = string.ascii_lowercase + "éß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_words(rng, 1)[0]
    return words


def make_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(num_partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_NAMES))


def preserves_clashing_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its component, using union-find over all pairs."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in itertools.combinations(parents, 2):
        min_root, max_root = sorted([find_root(left), find_root(right)])
        if min_root != max_root and has_edge(left, right):
            parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def to_sorted_tuples(rows) -> list:
    return sorted(map(tuple, rows), key=repr)
