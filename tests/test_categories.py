"""Tests for frequency-ordered category encoding and the distributed row numbering and salted join it uses."""

import random
from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from exosift.operators.categories import Vocabulary, get_top_categories
from exosift.operators.joins import salted_join
from exosift.operators.ranking import add_duplicate_index, add_group_row_number
from exosift.storage import materialize
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    temporary_settings,
)

COLUMNS = list("abcdef")


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    """Disable AQE and auto-broadcast so Spark does not coalesce or broadcast small test inputs."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def rows():
    rng = random.Random(2)

    def sample_categories():
        name = rng.choice(["hot", f"name {rng.randrange(400)}", None])
        return name, *(rng.choice([*EDGE_CASE_STRINGS, None]) for _ in range(4)), None

    return [(key, rng.choice([0, 0, 1, 2]), *sample_categories()) for key in range(600)]


@pytest.fixture
def frame(spark, rows):
    return make_df(
        spark, rows, "id int, batch int, " + ", ".join(f"{c} string" for c in COLUMNS)
    )


def sort_by_frequency(values):
    counts = Counter(value for value in values if value is not None)
    return sorted(counts, key=lambda category: (-counts[category], category))


def encode_categories(rows, training_rows):
    vocabularies = [
        sort_by_frequency(column) for column in list(zip(*training_rows))[2:]
    ]

    def encode_value(value, vocabulary):
        return float(
            vocabulary.index(value) if value in vocabulary else len(vocabulary)
        )

    return [(*row[:2], *map(encode_value, row[2:], vocabularies)) for row in rows]


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 8_000, 10**9])
def test_encoding_is_independent_of_broadcast_threshold(frame, rows, broadcast_bytes):
    vocabulary = Vocabulary.fit(frame.where("id < 300"), COLUMNS)
    encoded_df = vocabulary.encode(frame, "id", broadcast_bytes)
    assert_same_rows(encoded_df.collect(), encode_categories(rows, rows[:300]))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**9])
def test_groups_are_encoded_independently(frame, rows, broadcast_bytes):
    encoded_df = Vocabulary.fit(frame, COLUMNS, ["batch"]).encode(
        frame, "id", broadcast_bytes
    )
    groups = [[row for row in rows if row[1] == batch] for batch in range(3)]
    assert_same_rows(
        encoded_df.collect(),
        [row for group in groups for row in encode_categories(group, group)],
    )


def test_large_vocabulary_is_trimmed_only_for_small_batches(frame, rows):
    vocabulary = Vocabulary.fit(frame.where("id < 300"), COLUMNS)
    batch_df = frame.where("id >= 590")
    trimmed = vocabulary.trimmed_to(batch_df, broadcast_bytes=1_000)
    assert trimmed.entries.count() < vocabulary.entries.count()
    assert_same_rows(
        trimmed.encode(batch_df, "id", 1_000).collect(),
        encode_categories(rows[590:], rows[:300]),
    )
    assert vocabulary.trimmed_to(frame, broadcast_bytes=1_000) is vocabulary


def test_large_batch_does_not_shuffle_bucketed_vocabulary(spark, frame, rows):
    tables_before = spark.catalog.listTables()
    vocabulary = Vocabulary.fit(frame.where("id < 300"), COLUMNS).for_batches(
        broadcast_bytes=0
    )
    batch_df = frame.where("id >= 200")
    trimmed = vocabulary.trimmed_to(batch_df, broadcast_bytes=0)
    downstream_plan, _, scan = get_physical_plan(trimmed.entries).partition("FileScan")
    assert "Bucketed: true" in scan and "Exchange" not in downstream_plan
    assert_same_rows(
        trimmed.encode(batch_df, "id", 0).collect(),
        encode_categories(rows[200:], rows[:300]),
    )
    assert spark.catalog.listTables() == tables_before


def test_encoding_matches_mllib_string_indexer(frame):
    indexer = StringIndexer(
        inputCol="a", outputCol="a_indexed", handleInvalid="keep"
    ).fit(frame)
    encoded_df = Vocabulary.fit(frame, ["a"]).encode(frame, "id")
    assert_same_rows(encoded_df.collect(), indexer.transform(frame).drop("a").collect())


def test_top_categories_are_ordered_by_frequency(frame, rows):
    expected = {"a": sort_by_frequency(row[2] for row in rows)[:7], "f": []}
    assert get_top_categories(frame, ["a", "f"], 7) == expected


@pytest.mark.parametrize("few_groups", [False, True])
def test_row_numbers_are_contiguous_across_blocks_of_large_group(spark, few_groups):
    df = spark.range(3000).selectExpr("IF(id < 2000, -1, id DIV 7) AS team", "id")
    numbered_df = add_group_row_number(
        df, ["team"], [F.desc("id")], "place", few_groups=few_groups
    )
    rows = numbered_df.collect()
    max_id_by_team = {row.team: row.id for row in sorted(rows)}
    assert len(rows) == 3000
    assert all(row.place == max_id_by_team[row.team] - row.id for row in rows)


def test_duplicates_are_indexed_and_spread_across_partitions(spark):
    df = make_df(
        spark, [("same", None)] * 1000 + [("other", 1.0)], "text string, x double"
    )
    indexed_df = add_duplicate_index(df, "copy", copies_per_task=30)
    rows = indexed_df.select("text", "copy", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        ("other", 0),
        *(("same", n) for n in range(1000)),
    ]
    assert max(Counter(row[2] for row in rows).values()) < 400


def test_salted_join_spreads_hot_keys_across_partitions(spark):
    facts_df = spark.range(9000).selectExpr(
        "id", "IF(id < 3000, 1, IF(id < 6000, -1, id)) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(facts_df, lookup_df, ["key"], "id", rows_per_salt=50)
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert all(
        row.value == (row.key * 2 if 0 <= row.key < 8000 else None) for row in rows
    )
    for hot_key in (1, -1):
        assert (
            max(Counter(row.task for row in rows if row.key == hot_key).values()) < 1000
        )


def test_materialized_duplicate_index_covers_all_rows_of_large_groups(spark):
    group_sizes = {"crowd": 100, None: 31, "full": 30, "single": 1}
    df = make_df(
        spark,
        [(text,) for text in group_sizes for _ in range(group_sizes[text])],
        "text string",
    )

    def store(rows):
        return materialize(rows.selectExpr("*", "copy + 1 AS place"), "copies")

    indexed_df = add_duplicate_index(df, "copy", copies_per_task=30, store=store)
    expected = [
        (text, i, i + 1) for text in group_sizes for i in range(group_sizes[text])
    ]
    assert_same_rows(indexed_df.collect(), expected)
