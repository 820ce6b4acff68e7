"""Tests for per-source targets, exponentially tilted sampling rates and rate rounding."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from exosift.llm.batches import iter_groups
from exosift.llm.mixing import mix_documents, build_sampling_plan, round_rates
from exosift.llm.queries import TRAINING_MIX
from tests.llm.support import preserves_clashing_columns, with_clashing_columns

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def test_rates_are_exponentially_tilted_and_meet_capped_targets(spark):
    rng = random.Random(1)
    doc_counts = {"": 60, "B": 3000, "a": 700, "z": 900, "é": 400, None: 1500}
    rows = [
        (source, int(rng.lognormvariate(4, 1)))
        for source in Counter(doc_counts).elements()
    ]
    sized_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], SIZED_DOCUMENT_SCHEMA
    )
    plan = build_sampling_plan(sized_df, TRAINING_MIX).collect()

    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    weights = dict(zip(doc_counts, [5, 2, 1, 5, 2, 1]))
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    low, high = 0, 1e9
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(2 * source_sizes[source], scale * weights[source])
            for source in doc_counts
        }
        is_under_budget = sum(targets.values()) < 1.5 * sum(source_sizes.values())
        low, high = (scale, high) if is_under_budget else (low, scale)

    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            targets[source], abs=1
        )
        sampled_size = sum(row.copies * row.size for row in rows)
        assert sampled_size == pytest.approx(targets[source], rel=1e-3)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0.1 < row.rate < 2]
        assert max(tilts, default=0) - min(tilts, default=0) < 1e-6
    assert sorted(
        build_sampling_plan(sized_df.repartition(5), TRAINING_MIX).collect()
    ) == sorted(plan)


def test_rounding_tracks_rates_and_preserves_total_size():
    rng = np.random.default_rng(2)
    rates = rng.uniform(0, 2, 200)
    sizes = rng.lognormal(5, 1, 200).astype(int) + 1
    rounded = np.array([round_rates(rates, sizes, rng.random(200)) for _ in range(300)])
    assert np.abs(rounded @ sizes - rates @ sizes).max() < np.quantile(sizes, 0.1)
    assert np.corrcoef(rounded.mean(axis=0), rates)[0, 1] > 0.95


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "only blanks"),
        (3, "w " * 300_000, "a"),
        (None, "x\ty", None),
    ]
    rows += [(4, "w " * 100_000, "z")] * 3
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs_df = with_clashing_columns(docs_df)
    mixed = mix_documents(
        docs_df.selectExpr("*", "'old' AS size", "'old' AS copies"), TRAINING_MIX
    )
    assert mixed.columns == [*docs_df.columns, "size", "copies"]
    mixed = mixed.collect()
    assert Counter(row.doc_id for row in mixed) == {3: 2, None: 2, 4: 3}
    assert preserves_clashing_columns(mixed)


def test_rounding_cells_stay_small_with_many_duplicate_rows(spark, monkeypatch):
    def count_rows_per_cell(batches):
        for cell in iter_groups(batches, ["cell"]):
            yield cell.append_column("copies", pa.array([len(cell)] * len(cell)))

    select_exprs = [
        "IF(id < 6000, 0, id) AS doc_id",
        "'a' AS source",
        "7L AS size",
        "map(1, 2) AS tags",
    ]
    sized_df = spark.range(9000).selectExpr(*select_exprs)
    plan = build_sampling_plan(sized_df, TRAINING_MIX).collect()
    assert Counter(row.doc_id for row in plan) == {
        0: 6000,
        **dict.fromkeys(range(6000, 9000), 1),
    }
    assert sum(row.copies for row in plan) == pytest.approx(1.5 * 9000, rel=1e-3)
    monkeypatch.setattr("exosift.llm.mixing._round_cells", count_rows_per_cell)
    assert (
        max(row.copies for row in build_sampling_plan(sized_df, TRAINING_MIX).collect())
        < 700
    )


def test_empty_table(spark):
    assert (
        build_sampling_plan(
            spark.createDataFrame([], SIZED_DOCUMENT_SCHEMA), TRAINING_MIX
        ).collect()
        == []
    )
