"""Check means, imputation, quantiles, IQR bounds and correlations against plain Python and NumPy."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from exosift.operators.correlation import compute_correlations
from exosift.operators.fill import (
    fill_gaps,
    fill_with_group_means,
    compute_mean_fill_values,
    compute_median_fill_values,
)
from exosift.operators.outliers import compute_iqr_bounds, within_bounds
from exosift.operators.profile import estimate_distinct
from exosift.operators.quantiles import compute_quantiles
from exosift.plans import catalog, cleaning
from exosift.schema import RECORD_FIELDS, continuous_candidates, numeric_candidates
from tests.support import NAN, assert_same_rows, make_df, is_missing, read_rows

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def get_sorted_values(rows, column):
    return sorted(row[column] for row in rows if not is_missing(row[column]))


def get_allowed_quantile_estimates(values, quantile):
    """Return the values whose rank error for the quantile is at most 5% of the row count plus one."""
    count = len(values)
    ranks = range(1, count + 1)
    return [
        values[rank - 1]
        for rank in ranks
        if abs(rank - quantile * count) <= count / 20 + 1
    ]


def test_integer_fill_values_are_truncated_toward_zero(spark):
    df = make_df(
        spark, [(2, -2)] + [(3, -3)] * 9 + [(None, None)], "up int, down bigint"
    )
    assert compute_mean_fill_values(df, ["up", "down"]) == {"up": 2, "down": -2}


def test_nan_is_imputed_and_all_missing_column_stays_null(spark):
    df = make_df(
        spark, [(1.0, NAN), (NAN, None), (None, None)], "`a.b` float, empty double"
    )
    filled_df = fill_gaps(df, compute_mean_fill_values(df, df.columns))
    assert filled_df.dtypes == df.dtypes
    assert_same_rows(filled_df.collect(), [(1.0, None)] * 3)


def test_mean_of_constant_column_is_exact(spark):
    assert compute_mean_fill_values(
        make_df(spark, [(0.1,)] * 30, "x double"), ["x"]
    ) == {"x": 0.1}


def test_median_uses_lower_middle_value(spark):
    df = make_df(spark, [(1,), (2,), (None,), (10,), (20,)], "x int")
    assert compute_median_fill_values(df, ["x"]) == {"x": 2}


def test_numeric_candidates_include_all_numeric_types():
    fields = {
        "a": "bigint",
        "b": "float",
        "c": "decimal(9,2)",
        "d": "boolean",
        "p_mass": "double",
    }
    assert numeric_candidates(fields) == ["a", "b", "c"]


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000_000])
def test_imputes_missing_values_with_group_means(spark, broadcast_bytes):
    rows = [
        (1, 0, 1.0, 1),
        (2, 0, NAN, 2),
        (3, 0, 2.0, None),
        (4, 1, None, -3),
        (5, 1, NAN, None),
    ]
    df = make_df(spark, rows, "id int, batch int, x double, n int")
    filled_df = fill_with_group_means(df, ["x", "n"], ["batch"], "id", broadcast_bytes)
    expected = [
        (1, 0, 1.0, 1),
        (2, 0, 1.5, 2),
        (3, 0, 2.0, 1),
        (4, 1, 0.0, -3),
        (5, 1, 0.0, -3),
    ]
    assert_same_rows(filled_df.collect(), expected)


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(1)
    samplers = {
        "neighbouring_doubles": lambda: 1 + rng.randrange(500) * 2**-52,
        "nested_clusters": lambda: 7
        + rng.random() * 10.0 ** -rng.choice([3, 8, 13, 13]),
        "all_magnitudes": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308),
        "around_zero": lambda: rng.choice([0.0, -0.0, 5e-324, -5e-324, 1e-323]),
        "one_hot_value": lambda: rng.choice([3.5, 3.5, rng.gauss(3.5, 1e-4)]),
        "infinite": lambda: rng.choice([math.inf, -math.inf, 1.7e308, -1.7e308]),
        "mostly_missing": lambda: rng.choice([None, NAN] * 50 + [rng.random()]),
        "empty": lambda: None,
    }
    rows = [
        {name: sampler() for name, sampler in samplers.items()} for _ in range(1001)
    ]
    schema = ", ".join(f"{name} double" for name in samplers)
    df = make_df(spark, [row.values() for row in rows], schema)
    for name, (count, actual) in compute_quantiles(
        df, list(samplers), QUANTILES
    ).items():
        values = get_sorted_values(rows, name)
        ranks = [max(math.ceil(quantile * len(values)), 1) for quantile in QUANTILES]
        assert count == len(values)
        assert list(actual) == [
            values[rank - 1] if values else None for rank in ranks
        ], name


def test_iqr_bounds_are_inclusive_and_reject_missing_values(spark):
    values = [-1.01, -1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0, 7.01, NAN, None]
    df = make_df(spark, [(value,) for value in values], "x double")
    bounds = compute_iqr_bounds(compute_quantiles(df, ["x"]))
    assert bounds == {"x": (-1.0, 7.0)}
    assert (
        sorted(row.x for row in df.where(within_bounds(bounds)).collect())
        == values[1:8]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_rows(data_dir, "planet_catalog")
    estimates = cleaning.quartiles_approx(spark, data_dir).collect()
    assert len(estimates) == 54
    for name, count, q1, q3, iqr in estimates:
        values = get_sorted_values(rows, name)
        assert count == len(values)
        assert q1 in (get_allowed_quantile_estimates(values, 0.25) or [None])
        assert q3 in (get_allowed_quantile_estimates(values, 0.75) or [None])
        assert iqr == (q3 - q1 if values else None)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_outlier_filter_is_between_tightest_and_widest_iqr_bounds(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = read_rows(data_dir, "planet_catalog")

    def get_inlier_ids(choose_q1, choose_q3):
        inliers = rows
        for name in continuous_candidates(RECORD_FIELDS):
            q1 = choose_q1(
                get_allowed_quantile_estimates(get_sorted_values(rows, name), 0.25)
            )
            q3 = choose_q3(
                get_allowed_quantile_estimates(get_sorted_values(rows, name), 0.75)
            )
            lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            inliers = [
                row
                for row in inliers
                if row[name] is not None and lower <= row[name] <= upper
            ]
        return {row["row_id"] for row in inliers}

    actual_ids = {
        row.row_id for row in cleaning.filter_outliers_approx(spark, data_dir).collect()
    }
    assert set() < get_inlier_ids(max, min) <= actual_ids <= get_inlier_ids(min, max)


def test_distinct_estimates_are_within_tolerance_and_flag_high_cardinality(
    spark, sample_dir
):
    rows = read_rows(sample_dir, "planet_catalog")
    estimates = catalog.category_counts_approx(spark, sample_dir).collect()
    assert len(estimates) == 18
    for name, count, estimate, is_high_cardinality in estimates:
        values = get_sorted_values(rows, name)
        assert count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)
        assert is_high_cardinality == (estimate >= 300)


def test_distinct_estimate_handles_empty_strings_and_high_cardinality(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) many", "'' blank", "string(NULL) nothing"
    )
    actual = {
        name: counts for name, *counts in estimate_distinct(df, df.columns).collect()
    }
    assert actual["many"] == pytest.approx([200_000, 200_000], rel=0.03)
    assert (actual["blank"], actual["nothing"]) == ([200_000, 1], [0, 0])


def test_correlation_is_accurate_at_any_scale_and_offset(spark):
    values = np.random.default_rng(1).normal(size=(500, 3)).cumsum(axis=1)
    values = values * [1e-12, 1, 1e9] + [0, 1e8, 0]
    rows = [(*row, 0.1) for row in values.tolist()]
    df = make_df(
        spark, rows, "tiny double, offset double, huge double, constant double"
    )
    matrix = compute_correlations(
        df, df.columns, compute_mean_fill_values(df, df.columns)
    ).matrix
    np.testing.assert_allclose(matrix[:3, :3], np.corrcoef(values.T), atol=1e-12)
    np.testing.assert_equal(matrix[3], [NAN, NAN, NAN, 1])


def test_prunes_column_correlated_with_already_dropped_column(spark):
    phases = {"first": 0.0, "second": 0.35, "third": 0.7 + math.pi}
    sine_cols = [
        F.sin(F.col("id") * math.tau / 360 + phases[name]).alias(name)
        for name in phases
    ]
    df = spark.range(360).select(*sine_cols)
    first, second, third = compute_correlations(df, list(phases), {}).find_redundant()
    assert not first.dropped
    assert (second.caused_by, third.caused_by) == ("first", "second")
    assert third.correlation == pytest.approx(-math.cos(0.35))
