"""Tests for chi-square statistics, feature selection and preprocessor persistence."""

import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest

from exosift.functions.chi_square import survival_function
from exosift.models.preparation import (
    Preparation,
    load_drop_list,
    save_drop_list,
    scoring_fields,
)
from exosift.operators.correlation import PruningResult
from exosift.operators.selection import rank_by_chi_square
from tests.support import assert_same_rows


@settings(database=None, deadline=None)
@given(dof=st.integers(1, 5000), ratio=st.floats(0.001, 4))
def test_survival_function_matches_closed_form(dof, ratio):
    x = dof * ratio / 2
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    terms = [
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    ]
    expected = math.fsum(terms) + (math.erfc(math.sqrt(x)) if dof % 2 else 0)
    assert survival_function(2 * x, dof) == pytest.approx(
        expected, rel=1e-9, abs=1e-300
    )


@pytest.mark.parametrize("deviations", [-40, -2, 0, 1e-5, 0.5, 3, 1e6])
def test_survival_function_matches_normal_approximation_for_large_dof(deviations):
    dof = 10**11
    expected = 1 - statistics.NormalDist().cdf(deviations)
    assert survival_function(
        dof + deviations * math.sqrt(2 * dof), dof
    ) == pytest.approx(expected, 1e-3)


def test_chi_square_statistics_match_mllib(spark):
    df = spark.range(3000).selectExpr(
        "int(id % 3) AS label",
        "int(pmod(hash(id), 7)) AS noise",
        "double(IF(id % 50 = 0, id % 3, pmod(hash(-id), 4))) AS weak",
    )
    assembled_df = VectorAssembler(
        inputCols=["weak", "noise"], outputCol="features"
    ).transform(df)
    expected = ChiSquareTest.test(assembled_df, "features", "label").first()
    expected_columns = (
        ["weak", "noise"],
        expected.statistics,
        expected.degreesOfFreedom,
        expected.pValues,
    )
    assert_same_rows(
        rank_by_chi_square(df, ["noise", "weak"], "label"), zip(*expected_columns)
    )


def test_ranking_breaks_ties_by_strength_then_name_and_allows_high_cardinality(spark):
    df = spark.range(30_000).selectExpr(
        "int(id % 3) AS label",
        "int(id % 6) AS a_diluted",
        "int(id % 3) AS c_exact",
        "string(id % 3) AS b_exact",
        "id + 4611686018427387904 AS d_unique",
        "IF(id % 3 = 0, double('nan'), NULL) AS e_missing",
    )
    ranking = rank_by_chi_square(df, df.columns[1:], "label")
    assert [(result.column_name, result.dof) for result in ranking] == [
        ("b_exact", 4),
        ("c_exact", 4),
        ("a_diluted", 10),
        ("d_unique", 59_998),
        ("e_missing", 0),
    ]


def test_preparation_save_load_round_trip(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id AS row_id",
        "int(id % 3) AS p_habitable",
        "IF(id = 5, NULL, double(id % 3)) AS like_the_label",
        "double(id % 3) * 2 AS copy",
        "double(pmod(hash(id), 5)) AS noise",
        "IF(id % 3 = 1, 'yes', 'no') AS hint",
    )
    fitted = Preparation.fit_and_select(df, keep=2)
    Preparation.fit(df).save(str(tmp_path))
    fitted.save(str(tmp_path))
    loaded = Preparation.load(spark, str(tmp_path))
    assert (loaded.features, loaded.dropped) == (["like_the_label", "hint"], ["copy"])
    assert_same_rows(
        *(
            preparation.transform(df, "row_id").collect()
            for preparation in (loaded, fitted)
        )
    )


def test_scoring_fields_exclude_columns_in_saved_drop_list(spark, tmp_path):
    pruning_results = [
        PruningResult("p_year"),
        PruningResult("p_esi", True, "p_year", 0.95),
    ]
    save_drop_list(spark, pruning_results, str(tmp_path))
    fields = scoring_fields(load_drop_list(spark, str(tmp_path)))
    assert "p_year" in fields and "p_esi" not in fields and len(fields) == 38
