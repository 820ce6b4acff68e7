"""Tests for queries on small synthetic tables, with hand-calculated expected values."""

import datetime

import pytest

from exosift.plans import (
    catalog,
    cleaning,
    evaluation,
    exports,
    features,
    messages,
    scoring,
    streams,
)
from exosift.schema import CATALOG_FIELDS
from tests import awkward
from tests.support import NAN, assert_same_rows

PLANET_COLUMNS = ("row_id", "p_detection", "p_year", "p_radius", "p_habitable")
PLANETS = [
    (6, "Transit", 2001, 1.0, 0),
    (5, "Transit", 2002, 2.0, 0),
    (4, "Imaging", 2003, 3.0, 1),
    (3, "", 2004, 40.0, 1),
    (2, None, None, NAN, 0),
    (1, "Transit", None, None, -1),
]
LAST_PLANET_EXTRA_FIELDS = {
    "p_update": datetime.date(2024, 2, 9),
    "p_mass": 7.0,
    "p_alt_names": "alias",
    "p_density": 5.5,
}

# Rows are (message_id, topic, batch_no, payload). The fifth payload is deliberately invalid UTF-8.
MESSAGES = [
    (1, "topic2", 0, b'{"P_RADIUS":1,"P_YEAR":2020,"P_DETECTION":"Imaging"}'),
    (2, "topic2", 0, b'{"P_YEAR":2019.0,"P_DETECTION":"transit"}'),
    (3, "topic2", 1, b'{"P_RADIUS":5,"P_DETECTION":"transit"}'),
    (4, "topic2", 1, '{"P_RADIUS":NaN,"P_DETECTION":"é"}'.encode()),
    (5, "topic2", 1, b"\xff"),
    (6, "topic1", 1, b""),
    (7, "topic1", 1, None),
]

# A radius <= 2 predicts class 1. Above that, both leaves of the split at 8 predict class 0.
TREE_NODES = [
    (0, 1, 2, 0, 2.0, [2, 1, 0]),
    (1, -1, -1, -1, 0.0, [0, 1, 0]),
    (2, 3, 4, 0, 8.0, [2, 0, 0]),
    (3, -1, -1, -1, 0.0, [1, 0, 0]),
    (4, -1, -1, -1, 0.0, [1, 0, 0]),
]

# (prediction, label) pairs, keyed by model (holdout) or by (max_depth, min_rows, fold_no) (tuning).
HOLDOUT_PREDICTIONS = {
    "a": [(0, 0), (1, 1), (0, 2), (0, 0)],
    "b": [(0, 0), (1, 1), (2, 2), (1, 0), (1, None)],
    "c": [(0, 1), (1, 1)],
}
TUNING_PREDICTIONS = {
    (5, 1, 0): [(0, 0)],
    (5, 1, 1): [(0, 0), (0, 1), (0, 1), (0, 1)],
    (5, 2, 0): [(0, 0)],
    (10, 1, 0): [(0, 0), (0, 1)],
    (10, 1, 1): [(0, 0), (0, 0), (0, 0), (0, 1)],
}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on the tables above."""
    data_dir = tmp_path_factory.mktemp("examples")

    def write_rows(name, rows, **column_types):
        awkward.write_table(
            data_dir,
            name,
            [dict(zip(column_types, row)) for row in rows],
            **column_types,
        )

    planets = [dict(zip(PLANET_COLUMNS, row)) for row in PLANETS]
    planets[-1] |= LAST_PLANET_EXTRA_FIELDS
    awkward.write_table(
        data_dir, "planet_catalog", planets, row_id="bigint", **CATALOG_FIELDS
    )
    message_schema = {
        "message_id": "bigint",
        "topic": "string",
        "batch_no": "int",
        "payload": "binary",
    }
    write_rows("planet_messages", MESSAGES, **message_schema)

    header = ",".join(CATALOG_FIELDS).upper()
    lines = [
        header,
        "",
        " ",
        '"a,b"' + "," * 94,
        "," * 96,
        ",,,2019.0" + "," * 92,
        "," * 95,
    ]
    lines = [(i, "a", i, text) for i, text in enumerate(lines)] + [(9, "b", 0, header)]
    line_schema = {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    }
    write_rows("catalog_csv_lines", lines, **line_schema)

    pair_schema = {"prediction": "float", "p_habitable": "float"}
    holdout_rows = [
        (1, model, *pair)
        for model, pairs in HOLDOUT_PREDICTIONS.items()
        for pair in pairs
    ]
    write_rows(
        "holdout_pairs",
        holdout_rows,
        run_id="bigint",
        model_name="string",
        **pair_schema,
    )
    tuning_rows = [
        (1, *trial, *pair)
        for trial, pairs in TUNING_PREDICTIONS.items()
        for pair in pairs
    ]
    trial_schema = dict.fromkeys(["max_depth", "min_rows", "fold_no"], "int")
    write_rows(
        "tuning_pairs", tuning_rows, run_id="bigint", **trial_schema, **pair_schema
    )

    feature_schema = {
        "column_name": "string",
        "feature_no": "bigint",
        "fill_value": "double",
    }
    write_rows(
        "saved_features",
        [("p_radius", 0, 9.0, [])],
        **feature_schema,
        categories=["string"],
    )
    write_rows(
        "saved_nodes",
        [("decision_tree", 0, *node, []) for node in TREE_NODES],
        model_name="string",
        **dict.fromkeys(["tree_no", "node_no", "left_child", "right_child"], "int"),
        feature_no="bigint",
        threshold="double",
        class_counts=["bigint"],
        left_codes=["int"],
    )
    return lambda query: query(spark, str(data_dir))


def collect_by_first_column(df):
    return {row[0]: row[1:] for row in df.collect()}


def test_audit_csv_files(answer):
    expected = {"a": (6, 2, 1, 1, 1, 1), "b": (0, 0, 0, 0, 0, 0)}
    assert collect_by_first_column(answer(exports.audit_csv_files)) == expected


def test_decode_payloads(answer):
    rows = collect_by_first_column(answer(messages.decode_payloads))
    assert len(rows) == 7
    assert rows[4] == ("topic2", 35, True, '{"P_RADIUS":NaN,"P_DETECTION":"é"}')
    assert rows[5] == ("topic2", 1, False, None)
    assert rows[6] == ("topic1", 0, True, "")
    assert rows[7] == ("topic1", None, None, None)


def test_training_serving_skew(answer):
    rows = collect_by_first_column(answer(messages.training_serving_skew))
    assert len(rows) == 29
    assert rows["p_radius"] == pytest.approx((2 / 6, 11.5, 3 / 5, 3.0))
    assert rows["p_year"] == pytest.approx((2 / 6, 2002.5, 4 / 5, 2020.0))
    assert rows["s_age"] == (1.0, None, 1.0, None)


def test_unseen_categories(answer):
    rows = collect_by_first_column(answer(messages.unseen_category_counts))
    assert (len(rows), rows["p_detection"], rows["s_name"]) == (
        10,
        (4, 3, 2),
        (0, 0, 0),
    )


def test_profile_catalog(answer):
    rows = collect_by_first_column(answer(catalog.profile_catalog))
    assert len(rows) == 97
    assert rows["row_id"] == (0, "bigint", "key", 6)
    assert rows["p_name"] == (1, "string", "categorical", 6)
    assert rows["p_year"] == (4, "int", "numeric", 6)
    assert rows["p_update"] == (5, "date", "unused", 6)
    assert rows["p_mass_error_min"] == (7, "double", "unused", 6)
    assert rows["p_habitable"] == (49, "int", "label", 6)


def test_preview_catalog(answer):
    rows = answer(catalog.preview_catalog).collect()
    assert_same_rows([[row[name] for name in PLANET_COLUMNS] for row in rows], PLANETS)
    assert (rows[0].row_id, rows[0].p_mass) == (1, 7.0)
    assert rows[0].more_numbers == [None, None, 5.5] + [None] * 31
    assert rows[0].more_texts == ["alias"] + [None] * 8


def test_drop_unused_columns(answer):
    result_df = answer(catalog.drop_unused_columns)
    assert result_df.columns[:5] == [
        "row_id",
        "p_year",
        "p_mass_limit",
        "p_radius",
        "p_radius_limit",
    ]
    [row] = result_df.where("row_id = 4").collect()
    assert (len(row), row[:4], row.p_habitable) == (57, (4, 2003, None, 3.0), 1)
    assert row.texts == [None, "Imaging"] + [None] * 16


def test_cast_for_transport(answer):
    result_df = answer(catalog.cast_for_transport).select(
        "row_id", "p_update", "p_habitable"
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint", "string", "float"]
    assert sorted(result_df.collect())[:2] == [(1, "2024-02-09", -1.0), (2, None, 0.0)]


def test_null_counts(answer):
    rows = collect_by_first_column(answer(catalog.null_counts))
    column_names = [
        "p_radius",
        "p_year",
        "p_detection",
        "p_update",
        "p_habitable",
        "s_age",
    ]
    assert len(rows) == 74
    assert [rows[name] for name in column_names] == [
        (1, 1),
        (2, 0),
        (1, 0),
        (5, 0),
        (0, 0),
        (6, 0),
    ]


def test_fill_with_zero(answer):
    rows = collect_by_first_column(answer(cleaning.fill_with_zero))
    assert rows[2] == (*[0] * 54, [None] * 18)
    assert rows[3] == (2004, 0, 40.0, *[0] * 51, [None, ""] + [None] * 16)


def test_assemble_features(answer):
    rows = collect_by_first_column(answer(features.assemble_features))
    assert (rows[1], rows[2]) == ((-1, [0.0] * 54), (0, [0.0] * 54))
    assert rows[6] == (0, [2001.0, 0.0, 1.0] + [0.0] * 51)


def test_outlier_loss_by_column(answer):
    rows = collect_by_first_column(answer(cleaning.outlier_loss_by_column))
    assert len(rows) == 54
    assert rows["p_radius"] == (-2.0, 6.0, 0, 1, 1)
    assert rows["p_year"] == (1998.0, 2006.0, 0, 0, 0)
    assert rows["s_age"] == (None, None, 0, 0, 0)


def test_rank_features_by_quartile(answer):
    rows = collect_by_first_column(answer(features.rank_features_by_quartile))
    assert len(rows) == 41
    # Five rows in five categories give chi-squared = 5, with a p-value of exp(-2.5) * (1 + 2.5).
    assert rows["p_radius"] == (pytest.approx(5), 4, pytest.approx(0.2872975), 1, True)
    assert rows["p_apastron"] == (0.0, 0, 1.0, 2, True)
    assert rows["s_tidal_lock"] == (0.0, 0, 1.0, 41, False)


def test_tied_models_share_a_rank(answer):
    assert sorted(answer(evaluation.rank_models_by_accuracy).collect()) == [
        (1, "a", 4, 3, 0.75, 0.5, 1),
        (1, "b", 4, 3, 0.75, 0.5, 1),
        (1, "c", 2, 1, 0.5, 1.0, 3),
    ]


def test_best_params_require_results_for_all_folds(answer):
    assert sorted(answer(evaluation.pick_best_setting).collect()) == [
        (1, 5, 1, 2, 0.625, True),
        (1, 5, 2, 1, 1.0, False),
        (1, 10, 1, 2, 0.625, False),
    ]


def test_refitting_changes_predictions_for_missing_radius(answer):
    assert collect_by_first_column(answer(scoring.compare_scoring_modes)) == {
        0: (2, 1, 1),
        1: (3, 2, 0),
    }


def test_stream_uses_category_indices_fitted_on_catalog(answer):
    result_df = answer(streams.preprocess_stream_prefitted)
    assert len(result_df.columns) == 1 + 25 + 8
    selected_df = result_df.select(
        "message_id", "p_year", "p_radius", "p_detection_indexed"
    )
    assert sorted(selected_df.collect()) == [
        (1, 2020, 1.0, 2.0),
        (2, 0, 0.0, 3.0),
        (3, 0, 5.0, 3.0),
        (4, 0, 0.0, 3.0),
        (5, 0, 0.0, 3.0),
    ]
