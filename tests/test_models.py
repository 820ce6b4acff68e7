"""Tests for scoring, exporting, saving and loading models."""

import random
from collections import Counter

import pytest

from exosift.models.classifier import (
    DECISION_TREE,
    MODEL_NAMES,
    PROBABILITY_COLUMNS,
    RANDOM_FOREST,
    Scorer,
)
from exosift.models.export import export_model
from exosift.models.features import Feature, FeatureSpec
from exosift.models.store import SavedModels, save_models
from exosift.models.training import predict, cache_training_set
from exosift.models.trees import Node, Tree
from exosift.operators.columns import filter_labelled
from exosift.plans.common import read_catalog
from exosift.schema import RECORD_FIELDS
from tests import awkward
from tests.support import assert_same_rows, make_df, get_decision_path

LEAF = Node(0, -1, -1, -1, 0.0, [], [2, 5, 5])


@pytest.mark.parametrize("depth", [0, 5, 10])
def test_tree_scoring_matches_reference_traversal(spark, depth):
    rng = random.Random(depth)
    nodes = [Node(**node) for node in awkward.make_tree_nodes(rng, depth)]
    input_cols = [f"x{i}" for i in range(15)]
    vectors = [
        [rng.choice([-4, 0, 0.5, 3, 5, 8, 12]) for _ in input_cols] for _ in range(300)
    ]
    df = make_df(spark, vectors, ", ".join(f"{name} double" for name in input_cols))
    for row in Tree(nodes).score(df, input_cols).collect():
        assert row.leaf_no == get_decision_path(nodes, row)[-1].node_no


def test_scores_deep_unbalanced_tree(spark):
    splits = [Node(i, 100 + i, i + 1, 0, float(i), [], [1, 1, 1]) for i in range(60)]
    leaves = [LEAF._replace(node_no=i) for i in (60, *range(100, 160))]
    scored_df = Tree(splits + leaves).score(spark.range(61), ["id"])
    assert [row.leaf_no for row in scored_df.collect()] == [*range(100, 160), 60]


def test_prediction_tie_resolves_to_lowest_class():
    assert LEAF.prediction == 1


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        [LEAF, LEAF],
        [LEAF._replace(node_no=1)],
        [LEAF._replace(left_child=0, right_child=0)],
    ],
)
def test_rejects_malformed_tree(nodes):
    with pytest.raises(ValueError, match="whole tree"):
        Tree(nodes)


@pytest.mark.parametrize(
    "feature",
    [
        Feature("p_flux", 0.0),
        Feature("p_habitable", 0.0),
        Feature("p_update", 0.0),
        Feature("p_radius", 1.0, ("large",)),
    ],
)
def test_rejects_features_incompatible_with_message_schema(feature):
    with pytest.raises(ValueError, match="feature"):
        FeatureSpec([feature]).check(RECORD_FIELDS)


def test_tree_features_exclude_high_cardinality_columns(spark):
    df = spark.range(1000).selectExpr(
        "string(id) AS name",
        "string(id % 300) AS just_too_wide",
        "string(id % 299) AS narrow",
    )
    assert FeatureSpec.fit_for_trees(df, df.columns, 300).columns == ["narrow"]


def test_loaded_models_match_fitted_model_predictions(spark, sample_dir, tmp_path):
    spec = SavedModels(spark, sample_dir).features()
    df = filter_labelled(read_catalog(spark, sample_dir)).select(
        "row_id", "p_habitable", *spec.columns
    )
    with cache_training_set(df, spec) as training_set:
        fitted_models = training_set.fit_each(MODEL_NAMES) | {
            DECISION_TREE: training_set.fit(maxDepth=15)
        }
    exported_models = {
        name: export_model(spark, model) for name, model in fitted_models.items()
    }
    save_models(spark, str(tmp_path), spec, exported_models)
    for name, model in fitted_models.items():
        scorer = SavedModels(spark, str(tmp_path)).scorer(name)
        expected_df = predict(model, df)
        assert_same_rows(
            scorer.score(df).select(expected_df.columns).collect(),
            expected_df.collect(),
        )


def test_tree_splits_strings_as_unordered_categories(spark):
    df = spark.range(700).selectExpr(
        "string(id % 7) AS text", "int(id % 7 % 2) AS p_habitable"
    )
    with cache_training_set(df, FeatureSpec.fit(df, ["text"], 300)) as training_set:
        tree = export_model(spark, training_set.fit(maxDepth=1))
    assert tree.nodes[0].left_codes in ([0, 2, 4, 6], [1, 3, 5])


@pytest.mark.parametrize("listed", [40, 301])
def test_categories_stay_unordered_when_vocabulary_exceeds_rows_or_bins(spark, listed):
    spec = FeatureSpec([Feature("text", float(listed), tuple(map(str, range(listed))))])
    df = spark.range(listed + 1).selectExpr(
        "string(id) AS text", "int(id % 2) AS p_habitable"
    )
    train_df = df.where(f"int(text) BETWEEN {listed - 30} AND {listed - 1}")
    with cache_training_set(train_df, spec) as training_set:
        fitted_model = training_set.fit(maxDepth=1)
    scorer = Scorer(spec, export_model(spark, fitted_model))
    assert training_set.row_count == 30 and scorer.model.nodes[0].left_codes
    leaf_label_counts = Counter(
        (row.leaf_no, row.p_habitable) for row in scorer.score(train_df).collect()
    )
    for leaf in scorer.model.nodes[1:]:
        assert leaf.class_counts == [
            leaf_label_counts[leaf.node_no, label] for label in range(3)
        ]
    expected_df = predict(fitted_model, df)
    assert_same_rows(
        scorer.score(df).select(expected_df.columns).collect(), expected_df.collect()
    )


def test_rejects_more_categories_than_bins(spark):
    df = spark.range(301).selectExpr("string(id) AS text", "0 AS p_habitable")
    with cache_training_set(df, FeatureSpec.fit(df, ["text"], 301)) as training_set:
        with pytest.raises(ValueError, match="text has 301 categories"):
            training_set.fit()


def test_random_forest_is_independent_of_input_file_count(spark, sample_dir, tmp_path):
    spec = SavedModels(spark, sample_dir).features()
    forests = []
    df = filter_labelled(read_catalog(spark, sample_dir)).select(
        "row_id", "p_habitable", *spec.columns
    )
    for num_files in (1, 8):
        df.repartition(num_files).write.parquet(str(tmp_path / str(num_files)))
        with cache_training_set(
            spark.read.parquet(str(tmp_path / str(num_files))), spec
        ) as training_set:
            forests.append(export_model(spark, training_set.fit(RANDOM_FOREST)))
    assert [tree.nodes for tree in forests[0].trees] == [
        tree.nodes for tree in forests[1].trees
    ]


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_trains_on_small_single_class_dataset(spark, name):
    df = make_df(
        spark, [(1, "a", 0.5), (1, None, None)], "p_habitable int, t string, x double"
    )
    spec = FeatureSpec([Feature("t", 4.0, tuple("abcd")), Feature("x", 1.0)])
    with cache_training_set(df, spec) as training_set:
        model = export_model(spark, training_set.fit(name))
    scored_df = Scorer(spec, model).score(df).select(*PROBABILITY_COLUMNS, "prediction")
    assert scored_df.collect() == [(0, 1, 0, 1)] * 2


def test_save_creates_new_version_without_affecting_existing_readers(spark, tmp_path):
    path = str(tmp_path)
    spec = FeatureSpec([Feature("p_name", 1.0, tuple(awkward.EDGE_CASE_STRINGS))])
    save_models(spark, path, spec, {DECISION_TREE: Tree([LEAF])}, {"save": 1})
    reader = SavedModels(spark, path)
    save_models(spark, path, spec, {DECISION_TREE: Tree([LEAF])}, {"save": 2})
    assert (reader.details(), SavedModels(spark, path).details()) == (
        {"save": 1},
        {"save": 2},
    )
    assert reader.features() == spec
    with pytest.raises(ValueError, match="0 trees"):
        reader.model("random_forest")
