"""End-to-end CLI tests, from CSV ingestion to stored predictions."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler

from exosift.cli import main
from exosift.models.export import restore_mllib_tree
from exosift.models.preparation import Preparation, load_drop_list
from exosift.models.store import SavedModels
from exosift.operators.columns import filter_labelled
from exosift.plans import streams
from exosift.plans.common import read_feed_records, read_catalog, read_table
from exosift.schema import RECORD_FIELDS, feature_candidates, select_record_fields
from exosift.sources.csv_archive import filter_data_lines, restore_files


def run_cli(*words, **options):
    flags = [f"--{name}={value}" for name, value in options.items()]
    main([*words, *flags])


def test_load_train_publish_and_score(spark, awkward_dir, new_table, tmp_path):
    lines_df = read_table(spark, awkward_dir, "catalog_csv_lines")
    csv_dir, model_dir, log_path = (tmp_path / name for name in ("csv", "model", "log"))
    accepted, rejected, scored = map(new_table, ("accepted", "rejected", "scored"))
    restore_files(lines_df, str(csv_dir))

    run_cli("load", csv=csv_dir, table=accepted.name, quarantine=rejected.name)
    run_cli("train", csv=csv_dir, model=model_dir)
    run_cli("publish", csv=csv_dir, messages=log_path)
    run_cli(
        "score",
        messages=log_path,
        model=model_dir,
        table=scored.name,
        checkpoint=tmp_path / "checkpoint",
    )

    row_count = filter_data_lines(lines_df).count()
    assert accepted.read().count() + rejected.read().count() == row_count
    assert scored.read().where("prediction IN (0, 1, 2)").count() == row_count


def test_retrain_and_score_catalog(spark, awkward_dir, new_table, tmp_path):
    catalog_path = f"{awkward_dir}/planet_catalog.parquet"
    table = new_table()
    run_cli("retrain", catalog=catalog_path, model=tmp_path)
    for _ in range(2):
        run_cli("score-catalog", catalog=catalog_path, model=tmp_path, table=table.name)
    assert table.read().count() == spark.read.parquet(catalog_path).count()


def test_imported_tree_predictions_match_mllib_pipeline(
    spark, sample_dir, new_table, tmp_path
):
    labelled_df = filter_labelled(read_catalog(spark, sample_dir))
    stages = [
        Imputer(inputCol="p_radius", outputCol="radius"),
        StringIndexer(inputCol="p_type_temp", outputCol="warmth", handleInvalid="keep"),
        VectorAssembler(inputCols=["warmth", "radius"], outputCol="features"),
        DecisionTreeClassifier(labelCol="p_habitable"),
    ]
    pipeline = Pipeline(stages=stages).fit(labelled_df)
    paths = {name: str(tmp_path / name) for name in ("catalog", "model")}
    tree_path = str(tmp_path / "tree")
    table = new_table()
    pipeline.stages[-1].save(tree_path)
    labelled_df.write.parquet(paths["catalog"])

    with pytest.raises(ValueError, match="has 2 features"):
        run_cli("import-tree", "--features", "p_radius", tree=tree_path, **paths)
    with pytest.raises(ValueError, match="no features named p_moons"):
        run_cli(
            "import-tree", "--features", "p_moons", "p_radius", tree=tree_path, **paths
        )
    run_cli(
        "import-tree", "--features", "p_type_temp", "p_radius", tree=tree_path, **paths
    )
    run_cli("score-catalog", table=table.name, **paths)
    actual, expected = (
        dict(scored_df.select("row_id", "prediction").collect())
        for scored_df in (table.read(), pipeline.transform(labelled_df))
    )
    assert actual == expected


def test_archived_tree_feed_scores_match_mllib(spark, sample_dir, tmp_path):
    model_df = read_table(spark, sample_dir, "imported_model")
    restore_mllib_tree(
        model_df, read_table(spark, sample_dir, "imported_nodes"), str(tmp_path)
    )
    feature_names = model_df.first().feature_names
    preparation = Preparation.fit(
        read_catalog(spark, sample_dir).select(*feature_names)
    )
    records_df = read_feed_records(
        spark, sample_dir, select_record_fields(feature_names)
    )
    features_df = preparation.transform(records_df, "message_id")
    tree = DecisionTreeClassificationModel.load(str(tmp_path))
    vectors_df = VectorAssembler(
        inputCols=feature_names, outputCol=tree.getFeaturesCol()
    ).transform(features_df)
    mllib_rows = tree.transform(vectors_df).collect()
    expected = {
        row.message_id: (*row.probability, row.prediction) for row in mllib_rows
    }
    actual = streams.score_with_imported_tree(spark, sample_dir).collect()
    assert {row.message_id: row[2:] for row in actual} == expected


def test_prepare_batches_applies_saved_drop_list(
    spark, awkward_dir, new_table, tmp_path
):
    table = new_table()
    drop_list_flag = f"--drop-list={tmp_path}"
    run_cli("prune", drop_list_flag, catalog=f"{awkward_dir}/planet_catalog.parquet")
    log_path = f"{awkward_dir}/planet_messages.parquet"
    run_cli("prepare-batches", drop_list_flag, messages=log_path, table=table.name)
    dropped_columns = set(load_drop_list(spark, str(tmp_path)))
    assert "s_dec" in dropped_columns and "s_snow_line" not in dropped_columns
    assert {row.column_name for row in table.read().collect()} == set(
        feature_candidates(RECORD_FIELDS)
    ) - dropped_columns


def test_preparation_and_tuned_tree_are_saved_to_given_paths(
    spark, awkward_dir, new_table, tmp_path
):
    catalog_path, log_path = (
        f"{awkward_dir}/planet_{name}.parquet" for name in ("catalog", "messages")
    )
    table = new_table()
    preparation_dir = tmp_path / "preparation"
    run_cli("fit-preparation", catalog=catalog_path, preparation=preparation_dir)
    run_cli(
        "prepare",
        preparation=preparation_dir,
        messages=log_path,
        table=table.name,
        checkpoint=tmp_path / "run",
    )
    assert table.read().columns == [
        "message_id",
        *Preparation.load(spark, str(preparation_dir)).features,
    ]
    run_cli(
        "tune",
        f"--inputs-of={awkward_dir}",
        catalog=catalog_path,
        model=tmp_path / "model",
    )
    hyperparameters = SavedModels(spark, str(tmp_path / "model")).details()["setting"]
    assert hyperparameters["max_depth"] in (5, 10, 15)


@pytest.mark.parametrize(
    "command",
    [
        "store",
        "store --with-origin",
        "sift --quarantine={table}_quarantine",
        "score --model={data} --model-name=random_forest",
        "score-refit --model={data}",
        "score-once --model={data}",
        "score-latest --model={data} --catalog={data}/planet_catalog.parquet",
        "watch-model hours --model={data}",
        "watch-feed means",
    ],
)
def test_streaming_commands_populate_output_table(
    awkward_dir, new_table, tmp_path, command
):
    table = new_table()
    log_path = f"{awkward_dir}/planet_messages.parquet"
    args = [arg.format(data=awkward_dir, table=table.name) for arg in command.split()]
    run_cli(*args, messages=log_path, table=table.name, checkpoint=tmp_path)
    assert not table.read().isEmpty()


def test_query_writes_result_to_output_directory(spark, awkward_dir, tmp_path):
    run_cli("query", "class_distribution", data=awkward_dir, output=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
