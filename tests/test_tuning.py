"""Tests for cross-validation, checking parity with separate MLlib fits and Spark job counts."""

import itertools

import pytest

from exosift.models.features import Feature, FeatureSpec
from exosift.models.training import predict, cache_training_set
from exosift.models.tuning import cross_validate
from exosift.session import map_concurrently
from exosift.storage import unique_name

FEATURE_SPEC = FeatureSpec(
    [
        *(Feature(name, 0.0) for name in ("smooth", "often_zero", "constant")),
        *(
            Feature(name, float(cardinality), tuple(map(str, range(cardinality))))
            for name, cardinality in (("few", 7), ("many", 20), ("single", 1))
        ),
    ]
)


def make_noisy_rows(spark, num_rows):
    """Return a DataFrame covering every feature type, with null categories only in fold 0."""

    def hash_bucket_sql(salt, num_buckets):
        return f"pmod(xxhash64(id, {salt}), {num_buckets})"

    label_sql = f"({hash_bucket_sql(1, 9973)} DIV 3000 + {hash_bucket_sql(3, 7)} % 2 + {hash_bucket_sql(4, 20)} DIV 8) % 3"
    return spark.range(num_rows).selectExpr(
        "id AS row_id",
        "int(id % 3) AS fold_no",
        f"{hash_bucket_sql(1, 9973)} / 7 - 500 AS smooth",
        f"double(greatest({hash_bucket_sql(2, 90)} - 50, 0)) AS often_zero",
        "1D AS constant",
        f"IF(id % 30 = 0, NULL, string({hash_bucket_sql(3, 7)})) AS few",
        f"IF(id % 33 = 0, NULL, string({hash_bucket_sql(4, 20)})) AS many",
        "'0' AS single",
        f"int(IF({hash_bucket_sql(5, 10)} = 0, {hash_bucket_sql(6, 3)}, {label_sql})) AS p_habitable",
    )


@pytest.mark.parametrize("count, max_bins", [(40, 300), (900, 300), (30_000, 32)])
def test_scores_match_mllib_trees(spark, count, max_bins):
    with cache_training_set(
        make_noisy_rows(spark, count), FEATURE_SPEC, ["fold_no"], max_bins
    ) as dataset:
        scores = cross_validate(dataset, depths=(9,), leaf_sizes=(1, 4))
        with dataset.laid_out(fits=6) as shared_dataset:

            def compute_accuracy(trial):
                min_rows, fold = trial
                training_set = shared_dataset.where(f"fold_no != {fold}")
                validation_df = shared_dataset.examples.where(f"fold_no = {fold}")
                scored_df = training_set.fit(
                    maxDepth=9, minInstancesPerNode=min_rows
                ).transform(validation_df)
                return (
                    scored_df.where("prediction = p_habitable").count()
                    / validation_df.count()
                )

            expected = map_concurrently(
                spark, compute_accuracy, itertools.product((1, 4), range(3)), 6
            )
    assert [accuracy for score in scores for accuracy in score.accuracies] == expected


def test_larger_param_grid_does_not_add_spark_jobs(spark):
    sc = spark.sparkContext

    def count_jobs(leaf_sizes):
        job_group = unique_name("tuning")
        with cache_training_set(
            make_noisy_rows(spark, 900), FEATURE_SPEC, ["fold_no"]
        ) as dataset:
            sc.setLocalProperty("spark.jobGroup.id", job_group)
            try:
                cross_validate(dataset, depths=(3,), leaf_sizes=leaf_sizes)
            finally:
                sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs((1, 2, 4)) <= count_jobs((1,))


def test_filtering_predictions_does_not_duplicate_udf_calls(spark):
    input_df = make_noisy_rows(spark, 90)
    with cache_training_set(input_df, FEATURE_SPEC) as dataset:
        scored_df = predict(dataset.fit(maxDepth=1), input_df)

    def count_udf_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("UDF(")

    assert (
        count_udf_calls(scored_df.where("prediction > 0"))
        == count_udf_calls(scored_df)
        > 0
    )


def test_single_class_dataset_has_perfect_accuracy(spark):
    df = make_noisy_rows(spark, 90).where("p_habitable = 2")
    with cache_training_set(df, FEATURE_SPEC.subset(["few"]), ["fold_no"]) as dataset:
        assert {score.mean_accuracy for score in cross_validate(dataset)} == {1}


def test_rejects_feature_with_more_categories_than_bins(spark):
    with (
        cache_training_set(
            make_noisy_rows(spark, 900), FEATURE_SPEC, ["fold_no"], max_bins=10
        ) as dataset,
        pytest.raises(ValueError, match="many has 20 categories"),
    ):
        cross_validate(dataset)
