"""Tests for the quality grader and the toxicity classifier, evaluated on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from exosift.llm import linear, queries
from exosift.llm.__main__ import main
from exosift.llm.quality import QualityModel
from exosift.llm.toxicity import ToxicityModel, compute_risk_gradients
from tests.llm.support import (
    preserves_clashing_columns,
    make_documents_df,
    make_random_words,
    with_clashing_columns,
)

VOCABULARY = make_random_words(random.Random(0), 300)

# Nonsense words used as placeholders for insults.
INSULTS = ["grozzle", "snurfwit", "blarg"]


@pytest.fixture(scope="module")
def graded():
    """Return (doc_id, text, grade) rows, with more noise injected into lower-grade texts."""
    rng = random.Random(1)

    def make_text(grade):
        words = rng.choices(VOCABULARY, k=120)
        return " ".join(
            word + "###" * (rng.random() < (3 - grade) / 3.5) for word in words
        )

    return [(doc_id, make_text(doc_id % 4), doc_id % 4) for doc_id in range(800)]


@pytest.fixture(scope="module")
def grader(spark, graded):
    ratings = [(doc_id, grade) for doc_id, _, grade in graded[:600]]
    ratings += [(1, None), (None, 2), (2, 17), (5000, 0), ratings[0]]
    ratings = spark.createDataFrame(ratings, "doc_id long, grade int")
    return QualityModel.fit(
        make_documents_df(spark, [row[:2] for row in graded]), ratings, grades=4
    )


def test_grader_is_accurate_on_held_out_texts(spark, graded, grader):
    assert (np.diff(grader.linear.intercepts) > 0).all()
    rows = grader.grade(
        make_documents_df(spark, [row[:2] for row in graded[600:]]), min_grade=2
    ).collect()
    assert np.mean([round(row.expected_grade) == row.doc_id % 4 for row in rows]) > 0.95
    assert np.mean([row.kept == (row.doc_id % 4 >= 2) for row in rows]) > 0.97


def test_grader_save_load_round_trip(spark, graded, grader, tmp_path):
    linear.save_model(spark, grader.linear, str(tmp_path))
    loaded_grader = QualityModel(linear.load_model(spark, str(tmp_path)))
    docs_df = make_documents_df(spark, [row[:2] for row in graded[:20]])
    assert loaded_grader.grade(docs_df).collect() == grader.grade(docs_df).collect()


def test_grader_handles_edge_cases(spark, graded, grader):
    clean_text = graded[603][1]
    noisy_text = graded[600][1]
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (None, clean_text),
        (4, clean_text),
        (4, clean_text),
    ]
    rows += [
        (5, f"{clean_text} " * 2000),
        (6, f"{clean_text} " * 100 + f"{noisy_text} " * 2000),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS kept"
    )
    actual = grader.grade(docs_df, min_grade=2).collect()
    assert [row.kept for row in actual] == [False] * 3 + [True] * 4 + [False]
    assert [row.expected_grade for row in actual[:3]] == [0, 0, 0]
    assert preserves_clashing_columns(actual)
    assert grader.select(docs_df, min_grade=2).collect() == docs_df.collect()[3:7]


def test_toxicity_model_learns_from_positive_and_unlabelled_examples(spark):
    rng = random.Random(2)
    texts = [rng.choices(VOCABULARY, k=rng.randint(5, 80)) for _ in range(1500)]
    for words in texts[::5]:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    rows = list(enumerate(map(" ".join, texts)))
    positives_df = spark.createDataFrame(
        [(n,) for n in [*range(0, 1000, 15), 0, None]], "doc_id long"
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, [*rows[:1000], (-1, None)]), positives_df, prior=0.2
    )

    actual = model.score(make_documents_df(spark, rows[1000:])).collect()
    assert np.mean([row.predicted == (row.doc_id % 5 == 0) for row in actual]) > 0.99

    long_text = " ".join(make_random_words(rng, 200_000))
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "BLARG!!"),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} grozzle."),
    ]
    actual = model.score(
        with_clashing_columns(make_documents_df(spark, edge_cases))
    ).collect()
    assert [row.predicted for row in actual] == [0, 0, 1, 0, 0, 1]
    assert all(0 <= row.score <= 1 for row in actual) and preserves_clashing_columns(
        actual
    )


@pytest.mark.parametrize("unlabelled_margin", [0.5, -6.0])
def test_non_negative_risk_gradients_match_finite_differences(unlabelled_margin):
    prior = 0.3
    is_positive = np.array([True, True, False, False, False])
    margins = np.where(is_positive, 2.0, unlabelled_margin) + np.arange(5) / 10

    def objective(margins):
        scores = linear.sigmoid(margins)
        negative_class_risk = (
            scores[~is_positive].mean() - prior * scores[is_positive].mean()
        )
        return (
            prior * (1 - scores[is_positive]).mean() + negative_class_risk
            if negative_class_risk >= 0
            else -negative_class_risk
        )

    numerical_gradients = [
        (objective(margins + 1e-6 * e) - objective(margins)) / 1e-6 for e in np.eye(5)
    ]
    assert compute_risk_gradients(margins, is_positive, prior) == pytest.approx(
        numerical_gradients, abs=1e-6
    )


def test_models_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "word")])
    grader = QualityModel.fit(
        empty_df, empty_df.selectExpr("doc_id", "0 AS grade"), grades=2
    )
    assert grader.grade(single_doc_df).first().tail_probability == 0.5
    classifier = ToxicityModel.fit(empty_df, empty_df, prior=0.1)
    assert classifier.score(single_doc_df).first().score == pytest.approx(0.1)
    assert (
        grader.grade(empty_df).collect() == classifier.score(empty_df).collect() == []
    )


@pytest.mark.parametrize(
    "query, is_right, least",
    [
        (queries.document_quality, "int(kept) = quality", 0.97),
        (queries.document_toxicity, "predicted = toxic", 0.95),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, query, is_right, least):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = query(spark, sample_dir).join(labels_df, "doc_id")
    assert (
        labelled_df.where("held_out").agg(F.expr(f"avg(int({is_right}))")).first()[0]
        >= least
    )


def test_held_out_labels_have_no_effect_on_scores(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - labels_df.toxic).otherwise(
        labels_df.toxic
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = queries.read_documents(spark, sample_dir).select("doc_id", "text")
    docs_df.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    main(["toxicity", f"--data={tmp_path}", f"--output={tmp_path}/scores"])
    expected = queries.document_toxicity(spark, sample_dir).collect()
    assert sorted(spark.read.parquet(f"{tmp_path}/scores").collect()) == sorted(
        expected
    )
