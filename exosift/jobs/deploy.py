"""Pipelines that train or import a model, then score messages using only the saved artifacts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from exosift.jobs.score import score_topic
from exosift.jobs.train import import_tree, train_from_export
from exosift.schema import LABEL
from exosift.sources.topics import Topic
from exosift.sources.warehouse import Table
from exosift.storage import temporary_folder
from exosift.streaming.sinks import StreamRun


def train_and_score(
    csv_path: str, model_path: str, topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Train on a CSV export, then append each message's label, features and prediction."""
    train_from_export(topic.spark, csv_path, model_path)
    output_columns = ["feature_names", "features", "prediction"]
    return score_topic(
        topic, model_path, table, run, fields=[LABEL], outputs=output_columns
    )


def import_and_score(
    mllib_path: str,
    feature_columns: Sequence[str],
    catalog: DataFrame,
    topic: Topic,
    table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Import an MLlib decision tree, then append each message's planet name and prediction.

    `feature_columns` lists the tree's features in order, and `catalog` is its training data.
    """
    with temporary_folder(topic.spark, "model") as model_path:
        import_tree(catalog, mllib_path, feature_columns, model_path)
        return score_topic(topic, model_path, table, run, fields=["p_name"])
