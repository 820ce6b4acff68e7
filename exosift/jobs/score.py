"""Scoring jobs: classify the catalog or a topic's messages with a saved model and write the results.

Every job fails before scoring if its input is missing one of the model's features.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exosift.functions.sql import array
from exosift.models.classifier import DECISION_TREE, PROBABILITY_COLUMNS
from exosift.models.preparation import prepare_within_groups, prepared_names
from exosift.models.store import SavedModels
from exosift.schema import KEY, RECORD_FIELDS
from exosift.sources.messages import decode
from exosift.sources.topics import Topic
from exosift.sources.warehouse import KEY_BUCKETS, KeyedTable, Table
from exosift.storage import materialize, scratch_scope
from exosift.streaming.sinks import (
    MicroBatch,
    StreamRun,
    append_to_table,
    upsert_to_table,
)
from exosift.streaming.state import append_deduplicated, with_stateful_session

SERVICE_INTERVAL = "5 seconds"


def score_catalog(
    catalog: DataFrame, model_path: str, table: Table, model_name: str = DECISION_TREE
) -> None:
    """Score the catalog and overwrite `table` with each row's key, name and model outputs."""
    scorer = SavedModels(catalog.sparkSession, model_path).scorer(model_name)
    columns_to_drop = set(catalog.columns) - {KEY, "p_name"}
    table.replace(scorer.score(catalog).drop(*columns_to_drop))


def build_scored_stream(
    topic: Topic,
    model_path: str,
    fields: Sequence[str] = (),
    model_name: str = DECISION_TREE,
) -> DataFrame:
    """Return a stream of a topic's messages with the record's `fields` and the model outputs.

    Features use the fill values and category encodings from training, so each prediction depends
    only on its own message. A malformed message is scored from the fill values. The outputs include
    the model's ``feature_names`` and the message's ``features``, which are computed only if selected.
    """
    scorer = SavedModels(topic.spark, model_path).scorer(model_name)
    message_fields = scorer.message_fields(*fields)
    feature_columns = {
        "feature_names": F.lit(scorer.features.columns),
        "features": F.expr(array(scorer.features.values(message_fields))),
    }
    return scorer.score(decode(topic.read_stream(), message_fields)).withColumns(
        feature_columns
    )


def score_topic(
    topic: Topic,
    model_path: str,
    table: Table,
    run: StreamRun,
    *,
    model_name: str = DECISION_TREE,
    fields: Sequence[str] = tuple(RECORD_FIELDS),
    outputs: Sequence[str] = (*PROBABILITY_COLUMNS, "prediction"),
    tags: Mapping[str, int | str] | None = None,
) -> StreamingQuery:
    """Append each message's ID, its record's `fields` and the model's `outputs` to `table`.

    `tags` are constant columns, such as a run number, that identify the rows written by this run.
    """
    scored_df = build_scored_stream(topic, model_path, fields, model_name)
    output_df = scored_df.selectExpr("message_id", *fields, *outputs)
    tag_columns = {name: F.lit(value) for name, value in (tags or {}).items()}
    return append_to_table(output_df.withColumns(tag_columns), table, run)


def serve_topic(
    topic: Topic,
    model_path: str,
    table: Table,
    checkpoint: str,
    interval: str = SERVICE_INTERVAL,
) -> StreamingQuery:
    """Run `score_topic` as a long-running service.

    The first run starts from the topic's latest offsets. Restarts resume from the checkpoint, so
    they also score messages that arrived while the service was down.
    """
    run = StreamRun(checkpoint, interval)
    run.skip_backlog(topic.read_stream())
    return score_topic(topic, model_path, table, run)


def score_topic_refitting(
    topic: Topic, model_path: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Score with the saved tree, refitting fill values and category encodings on each logged batch.

    Predictions then depend on which messages share a ``batch_no``, so `score_topic` is the better
    default. Kafka does not log batches, so with Kafka each micro-batch is treated as one batch.
    """
    scorer = SavedModels(topic.spark, model_path).scorer()
    features = scorer.message_fields()
    fields = scorer.message_fields("p_name")
    output_schema = {
        "message_id": "bigint",
        "batch_no": "int",
        "p_name": "string",
        "leaf_no": "int",
        "prediction": "int",
    }
    table.ensure_for_appends(output_schema)

    def score_batch(batch: MicroBatch) -> None:
        with scratch_scope(topic.spark):
            batch_df = materialize(
                batch.rows.withColumn("name", F.col("p_name")), "records"
            )
            prepared_df = prepare_within_groups(
                batch_df, features, by="batch_no", row_key="message_id"
            )
            scored_df = scorer.model.score(prepared_df, prepared_names(features))
            batch.append(
                scored_df.withColumn("p_name", F.col("name")).select(*output_schema),
                table,
            )

    records_df = decode(topic.read_stream(whole_batches=True), fields)
    return run.start(records_df.select("message_id", "batch_no", *fields), score_batch)


def score_first_copies(
    topic: Topic, model_path: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append one prediction per distinct payload, dropping duplicate and malformed messages."""
    scorer = SavedModels(topic.spark, model_path).scorer()
    messages_df = with_stateful_session(topic, many_keys=True).read_stream(
        whole_batches=True
    )
    scored_df = scorer.score(
        decode(messages_df, scorer.message_fields("p_name"))
    ).where("fault IS NULL")
    columns = ["message_id", "batch_no", "p_name", "prediction"]
    return append_deduplicated(scored_df, columns, table, run)


def keep_latest_predictions(
    catalog: DataFrame,
    topic: Topic,
    model_path: str,
    table: Table,
    run: StreamRun,
    buckets: int = KEY_BUCKETS,
) -> StreamingQuery:
    """Seed `table` from the catalog, then upsert the latest prediction for each named planet.

    The row with the latest ``p_update`` is kept, treating null as the oldest. Ties prefer the feed
    over the catalog, then the highest ID, so the result does not depend on arrival order. Of the
    table's `buckets`, a micro-batch rewrites only those that contain one of its planets.
    """
    scorer = SavedModels(topic.spark, model_path).scorer()

    def score_records(records_df: DataFrame, origin: str, id_column: str) -> DataFrame:
        return scorer.score(records_df.where("p_name != ''")).selectExpr(
            "p_name",
            f"'{origin}' AS origin",
            f"{id_column} AS origin_id",
            "p_update",
            "p_radius",
            "prediction",
        )

    keyed_table = KeyedTable(
        table, ["p_name"], ["p_update", "origin", "origin_id"], buckets
    )
    keyed_table.seed(score_records(catalog, "catalog", KEY))
    fields = scorer.message_fields("p_name", "p_update", "p_radius")
    feed_df = score_records(decode(topic.read_stream(), fields), "feed", "message_id")
    return upsert_to_table(feed_df, keyed_table, run)
