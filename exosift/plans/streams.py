"""Streaming jobs that run until the message log in the data directory is fully consumed.

Each query reads the log in place and returns the output written by its job.
"""

from pyspark.sql import DataFrame, SparkSession

from exosift.functions.sql import to_ddl
from exosift.jobs import deploy, ingest, monitor, score
from exosift.jobs.train import retrain_for_messages
from exosift.models.export import restore_mllib_tree
from exosift.models.preparation import Preparation, scoring_fields
from exosift.operators.categories import INDEXED_SUFFIX, Vocabulary, assign_codes
from exosift.operators.reshape import reindex_by_column
from exosift.plans.common import (
    get_feed_topic,
    read_catalog,
    read_table,
    new_scratch_run,
    new_scratch_table,
)
from exosift.schema import (
    LABEL,
    RECORD_FIELDS,
    numeric_candidates,
    categorical_candidates,
)
from exosift.sources.topics import open_topic
from exosift.sources.warehouse import Table
from exosift.storage import scratch_path
from exosift.streaming.state import REVISION

# Prefix of the Spark config keys read by `score_live_topic`.
LIVE_SETTINGS = "spark.exosift.live"


def decode_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's JSON messages into flat, typed records."""
    output_dir = scratch_path(spark, "records")
    ingest.decode_to_folder(
        get_feed_topic(spark, data_dir), output_dir, new_scratch_run(spark)
    ).awaitTermination()
    return spark.read.schema(f"message_id bigint, {to_ddl(RECORD_FIELDS)}").parquet(
        output_dir
    )


def append_stream_to_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the planet table from the catalog, then append the feed in a separate streaming job."""
    table = new_scratch_table(spark, "planets")
    ingest.store_catalog(read_catalog(spark, data_dir), table)
    ingest.store_messages(
        get_feed_topic(spark, data_dir), table, new_scratch_run(spark)
    ).awaitTermination()
    return table.read()


def append_stream_to_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a year-partitioned ORC catalog table and report each row's partition."""
    table = new_scratch_table(spark, "planets")
    ingest.store_catalog_with_origin(
        read_catalog(spark, data_dir), table, "orc", ["p_year"]
    )
    topic = get_feed_topic(spark, data_dir)
    run = new_scratch_run(spark)
    ingest.store_messages_with_origin(topic, table, run).awaitTermination()
    partition_dir_expr = (
        r"nullif(regexp_extract(input_file_name(), r'/(p_year=-?\d+)/[^/]*\z'), '')"
    )
    return table.read().selectExpr(
        *ingest.ORIGIN_FIELDS, *RECORD_FIELDS, f"{partition_dir_expr} AS year_folder"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed messages so they are not mistaken for all-null records."""
    records = new_scratch_table(spark, "records")
    quarantine = new_scratch_table(spark, "quarantine")
    topic = get_feed_topic(spark, data_dir)
    run = new_scratch_run(spark)
    ingest.store_or_quarantine(topic, records, quarantine, run).awaitTermination()
    return quarantine.read().drop("payload")


def preprocess_stream_prefitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed with a vocabulary fitted once on the catalog and zero-fill missing values."""
    fields = scoring_fields()
    categorical_columns = categorical_candidates(fields)
    fill_values = dict.fromkeys(numeric_candidates(fields), 0.0)
    path = scratch_path(spark, "preparation")
    vocabulary = Vocabulary.fit(read_catalog(spark, data_dir), categorical_columns)
    Preparation(list(fields), fill_values, vocabulary).save(path)
    table = new_scratch_table(spark, "prepared")
    ingest.store_prepared(
        get_feed_topic(spark, data_dir), path, table, new_scratch_run(spark)
    ).awaitTermination()
    return table.read().withColumnsRenamed(
        {name: name + INDEXED_SUFFIX for name in categorical_columns}
    )


def score_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every feed message with the saved tree, and store it with its prediction."""
    table = new_scratch_table(spark, "predictions")
    score.score_topic(
        get_feed_topic(spark, data_dir), data_dir, table, new_scratch_run(spark)
    ).awaitTermination()
    return table.read()


def score_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorer as a long-running service on a configured topic and return its output table.

    The config keys under `LIVE_SETTINGS` are ``messages`` (broker address or log path), ``table``,
    ``checkpoint`` and ``seconds`` (run duration). The service starts from the latest offsets. If
    ``messages`` is unset there is no live source, so the data directory's log is scored instead.
    """

    def get_setting(name: str) -> str:
        return spark.conf.get(f"{LIVE_SETTINGS}.{name}")

    if spark.conf.get(f"{LIVE_SETTINGS}.messages", None) is None:
        return score_stream_to_table(spark, data_dir)
    topic = open_topic(spark, get_setting("messages"), starting_offsets="latest")
    table = Table(spark, get_setting("table"))
    timeout_seconds = float(get_setting("seconds"))
    query = score.serve_topic(topic, data_dir, table, get_setting("checkpoint"))
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()
    return table.read()


def score_with_imported_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with an externally trained tree stored in MLlib format."""
    model_df = read_table(spark, data_dir, "imported_model")
    model_path = scratch_path(spark, "tree")
    restore_mllib_tree(
        model_df, read_table(spark, data_dir, "imported_nodes"), model_path
    )
    feature_names = model_df.first().feature_names
    catalog = read_catalog(spark, data_dir)
    topic = get_feed_topic(spark, data_dir)
    table = new_scratch_table(spark, "predictions")
    query = deploy.import_and_score(
        model_path, feature_names, catalog, topic, table, new_scratch_run(spark)
    )
    query.awaitTermination()
    return table.read()


def score_stream_refit_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged batch with imputation and encoding refitted on that batch."""
    table = new_scratch_table(spark, "predictions")
    run = new_scratch_run(spark)
    score.score_topic_refitting(
        get_feed_topic(spark, data_dir), data_dir, table, run
    ).awaitTermination()
    return table.read()


def score_stream_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed messages and store one prediction per distinct message."""
    table = new_scratch_table(spark, "predictions")
    run = new_scratch_run(spark)
    score.score_first_copies(
        get_feed_topic(spark, data_dir), data_dir, table, run
    ).awaitTermination()
    return table.read()


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored feed into the scored catalog, keeping the latest prediction per planet."""
    table = new_scratch_table(spark, "latest_predictions")
    run = new_scratch_run(spark)
    catalog = read_catalog(spark, data_dir)
    topic = get_feed_topic(spark, data_dir)
    score.keep_latest_predictions(
        catalog, topic, data_dir, table, run
    ).awaitTermination()
    return table.read()


def retrain_and_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the catalog, save and reload it, then score the feed."""
    model_path = scratch_path(spark, "model")
    table = new_scratch_table(spark, "predictions")
    retrain_for_messages(read_catalog(spark, data_dir), model_path)
    score.score_topic(
        get_feed_topic(spark, data_dir),
        model_path,
        table,
        new_scratch_run(spark),
        fields=[LABEL],
    ).awaitTermination()
    return table.read().select("message_id", LABEL, "prediction")


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running confusion matrix of the saved tree's predictions on labelled messages."""
    table = new_scratch_table(spark, "confusion")
    run = new_scratch_run(spark)
    monitor.track_confusion(
        get_feed_topic(spark, data_dir), data_dir, table, run
    ).awaitTermination()
    return table.read().drop(REVISION)


def stream_hourly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the predicted class distribution and the tree's confidence by event-time hour."""
    table = new_scratch_table(spark, "hours")
    run = new_scratch_run(spark)
    monitor.track_hours(
        get_feed_topic(spark, data_dir), data_dir, table, run
    ).awaitTermination()
    return table.read().drop(REVISION)


def stream_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running missing-value counts and means over the whole feed.

    These means are more stable imputation values than those of a single batch.
    """
    table = new_scratch_table(spark, "means")
    run = new_scratch_run(spark)
    monitor.track_means(get_feed_topic(spark, data_dir), table, run).awaitTermination()
    count_columns = ["missing_count", "value_count"]
    means = reindex_by_column(
        table.read().drop("column_name"),
        numeric_candidates(RECORD_FIELDS),
        count_columns,
    )
    return means.select("column_name", *count_columns, "mean_value")


def stream_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running category counts over the whole feed and derive frequency-ranked codes."""
    table = new_scratch_table(spark, "categories")
    run = new_scratch_run(spark)
    monitor.track_categories(
        get_feed_topic(spark, data_dir), table, run
    ).awaitTermination()
    return assign_codes(table.read().drop(REVISION)).withColumnRenamed(
        "row_count", "message_count"
    )
