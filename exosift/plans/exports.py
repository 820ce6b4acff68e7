"""Jobs on the catalog's CSV export, stored in the data directory as a table of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.jobs.deploy import train_and_score
from exosift.jobs.ingest import load_export
from exosift.jobs.publish import publish_export
from exosift.jobs.score import score_topic
from exosift.jobs.train import train_from_export
from exosift.models.store import SavedModels
from exosift.plans.common import (
    CSV_LINE_TABLE,
    get_feed_topic,
    pack_extra_columns,
    read_table,
    new_scratch_run,
    new_scratch_table,
)
from exosift.schema import LABEL, RECORD_FIELDS
from exosift.sources.csv_archive import restored
from exosift.sources.csv_export import (
    infer_types,
    is_blank,
    classify_line_error,
    read_fields,
    parse_lines,
)
from exosift.sources.messages import decode
from exosift.sources.topics import FolderTopic
from exosift.storage import materialize, scratch_path


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values. Empty columns default to string."""
    with restored(_read_csv_lines(spark, data_dir)) as csv_path:
        types = materialize(infer_types(read_fields(spark, csv_path)), "types")
    return types.fillna({"data_type": "string"}).select(
        "column_name", "column_no", "data_type"
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file by status: blank, too few or too many fields, type mismatch, valid."""
    line_status = (
        F.when(F.col("line_no") == 0, None)
        .when(is_blank("line_text"), "blank")
        .otherwise(F.coalesce(classify_line_error(), F.lit("valid")))
    )
    statuses = parse_lines(_read_csv_lines(spark, data_dir)).select(
        "file_name", line_status.alias("verdict")
    )
    count_exprs = [
        F.count_if(F.col("verdict") == status).alias(f"{status}_count")
        for status in ("blank", "short", "long", "misfit", "valid")
    ]
    return statuses.groupBy("file_name").agg(
        F.count("verdict").alias("line_count"), *count_exprs
    )


def load_csv_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a typed table, quarantine invalid lines and return the accepted rows."""
    accepted = new_scratch_table(spark, "catalog")
    quarantine = new_scratch_table(spark, "rejected_lines")
    with restored(_read_csv_lines(spark, data_dir), by_file=True) as csv_path:
        load_export(csv_path, accepted, quarantine)
    return accepted.read().select("file_name", *RECORD_FIELDS, *pack_extra_columns())


def publish_csv_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV row as a JSON message and return the payloads with their decoded fields."""
    messages = decode(_publish_csv_to_topic(spark, data_dir).read())
    return messages.selectExpr("CAST(payload AS STRING) AS payload", *RECORD_FIELDS)


def publish_and_score_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV rows to a topic, score the messages and return the predictions."""
    table = new_scratch_table(spark, "predictions")
    fields = ["p_name", "p_year", "p_update", LABEL]
    outputs = ["leaf_no", "prediction"]
    topic = _publish_csv_to_topic(spark, data_dir)
    run = new_scratch_run(spark)
    score_topic(
        topic, data_dir, table, run, fields=fields, outputs=outputs
    ).awaitTermination()
    return table.read().drop("message_id")


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and score the labelled rows with the resulting saved tree."""
    model_path = scratch_path(spark, "model")
    with restored(_read_csv_lines(spark, data_dir)) as csv_path:
        run = train_from_export(spark, csv_path, model_path)
    scored = SavedModels(spark, model_path).scorer().score(run.rows)
    return scored.select("p_name", LABEL, "split", "prediction")


def train_from_csv_and_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and tune on the export, then score the feed using the selected features."""
    model_path = scratch_path(spark, "model")
    table = new_scratch_table(spark, "predictions")
    with restored(_read_csv_lines(spark, data_dir)) as csv_path:
        topic = get_feed_topic(spark, data_dir)
        run = new_scratch_run(spark)
        train_and_score(csv_path, model_path, topic, table, run).awaitTermination()
    return table.read()


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINE_TABLE, spread_by="line_id")


def _publish_csv_to_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    with restored(_read_csv_lines(spark, data_dir)) as csv_path:
        publish_export(spark, csv_path, topic)
    return topic
