"""Shared query inputs, and scratch tables and checkpoints for queries that run a whole job."""

from pyspark.sql import Column, DataFrame, SparkSession

from exosift.operators.columns import to_double_array, to_string_array
from exosift.schema import EXTRA_FIELDS, Fields, is_numeric
from exosift.sources.dataset import repartition_small_input, table_path
from exosift.sources.messages import decode
from exosift.sources.topics import FolderTopic
from exosift.sources.warehouse import Table, ensure_database
from exosift.storage import scratch_path, unique_name
from exosift.streaming.sinks import StreamRun

CATALOG_TABLE = "planet_catalog"
MESSAGE_TABLE = "planet_messages"
CSV_LINE_TABLE = "catalog_csv_lines"
HOLDOUT_TABLE = "holdout_pairs"
TUNING_TABLE = "tuning_pairs"


def read_table(
    spark: SparkSession, data_dir: str, table: str, spread_by: str | None = None
) -> DataFrame:
    """Read a Parquet table.

    Pass its key as `spread_by` if expensive per-row work follows (see `repartition_small_input`).
    """
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    return repartition_small_input(df, path, spread_by) if spread_by else df


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed planet catalog."""
    return read_table(spark, data_dir, CATALOG_TABLE)


def get_feed_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the planet feed topic, backed by the data directory's message log."""
    return FolderTopic(spark, table_path(data_dir, MESSAGE_TABLE))


def read_feed_records(spark: SparkSession, data_dir: str, fields: Fields) -> DataFrame:
    """Return ``message_id``, ``batch_no`` and the decoded `fields` of every feed message."""
    records_df = decode(get_feed_topic(spark, data_dir).read(), fields)
    return records_df.selectExpr("message_id", "batch_no", *fields)


def pack_extra_columns() -> list[Column]:
    """Pack catalog columns outside the message schema into ``more_numbers`` and ``more_texts``."""
    numeric_columns = [
        name for name, data_type in EXTRA_FIELDS.items() if is_numeric(data_type)
    ]
    string_columns = [name for name in EXTRA_FIELDS if name not in numeric_columns]
    return [
        to_double_array(numeric_columns).alias("more_numbers"),
        to_string_array(string_columns).alias("more_texts"),
    ]


def new_scratch_table(spark: SparkSession, name: str) -> Table:
    """Create a database in shared scratch space and return a handle to a table not yet created in it."""
    database = unique_name("exosift")
    ensure_database(spark, database, scratch_path(spark, "database"))
    return Table(spark, f"{database}.{name}")


def new_scratch_run(spark: SparkSession) -> StreamRun:
    """Return a streaming run that uses a new checkpoint, processes the available data and stops."""
    return StreamRun(scratch_path(spark, "checkpoint"))
