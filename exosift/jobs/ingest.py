"""Ingestion jobs that load CSV exports and messages into typed tables and quarantine bad input."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exosift.models.preparation import Preparation
from exosift.schema import CATALOG_FIELDS, KEY, RECORD_FIELDS
from exosift.sources.csv_archive import with_file_names
from exosift.sources.csv_export import read_validated
from exosift.sources.messages import decode
from exosift.sources.topics import Topic
from exosift.sources.warehouse import Table
from exosift.storage import cached, temporary_folder
from exosift.streaming.sinks import (
    MicroBatch,
    StreamRun,
    append_to_folder,
    append_to_table,
)

# Lineage columns: the row's source ('catalog' or 'feed') and its id in that source.
ORIGIN_FIELDS = {"origin": "string", "origin_id": "bigint"}


def load_export(csv_path: str, table: Table, quarantine: Table) -> None:
    """Load a CSV export using the catalog schema, overwriting any previous load.

    Valid lines are written to `table`, with ``file_name`` as the first column. Invalid lines go
    to `quarantine` with their ``file_name`` and ``reason``. The files are parsed only once.
    """
    spark = table.spark
    lines = with_file_names(read_validated(spark, csv_path), csv_path)
    with temporary_folder(spark, "load") as staging_dir:
        lines.write.partitionBy("fault").parquet(f"{staging_dir}/lines")
        lines = spark.read.schema(lines.schema).parquet(f"{staging_dir}/lines")
        invalid_lines = lines.where("fault IS NOT NULL")
        quarantine.replace(
            invalid_lines.selectExpr("file_name", "fault AS reason", "line_text")
        )
        table.replace(lines.where("fault IS NULL").select("file_name", *CATALOG_FIELDS))


def decode_to_folder(topic: Topic, output_dir: str, run: StreamRun) -> StreamingQuery:
    """Append each message's ``message_id`` and decoded record to a Parquet folder."""
    records = decode(topic.read_stream()).selectExpr("message_id", *RECORD_FIELDS)
    return append_to_folder(records, output_dir, run)


def store_catalog(catalog: DataFrame, table: Table) -> None:
    """Create the planet table if needed, and idempotently append the catalog's records."""
    table.ensure_for_appends(RECORD_FIELDS)
    table.append_once(catalog.selectExpr(*RECORD_FIELDS), "catalog")


def store_messages(topic: Topic, table: Table, run: StreamRun) -> StreamingQuery:
    """Create the planet table if needed, and append each message's decoded record.

    The records have no key to deduplicate on. If the table was created externally, without a
    partition per append, a failure between writing and checkpointing a batch duplicates it.
    """
    return append_to_table(
        decode(topic.read_stream()).selectExpr(*RECORD_FIELDS), table, run, keys=()
    )


def store_catalog_with_origin(
    catalog: DataFrame,
    table: Table,
    provider: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Idempotently append catalog records with `ORIGIN_FIELDS`, creating the table if needed."""
    table.ensure({**ORIGIN_FIELDS, **RECORD_FIELDS}, provider, partition_by)
    table.append_once(
        _with_origin(catalog, "catalog", KEY), "catalog", list(ORIGIN_FIELDS)
    )


def store_messages_with_origin(
    topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append decoded messages with `ORIGIN_FIELDS` to a table of any format and partitioning."""
    records = _with_origin(decode(topic.read_stream()), "feed", "message_id")
    return append_to_table(records, table, run, list(ORIGIN_FIELDS))


def _with_origin(records: DataFrame, origin: str, key: str) -> DataFrame:
    return records.selectExpr(
        f"'{origin}' AS origin", f"{key} AS origin_id", *RECORD_FIELDS
    )


def store_or_quarantine(
    topic: Topic, table: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Append valid messages to `table`, and malformed ones with raw payloads to `quarantine`."""

    def select_valid(decoded: DataFrame) -> DataFrame:
        return decoded.where("fault IS NULL").selectExpr("message_id", *RECORD_FIELDS)

    def select_malformed(decoded: DataFrame) -> DataFrame:
        return decoded.where("fault IS NOT NULL").selectExpr(
            "message_id",
            "batch_no",
            "length(payload) AS byte_count",
            "fault AS reason",
            "payload",
        )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as decoded:
            batch.append(select_valid(decoded), table)
            batch.append(select_malformed(decoded), quarantine)

    malformed_payload = F.when(F.isnotnull("fault"), F.col("payload"))
    stream = decode(topic.read_stream()).withColumn("payload", malformed_payload)
    table.ensure_for_appends(dict(select_valid(stream).dtypes))
    quarantine.ensure_for_appends(dict(select_malformed(stream).dtypes))
    return run.start(stream, write_batch)


def store_prepared(
    topic: Topic, preparation_path: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Apply a saved `Preparation` to each message, and append its ``message_id`` and features."""
    preparation = Preparation.load(topic.spark, preparation_path)
    stream = decode(
        topic.read_stream(),
        {name: CATALOG_FIELDS[name] for name in preparation.features},
    )
    numeric_fields = {name: CATALOG_FIELDS[name] for name in preparation.fills}
    feature_fields = {
        name: numeric_fields.get(name, "double") for name in preparation.features
    }
    table.ensure_for_appends({"message_id": "bigint", **feature_fields})
    vocabulary = preparation.vocabulary.for_batches()

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as records:
            batch_preparation = replace(
                preparation, vocabulary=vocabulary.trimmed_to(records)
            )
            batch.append(batch_preparation.transform(records, "message_id"), table)

    return run.start(stream.select("message_id", *preparation.features), write_batch)
