"""Stateful streaming: running aggregates and message deduplication.

Both use streaming aggregations. Partial aggregation before the shuffle means that a hot key
costs no more than any other. There is no watermark, so late messages are always processed
and duplicates are always detected.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exosift.session import is_local, clone_session
from exosift.sources.topics import Topic
from exosift.sources.warehouse import KeyedTable, Table
from exosift.streaming.sinks import MicroBatch, StreamRun

REVISION = "revision"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Keep unbounded state off-heap in RocksDB, and checkpoint only its changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_stateful_session(topic: Topic, *, many_keys: bool) -> Topic:
    """Return a copy of the topic bound to a cloned session tuned for stateful streaming.

    Set `many_keys` if key cardinality grows with the data. Each state partition writes files in
    every micro-batch, so low-cardinality state uses a single partition. High-cardinality state
    uses one partition per core locally and keeps the configured count on a cluster.
    """
    settings = (
        dict(_LARGE_STATE_SETTINGS) if many_keys else {_SHUFFLE_PARTITIONS_SETTING: "1"}
    )
    if many_keys and is_local(topic.spark):
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            topic.spark.sparkContext.defaultParallelism
        )
    return replace(topic, spark=clone_session(topic.spark, settings))


def upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    run: StreamRun,
    buckets: int = 1,
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregate by upserting changed rows on `keys`.

    The ``revision`` column holds the ID of the micro-batch that last updated each row. The table
    is tied to its checkpoint: a new checkpoint requires a new table.
    """
    keyed_table = KeyedTable(table, keys, [REVISION], buckets)
    keyed_table.ensure({**dict(aggregate_df.dtypes), REVISION: "bigint"})

    def upsert_batch(batch: MicroBatch) -> None:
        keyed_table.merge(
            batch.rows.withColumn(REVISION, F.lit(batch.number).cast("bigint"))
        )

    return run.start(aggregate_df, upsert_batch, mode="update")


def append_deduplicated(
    messages: DataFrame, columns: Sequence[str], table: Table, run: StreamRun
) -> StreamingQuery:
    """Deduplicate messages by payload and append `columns` from each first occurrence.

    State is keyed by the payload's SHA-256 digest rather than the payload. ``dropDuplicates``
    would shuffle all duplicates to one task and keep an arbitrary row, so an aggregation selects
    the row with the lowest batch number and message ID instead. A payload is new if all its
    occurrences so far are in the same micro-batch, identified by ``current_timestamp``. Read the
    topic with ``whole_batches=True`` so that a duplicate is never processed before the original.
    """
    first_message = F.min_by(F.struct(*columns), F.struct("batch_no", "message_id"))
    deduplicated_df = (
        messages.withColumn("seen_at", F.current_timestamp())
        .groupBy(F.unhex(F.sha2("payload", 256)).alias("digest"))
        .agg(
            first_message.alias("first"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
    )
    new_messages_df = deduplicated_df.where("is_new").select("first.*")
    table.ensure_for_appends(dict(new_messages_df.dtypes))
    return run.start(
        new_messages_df, lambda batch: batch.append(batch.rows, table), mode="update"
    )
