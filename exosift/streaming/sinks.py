"""Streaming sinks with exactly-once output across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from exosift.sources.warehouse import KeyedTable, Table
from exosift.storage import Location


class MicroBatch(NamedTuple):
    """A micro-batch whose number and idempotency token are stable across restarts.

    `may_repeat` is true only for the first batch after a restart, which may already be written.
    """

    rows: DataFrame
    number: int
    token: str
    may_repeat: bool

    def append(
        self, rows: DataFrame, table: Table, keys: Sequence[str] = ("message_id",)
    ) -> None:
        """Append rows derived from this batch, skipping any written by an earlier attempt."""
        table.append_once(rows, self.token, keys, self.may_repeat)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an `interval`, the query processes all available data and stops. With one, such as
    '10 seconds', it keeps running on a processing-time trigger.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint and trigger."""
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the streaming query and pass each micro-batch to `handler`."""
        may_repeat = self._has_started(stream)

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            nonlocal may_repeat
            # The query ID is tied to the checkpoint, so queries sharing a table get unique tokens.
            query_id = rows.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if not query_id:
                raise RuntimeError(
                    "the stream's id is unknown; PYSPARK_PIN_THREAD must stay on"
                )
            handler(MicroBatch(rows, batch_id, f"{query_id}-{batch_id}", may_repeat))
            may_repeat = False

        return self.writer(stream).outputMode(mode).foreachBatch(process_batch).start()

    def skip_backlog(self, source: DataFrame) -> None:
        """Advance a new checkpoint past all available data. No-op for an existing checkpoint.

        A stateless query subsequently started on the same source sees only new data.
        """
        if not self._has_started(source):
            StreamRun(self.checkpoint).start(
                source, lambda batch: None
            ).awaitTermination()

    def _has_started(self, stream: DataFrame) -> bool:
        return bool(Location(stream.sparkSession, self.checkpoint).names())


def wait_until_idle(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available data."""
    # The first call may return after a source poll that began before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def append_to_folder(
    stream: DataFrame, output_dir: str, run: StreamRun
) -> StreamingQuery:
    """Append a stream to a Parquet directory. The query must be the directory's only writer."""
    return run.writer(stream).format("parquet").start(output_dir)


def append_to_table(
    stream: DataFrame,
    table: Table,
    run: StreamRun,
    keys: Sequence[str] = ("message_id",),
) -> StreamingQuery:
    """Append a stream to a table, creating it if needed. The table may contain other rows.

    `keys` uniquely identify a row in the stream; see `Table.append_once`.
    """
    table.ensure_for_appends(dict(stream.dtypes))
    return run.start(stream, lambda batch: batch.append(batch.rows, table, keys))


def upsert_to_table(
    stream: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert a stream into a keyed table, inserting new keys and replacing outdated rows."""
    table.ensure(dict(stream.dtypes))
    return run.start(stream, lambda batch: table.merge(batch.rows))
