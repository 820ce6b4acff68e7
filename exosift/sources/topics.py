"""Message topics backed by Kafka or by a Parquet log directory.

Both expose the `MESSAGE_COLUMNS` schema, so every job can run on either backend.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.sources.dataset import repartition_small_input
from exosift.storage import Location

# The topic that planet records are published to.
PLANET_TOPIC = "topic2"

MESSAGE_COLUMNS = "message_id bigint, topic string, batch_no int, sent_at timestamp_ntz, payload binary"

# Decoding costs far more than reading, so use small row groups to increase parallelism.
LOG_FILE_OPTIONS = {"parquet.block.size": str(2 * 1024 * 1024)}

_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITION_LIMIT = 2**16

# Per-core limits on micro-batch size, so that a failure reprocesses a single batch
# rather than the whole backlog.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    """A named sequence of messages."""

    spark: SparkSession

    def publish(self, payloads: DataFrame) -> None:
        """Publish each row's ``payload`` as a message with no key."""

    def read_stream(self, whole_batches: bool = False) -> DataFrame:
        """Return the messages as a streaming DataFrame.

        By default, a backlog is split into size-limited micro-batches. Set `whole_batches` if a
        job needs all available messages with the same ``batch_no`` in one micro-batch.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet log. Streams start from the beginning of the log."""

    spark: SparkSession
    path: str
    name: str = PLANET_TOPIC

    def publish(self, payloads: DataFrame) -> None:
        """Append the payloads as the log's next batch. Concurrent publishers are not supported."""
        Location(self.spark, self.path).make_folder()
        next_id, next_batch = (
            self._read_log()
            .selectExpr(
                "coalesce(max(message_id) + 1, 0)", "coalesce(max(batch_no) + 1, 0)"
            )
            .first()
        )
        payloads.select(
            (F.monotonically_increasing_id() + next_id).alias("message_id"),
            F.lit(self.name).alias("topic"),
            F.lit(next_batch).alias("batch_no"),
            F.expr(_to_utc_timestamp_ntz("current_timestamp()")).alias("sent_at"),
            F.col("payload").cast("binary"),
        ).write.mode("append").options(**LOG_FILE_OPTIONS).parquet(self.path)

    def read(self) -> DataFrame:
        """Return the messages logged so far as a batch DataFrame."""
        return repartition_small_input(
            self._own_messages(self._read_log()), self.path, "message_id"
        )

    def read_stream(self, whole_batches: bool = False) -> DataFrame:
        """Return the messages as a streaming DataFrame that picks up new files."""
        reader = self.spark.readStream.schema(MESSAGE_COLUMNS).option(
            "recursiveFileLookup", True
        )
        if not whole_batches:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * num_cores
            )
        # The streaming file source rejects a path to a single file, but accepts a matching glob.
        path = self.path.rstrip("/")
        return self._own_messages(reader.parquet(f"{path[:-1]}[{path[-1]}]"))

    def _read_log(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_COLUMNS).parquet(
            self.path, recursiveFileLookup=True
        )

    def _own_messages(self, log_df: DataFrame) -> DataFrame:
        return log_df.where(F.col("topic") == self.name)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector.

    `starting_offsets` applies only to a query's first run; restarts resume from the checkpoint.
    """

    spark: SparkSession
    servers: str
    name: str = PLANET_TOPIC
    starting_offsets: str = "earliest"

    def publish(self, payloads: DataFrame) -> None:
        """Publish from the executors. Delivery is at-least-once: retried tasks resend rows."""
        values_df = payloads.selectExpr("CAST(payload AS BINARY) AS value")
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        values_df.write.format("kafka").options(**options).save()

    def subscription(self, whole_batches: bool = False) -> dict[str, str | int]:
        """Return Kafka reader options that split even a single partition across all cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        rate_limit = (
            {}
            if whole_batches
            else {"maxOffsetsPerTrigger": _BATCH_MESSAGES_PER_CORE * num_cores}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "minPartitions": num_cores,
            **rate_limit,
        }

    def read_stream(self, whole_batches: bool = False) -> DataFrame:
        """Subscribe to the topic."""
        reader = self.spark.readStream.format("kafka").options(
            **self.subscription(whole_batches)
        )
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. Kafka has no batch number, so ``batch_no`` is 0."""
    return records.selectExpr(
        f"`offset` * {_KAFKA_PARTITION_LIMIT} + `partition` AS message_id",
        "topic",
        "0 AS batch_no",
        f"{_to_utc_timestamp_ntz('`timestamp`')} AS sent_at",
        "value AS payload",
    )


def open_topic(
    spark: SparkSession,
    address: str,
    name: str = PLANET_TOPIC,
    starting_offsets: str = "earliest",
) -> Topic:
    """Return a `KafkaTopic` for ``kafka://host:port[,host:port]``, otherwise a `FolderTopic`."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopic(
            spark, address.removeprefix(_KAFKA_SCHEME), name, starting_offsets
        )
    return FolderTopic(spark, address, name)


def _to_utc_timestamp_ntz(timestamp_expr: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_expr}), TIMESTAMP_NTZ '1970-01-01')"
