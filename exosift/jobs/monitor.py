"""Monitoring jobs that maintain running aggregates over a topic, each in its own table.

The tables are updated after every micro-batch. Replayed and late messages are counted each time
they arrive, but restarting a job does not double-count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exosift.jobs.score import build_scored_stream
from exosift.models.classifier import PROBABILITY_COLUMNS
from exosift.operators.categories import count_categories
from exosift.operators.columns import filter_labelled
from exosift.operators.profile import aggregate_numeric_columns
from exosift.operators.reshape import column_name_expr
from exosift.schema import (
    LABEL,
    RECORD_FIELDS,
    numeric_candidates,
    select_record_fields,
    categorical_candidates,
)
from exosift.sources.messages import decode
from exosift.sources.topics import Topic
from exosift.sources.warehouse import KEY_BUCKETS, Table
from exosift.streaming.sinks import StreamRun
from exosift.streaming.state import with_stateful_session, upsert_aggregate


def track_confusion(
    topic: Topic, model_path: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Count labelled messages by ``true_class`` and ``predicted_class``."""
    topic = with_stateful_session(topic, many_keys=False)
    class_pairs = filter_labelled(
        build_scored_stream(topic, model_path, [LABEL])
    ).selectExpr(f"{LABEL} AS true_class", "prediction AS predicted_class")
    counts = class_pairs.groupBy(*class_pairs.columns).agg(
        F.count("*").alias("message_count")
    )
    return upsert_aggregate(counts, class_pairs.columns, table, run)


def track_hours(
    topic: Topic, model_path: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Track the message count and mean confidence per ``sent_at`` hour and predicted class."""
    # Avoid date_trunc, which would convert the TIMESTAMP_NTZ value using the session time zone.
    start_of_hour = (
        "timestampadd(HOUR, hour(sent_at), CAST(to_date(sent_at) AS TIMESTAMP_NTZ))"
    )
    hourly_stats = (
        build_scored_stream(with_stateful_session(topic, many_keys=True), model_path)
        .groupBy(F.expr(start_of_hour).alias("hour_start"), "prediction")
        .agg(
            F.count("*").alias("message_count"),
            F.avg(F.greatest(*PROBABILITY_COLUMNS)).alias("mean_confidence"),
        )
    )
    return upsert_aggregate(hourly_stats, ["hour_start", "prediction"], table, run)


def track_means(topic: Topic, table: Table, run: StreamRun) -> StreamingQuery:
    """Track the missing-value count and mean of each numeric candidate feature in the record."""
    columns = numeric_candidates(RECORD_FIELDS)
    stats = aggregate_numeric_columns(
        _read_record_stream(with_stateful_session(topic, many_keys=False), columns),
        columns,
    )
    named_stats = stats.selectExpr(f"{column_name_expr(columns)} AS column_name", "*")
    return upsert_aggregate(named_stats, ["column_name"], table, run)


def track_categories(topic: Topic, table: Table, run: StreamRun) -> StreamingQuery:
    """Count messages per category for each categorical field in the record."""
    columns = categorical_candidates(RECORD_FIELDS)
    records = _read_record_stream(with_stateful_session(topic, many_keys=True), columns)
    counts = count_categories(records, columns).where("category IS NOT NULL")
    return upsert_aggregate(
        counts, ["column_name", "category"], table, run, KEY_BUCKETS
    )


def _read_record_stream(topic: Topic, columns: list[str]) -> DataFrame:
    return decode(topic.read_stream(), select_record_fields(columns))
