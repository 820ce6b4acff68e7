"""Tests for streaming jobs across restarts and crashes, using synthetic messages."""

import datetime
import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from exosift.jobs import ingest, monitor, score
from exosift.models.classifier import DECISION_TREE
from exosift.models.features import Feature, FeatureSpec
from exosift.models.store import save_models
from exosift.models.trees import Node, Tree
from exosift.plans import streams
from exosift.sources import topics
from exosift.sources.topics import MESSAGE_COLUMNS
from exosift.sources.warehouse import KeyedTable
from exosift.streaming.sinks import StreamRun, upsert_to_table, wait_until_idle
from tests.support import make_df, temporary_settings

NOON = datetime.datetime(2025, 3, 3, 12)
SMALL_PLANET = {"P_NAME": "small", "P_RADIUS": 1.0, "P_HABITABLE": 1}
LARGE_PLANET = {"P_NAME": "large", "P_RADIUS": 9.0, "P_HABITABLE": 2}

RADIUS_SPLIT_TREE = Tree(
    [
        Node(0, 1, 2, 0, 2.0, [], [5, 3, 0]),
        Node(1, -1, -1, -1, 0.0, [], [1, 3, 0]),
        Node(2, -1, -1, -1, 0.0, [], [4, 0, 0]),
    ]
)


def save_tree(spark, model_dir, column):
    spec = FeatureSpec([Feature(column, 5.0)])
    save_models(spark, str(model_dir), spec, {DECISION_TREE: RADIUS_SPLIT_TREE})
    return str(model_dir)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return save_tree(spark, tmp_path_factory.mktemp("model"), "p_radius")


def send_records(topic, records, sent_at=NOON, name="topic2", batch_no=0):
    """Append records, given as a dict from message ID to JSON value, to the topic log."""
    rows = [
        (key, name, batch_no, sent_at, json.dumps(records[key]).encode())
        for key in records
    ]
    make_df(topic.spark, rows, MESSAGE_COLUMNS, 1).write.mode("append").parquet(
        topic.path
    )


def simulate_crash_before_commit(run):
    """Delete the latest checkpoint commit to simulate a crash right after the batch write."""
    commits_dir = Path(run.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_crash_recovery(start_query, topic, run, before_crash, after_crash):
    send_records(topic, before_crash)
    start_query().awaitTermination()
    simulate_crash_before_commit(run)
    send_records(
        topic, after_crash, sent_at=NOON - datetime.timedelta(days=400, minutes=1)
    )
    for _ in range(2):
        start_query().awaitTermination()


def read_sorted_rows(table, *columns):
    return sorted(table.read().select(*columns).collect())


@pytest.mark.parametrize("job", [score.score_topic, score.score_topic_refitting])
def test_batch_replay_is_idempotent(topic, model, new_table, run, job):
    table = new_table()
    start_query = partial(job, topic, model, table, run)
    run_with_crash_recovery(
        start_query, topic, run, {1: SMALL_PLANET, 2: LARGE_PLANET}, {3: SMALL_PLANET}
    )
    assert read_sorted_rows(table, "message_id", "prediction") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_restart_reads_only_new_messages(topic, model, new_table, run):
    table, input_counts = new_table(), []
    for records in ({1: SMALL_PLANET, 2: LARGE_PLANET}, {3: SMALL_PLANET}, {}):
        send_records(topic, records)
        query = score.score_topic(topic, model, table, run, fields=[])
        query.awaitTermination()
        input_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_counts == [2, 1, 0]


def test_new_checkpoint_is_not_treated_as_replay(topic, new_table, tmp_path):
    table = new_table()
    send_records(topic, {1: SMALL_PLANET})
    for name in ("first", "second"):
        ingest.store_messages(
            topic, table, StreamRun(str(tmp_path / name))
        ).awaitTermination()
    assert read_sorted_rows(table, "p_name") == [("small",)] * 2


@pytest.mark.parametrize("last_left", [2, 1100, 1200])
def test_refitting_indexes_categories_exactly_up_to_split_threshold(
    spark, topic, new_table, run, tmp_path, last_left
):
    root, *leaves = RADIUS_SPLIT_TREE.nodes
    tree = Tree([root._replace(threshold=last_left + 0.5), *leaves])
    model_path = str(tmp_path / "model")
    table = new_table()
    save_models(
        spark,
        model_path,
        FeatureSpec([Feature("p_name", 1.0, ["x"])]),
        {DECISION_TREE: tree},
    )
    send_records(
        topic, {code: {"P_NAME": f"{code:04}"} for code in range(1200)} | {1200: {}}
    )
    score.score_topic_refitting(topic, model_path, table, run).awaitTermination()
    expected = [(code, int(code <= last_left)) for code in range(1201)]
    assert read_sorted_rows(table, "message_id", "prediction") == expected


def test_splitting_backlog_into_batches_preserves_results(
    topic, model, new_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "_BATCH_BYTES_PER_CORE", 1)
    send_records(topic, {4: LARGE_PLANET, 5: {}}, batch_no=2)
    send_records(topic, {2: {}}, batch_no=1)
    send_records(topic, {1: SMALL_PLANET}, batch_no=1)
    refitted_table = new_table("refitted")
    deduplicated_table = new_table("once")
    for job, table in (
        (score.score_topic_refitting, refitted_table),
        (score.score_first_copies, deduplicated_table),
    ):
        job(
            topic, model, table, StreamRun(str(tmp_path / table.name))
        ).awaitTermination()
    assert read_sorted_rows(refitted_table, "message_id", "prediction") == [
        (1, 1),
        (2, 1),
        (4, 0),
        (5, 0),
    ]
    assert read_sorted_rows(deduplicated_table, "message_id") == [(1,), (2,), (4,)]


def test_stream_started_on_small_log_parallelizes_later_batch(spark, topic, run):
    def make_payloads(num_rows, num_partitions):
        return spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "sha2(string(id), 512) AS payload"
        )

    partition_counts = []
    topic.publish(make_payloads(3000, 1))
    stream = topic.read_stream()
    for _ in range(2):
        run.start(
            stream,
            lambda batch: partition_counts.append(batch.rows.rdd.getNumPartitions()),
        ).awaitTermination()
        topic.publish(make_payloads(16_000, 8))
    assert partition_counts[1] >= min(8, spark.sparkContext.defaultParallelism)


def test_year_partitioned_table_ingests_messages_exactly_once(
    spark, topic, new_table, run, empty_dir
):
    table = new_table()
    catalog_df = spark.read.parquet(f"{empty_dir}/planet_catalog.parquet")
    ingest.store_catalog_with_origin(catalog_df, table, "json", ["p_year"])
    start_query = partial(ingest.store_messages_with_origin, topic, table, run)
    run_with_crash_recovery(
        start_query, topic, run, {1: {"P_YEAR": 2019}, 2: {}}, {3: {"P_YEAR": 2020}}
    )
    assert read_sorted_rows(table, "origin_id", "p_year") == [
        (1, 2019),
        (2, None),
        (3, 2020),
    ]


def test_crash_recovery_preserves_identical_unkeyed_records(topic, new_table, run):
    table = new_table()
    start_query = partial(ingest.store_messages, topic, table, run)
    run_with_crash_recovery(
        start_query, topic, run, {1: SMALL_PLANET, 2: SMALL_PLANET}, {3: SMALL_PLANET}
    )
    assert read_sorted_rows(table, "p_name") == [("small",)] * 3


def test_decodes_feature_outside_record_schema(spark, topic, new_table, run, tmp_path):
    table = new_table()
    model_path = save_tree(spark, tmp_path / "model", "p_flux")
    send_records(topic, {1: {"P_FLUX": 1.0}, 2: SMALL_PLANET})
    score.score_topic(topic, model_path, table, run, fields=[]).awaitTermination()
    assert read_sorted_rows(table, "message_id", "prediction") == [(1, 1), (2, 0)]


def test_live_query_reads_topic_and_table_from_settings(
    spark, topic, model, new_table, run
):
    table = new_table()
    send_records(topic, {1: SMALL_PLANET})
    run.skip_backlog(topic.read_stream())
    send_records(topic, {2: LARGE_PLANET})
    settings = dict(
        messages=topic.path, table=table.name, checkpoint=run.checkpoint, seconds=12
    )
    with temporary_settings(
        spark, {f"{streams.LIVE_SETTINGS}.{k}": v for k, v in settings.items()}
    ):
        streams.score_live_topic(spark, model)
    assert read_sorted_rows(table, "message_id", "prediction") == [(2, 0)]


def test_empty_batch_writes_no_files(topic, model, new_table, run):
    table = new_table()
    send_records(topic, {1: SMALL_PLANET}, name="another topic")
    score.score_topic_refitting(topic, model, table, run).awaitTermination()
    assert table.read().inputFiles() == []


def test_missing_feature_column_fails_before_scoring(
    spark, topic, new_table, run, tmp_path
):
    table = new_table()
    model_path = save_tree(spark, tmp_path / "model", "p_moons")
    with pytest.raises(ValueError, match="lacks the model's feature p_moons"):
        score.score_topic(topic, model_path, table, run)
    with pytest.raises(ValueError, match="lacks the model's feature p_moons"):
        score.score_catalog(spark.range(1), model_path, table)
    assert not spark.catalog.tableExists(table.name)


def test_service_skips_backlog_only_on_first_start(topic, model, new_table, run):
    table = new_table()
    for offline_message_id, online_message_id in ((1, 2), (3, 4)):
        send_records(topic, {offline_message_id: SMALL_PLANET})
        query = score.serve_topic(topic, model, table, run.checkpoint, "0 seconds")
        try:
            send_records(topic, {online_message_id: LARGE_PLANET})
            wait_until_idle(query)
        finally:
            query.stop()
    assert read_sorted_rows(table, "message_id") == [(2,), (3,), (4,)]


def test_routes_each_message_to_exactly_one_sink(topic, new_table, run):
    records_table = new_table("records")
    quarantine_table = new_table("quarantine")
    start_query = partial(
        ingest.store_or_quarantine, topic, records_table, quarantine_table, run
    )
    run_with_crash_recovery(
        start_query, topic, run, {1: SMALL_PLANET, 2: [7]}, {3: {}, 4: "text"}
    )
    assert read_sorted_rows(records_table, "message_id", "p_name") == [
        (1, "small"),
        (3, None),
    ]
    assert read_sorted_rows(quarantine_table, "message_id", "payload") == [
        (2, b"[7]"),
        (4, b'"text"'),
    ]


def test_deduplicates_replayed_messages_after_crash(topic, model, new_table, run):
    table = new_table()
    start_query = partial(score.score_first_copies, topic, model, table, run)
    revised = SMALL_PLANET | {"P_RADIUS": 3.0}
    before_crash = {7: SMALL_PLANET, 5: SMALL_PLANET, 6: "text"}
    after_crash = {1: SMALL_PLANET, 5: SMALL_PLANET, 9: revised, 8: revised}
    run_with_crash_recovery(start_query, topic, run, before_crash, after_crash)
    assert read_sorted_rows(table, "message_id", "prediction") == [(5, 1), (8, 0)]


def test_confusion_matrix_does_not_double_count_messages(topic, model, new_table, run):
    table = new_table()
    start_query = partial(monitor.track_confusion, topic, model, table, run)
    run_with_crash_recovery(
        start_query,
        topic,
        run,
        {1: SMALL_PLANET, 2: LARGE_PLANET, 3: {}},
        {4: SMALL_PLANET},
    )
    assert read_sorted_rows(table, "*") == [(1, 1, 2, 1), (2, 0, 1, 0)]


def test_late_message_is_counted_in_its_event_time_window(topic, model, new_table, run):
    table = new_table()
    start_query = partial(monitor.track_hours, topic, model, table, run)
    run_with_crash_recovery(
        start_query, topic, run, {1: SMALL_PLANET, 2: SMALL_PLANET}, {3: LARGE_PLANET}
    )
    late_hour = NOON - datetime.timedelta(days=400, hours=1)
    assert read_sorted_rows(table, "*") == [
        (late_hour, 0, 1, 1.0, 1),
        (NOON, 1, 2, 0.75, 0),
    ]


def test_running_means_weight_values_equally(topic, new_table, run):
    table = new_table()
    start_query = partial(monitor.track_means, topic, table, run)
    run_with_crash_recovery(
        start_query,
        topic,
        run,
        {1: SMALL_PLANET, 2: SMALL_PLANET, 3: SMALL_PLANET, 4: {}},
        {5: LARGE_PLANET},
    )
    means = read_sorted_rows(
        table, "column_name", "missing_count", "value_count", "mean_value"
    )
    assert ("p_radius", 1, 4, 3.0) in means


def test_crash_recovery_preserves_category_counts(topic, new_table, run):
    table = new_table()
    start_query = partial(monitor.track_categories, topic, table, run)
    run_with_crash_recovery(
        start_query, topic, run, {1: SMALL_PLANET, 2: LARGE_PLANET}, {3: SMALL_PLANET}
    )
    assert read_sorted_rows(table, "category", "row_count") == [
        ("large", 1),
        ("small", 2),
    ]


def test_only_newer_revisions_replace_predictions(spark, topic, model, new_table, run):
    def make_revision(name, day, radius):
        return {"P_NAME": name, "P_UPDATE": f"2020-01-0{day}", "P_RADIUS": radius}

    rows = [
        (row_id, name, datetime.date(2020, 1, 2), 9.0)
        for row_id, name in enumerate("abc", 50)
    ]
    catalog_df = make_df(
        spark, rows, "row_id bigint, p_name string, p_update date, p_radius double"
    )
    table = new_table()
    start_query = partial(
        score.keep_latest_predictions, catalog_df, topic, model, table, run
    )
    before_crash = {
        1: make_revision("a", 3, 1.0),
        2: make_revision("b", 2, None),
        3: make_revision("", 3, 1.0),
    }
    after_crash = {
        4: make_revision("a", 2, 7.0),
        5: make_revision("c", 1, 1.0),
        6: make_revision("d", 1, 1.0),
    }
    run_with_crash_recovery(start_query, topic, run, before_crash, after_crash)
    assert read_sorted_rows(table, "p_name", "origin_id", "p_radius", "prediction") == [
        ("a", 1, 1.0, 1),
        ("b", 2, None, 0),
        ("c", 52, 9.0, 0),
        ("d", 6, 1.0, 1),
    ]


def test_repeated_upserts_do_not_accumulate_files(topic, new_table, run, tmp_path):
    table_dir = tmp_path / "latest"
    keyed_table = KeyedTable(
        replace(new_table(), location=str(table_dir)), ["payload"], ["message_id"], 1
    )
    stream = topic.read_stream().select("payload", "message_id")
    file_counts = []
    for first_id in (10, 20, 30, 40):
        send_records(topic, {first_id: 1, first_id + 1: 1, first_id + 2: 2})
        upsert_to_table(stream, keyed_table, run).awaitTermination()
        assert read_sorted_rows(keyed_table, "*") == [
            (b"1", first_id + 1),
            (b"2", first_id + 2),
        ]
        file_counts.append(len(list(table_dir.rglob("*.parquet"))))
    assert file_counts == [1, 2, 2, 2]
