"""Tests for encoding, decoding and publishing messages. All payloads, valid or not, are synthetic."""

import datetime
import json
import random

import pytest

from exosift.plans import messages
from exosift.schema import CATALOG_FIELDS, RECORD_FIELDS
from exosift.sources.message_audit import audit_fields, count_unknown_keys
from exosift.sources.messages import decode, to_payload
from exosift.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    is_missing,
    read_rows,
    same_value,
)

FIELDS = {"n": "int", "x": "double", "t": "string", "d": "date"}

VALID_PAYLOADS = {
    b' {"N": -7, "X": 1e2, "T": " \\u00e9\\n", "D": "2024-02-29"}\r\n': {
        "n": -7,
        "x": 100.0,
        "t": " é\n",
        "d": datetime.date(2024, 2, 29),
    },
    b'{"N": 2019.0, "X": 3, "T": ""}': {"x": 3.0, "t": ""},
    b'{"N": NaN, "X": NaN, "T": NaN, "D": NaN}': {"x": NAN, "t": "NaN"},
    b'{"N": "5", "X": "5", "T": 5, "D": 5}': {"t": "5"},
    b'{"N": true, "X": false, "T": true}': {"t": "true"},
    b'{"N": 2147483648, "X": 123456789012345678901234567890}': {
        "x": 1.2345678901234568e29
    },
    b'{"X": "NaN", "N": 1}': {"n": 1},
    b'{"X": "\\u004ea\\u004e"}': {},
    b'{"X": "-Infinity"}': {},
    b'{"X": "", "D": ""}': {},
    b'{"X": NaN, "T": "NaN"}': {"x": NAN, "t": "NaN"},
    b'{"T": "\\"NaN\\""}': {"t": '"NaN"'},
    b'{"X": 1, "X": "one", "N": "two", "N": 2, "T": "a", "T": null}': {"n": 2},
    b'{"X": {"X": 1}, "N": [[1], {"N": 2}], "T": ["a"], "other": {"T": "b"}}': {
        "t": '["a"]'
    },
    b'{"N": {"twice": 1, "twice": 2}, "T": "kept"}': {"t": "kept"},
    b'{"n": 1, "D": "2023-02-29", "error": "x", "end": false}': {},
    b'{"D": "2023-01-05T00:00:00"}': {},
    b'{"T":12345678.5}': {"t": "12345678.5"},
    b'{"T": 1e2}': {"t": "1e2"},
    b'{"T": 1.50 , "D": "\\u0032024-02-29"}': {
        "t": "1.50",
        "d": datetime.date(2024, 2, 29),
    },
    b'{"T": -0}': {"t": "-0"},
    b'{"a:,": "]", "T": { "k": [1.0, "}:,\\"" ] }, "N": 3}': {
        "t": '{ "k": [1.0, "}:,\\"" ] }',
        "n": 3,
    },
    b'{"T": "1.50", "X": 1.50}': {"t": "1.50", "x": 1.5},
    b'{"T":NaN,"Z":"NaN\\n"}': {"t": "NaN"},
    b'{"N":5,"N":{"a":1,"a":2}}': {},
    b'{"T": "+INF to Infinity"}': {"t": "+INF to Infinity"},
    b'{"T": 1.0, "long": "' + b'\\"[,' * 50_000 + b'"}': {"t": "1.0"},
}

INVALID_PAYLOADS = {
    "no_payload": [None, b""],
    "not_utf8": [b"\xff", b'{"T": "\xc3"}'],
    "not_json_object": [
        *(
            b" ",
            b"null",
            b"NaN",
            b"[{}]",
            b'"{}"',
            b"{},{}",
            b"{}\n{}",
            b"{}]",
            b"{}}",
            b"{},",
        ),
        *(
            b'{"N": 1,}',
            b"{N: 1}",
            b'{"N": 01}',
            b'{"T": "a\nb"}',
            b'{"T": "\\q"}',
            b'{"X": nan}',
        ),
        *(
            b'{"T":"x"}],"end":true} junk',
            b'{"T":"x"}],"z":[1',
            b'{"T":"x"},{}]}',
            b"{},null",
        ),
        *(
            b'{"X": +INF}',
            b'{"X": -Infinity}',
            b'{"other": [Infinity]}',
            b'{"T": "a", "b": -INF}',
        ),
    ],
}


def make_payload_df(spark, payloads):
    return make_df(spark, [(payload,) for payload in payloads], "payload binary")


def decode_payloads(spark, payloads):
    return {
        row.payload: row
        for row in decode(make_payload_df(spark, payloads), FIELDS).collect()
    }


def test_type_mismatch_nulls_only_affected_field(spark):
    rows = decode_payloads(spark, VALID_PAYLOADS)
    for payload, expected in VALID_PAYLOADS.items():
        assert same_value(
            rows[payload], (payload, None, *map(expected.get, FIELDS))
        ), rows[payload]


@pytest.mark.parametrize("fault", INVALID_PAYLOADS)
def test_invalid_payload_returns_error_code_and_null_fields(spark, fault):
    rows = decode_payloads(spark, INVALID_PAYLOADS[fault])
    assert rows == {
        payload: (payload, fault, *[None] * 4) for payload in INVALID_PAYLOADS[fault]
    }


def test_decoding_fuzzed_payloads_matches_python_json(spark):
    valid_payload = b'{"N": 12, "X": -1.5e3, "T": "a\\"b", "more": [{"k": null}], "D": "2020-01-02"}'
    rng = random.Random(4)
    payloads = {valid_payload[:length] for length in range(len(valid_payload) + 1)}
    for _ in range(3000):
        position = rng.randrange(len(valid_payload) + 1)
        inserted_bytes = bytes(rng.choices(b'{}[]",:\\ 0.e-x', k=rng.randrange(3)))
        payloads.add(
            valid_payload[:position]
            + inserted_bytes
            + valid_payload[position + rng.randrange(3) :]
        )
    valid_count = 0
    for payload, row in decode_payloads(spark, payloads).items():
        try:
            record = json.loads(payload)
        except ValueError:
            assert row.fault, payload
            continue
        valid_count += 1
        assert not row.fault, payload
        assert row.n == (
            record.get("N") if type(record.get("N")) is int else None
        ), payload
        assert row.x == (
            record.get("X") if type(record.get("X")) in (int, float) else None
        )
    for counts in audit_fields(make_payload_df(spark, payloads), FIELDS).collect():
        assert sum(counts[1:]) == valid_count


def test_audit_counts_every_valid_message(spark):
    audit_rows = audit_fields(
        make_payload_df(spark, [*VALID_PAYLOADS, b"{"]), FIELDS
    ).collect()
    assert {sum(row[1:]) for row in audit_rows} == {len(VALID_PAYLOADS)}


def test_object_with_duplicate_key_counts_as_type_mismatch_not_missing(spark):
    audit_df = audit_fields(
        make_payload_df(spark, [b'{"N":{"a":1,"a":2}}', b"{}"]), {"n": "int"}
    )
    assert audit_df.collect() == [("n", 1, 0, 0, 1, 0)]


def test_string_containing_quoted_nan_is_not_missing(spark):
    actual = count_unknown_keys(
        make_payload_df(spark, [b'{"k":"\\"NaN\\""}']), FIELDS
    ).collect()
    assert actual == [("k", 1, 1)]


def test_duplicate_unknown_key_counts_once_using_last_value(spark):
    payloads = [
        b'{"a": 1, "N": 1, "a": NaN, "b": null, "b": {"c": 1}}',
        b'{"a": "NaN"}',
        b'{"d"',
    ]
    actual = count_unknown_keys(make_payload_df(spark, payloads), FIELDS).collect()
    assert sorted(actual) == [("a", 2, 1), ("b", 1, 1)]


def test_doubles_round_trip_exactly(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(2000)]
    df = make_df(spark, [(value,) for value in [*values, 5e-324, 1.7e308]], "x double")
    fast_path_df = df.select(
        df.x.alias("sent"), to_payload({"x": "double"}).alias("payload")
    )
    fallback_df = fast_path_df.selectExpr(
        "sent", """replace(payload, '{', '{"X": "misfit", ')"""
    )
    assert all(
        row.x == row.sent
        for row in decode(fast_path_df.union(fallback_df), FIELDS).collect()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_encoded_rows_are_strict_json_and_round_trip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {
        row["row_id"]: {
            name: None if is_missing(row[name]) else row[name]
            for name in CATALOG_FIELDS
        }
        for row in read_rows(data_dir, "planet_catalog")
    }
    encoded_df = messages.encode_json_records(spark, data_dir)
    for row_id, payload in encoded_df.collect():
        row = rows[row_id] | {
            "p_update": rows[row_id]["p_update"] and str(rows[row_id]["p_update"])
        }
        json_pairs = json.loads(
            payload, object_pairs_hook=list, parse_constant=pytest.fail
        )
        assert json_pairs == [(name.upper(), value) for name, value in row.items()]
    expected = [
        (row_id, *(row[name] for name in RECORD_FIELDS)) for row_id, row in rows.items()
    ]
    assert_same_rows(
        decode(encoded_df).select("row_id", *RECORD_FIELDS).collect(), expected
    )


def test_message_log_isolates_topics_and_assigns_unique_ids(spark, topic):
    topic.publish(make_payload_df(spark, [b"a", b"b", b"c"]))
    FolderTopic(spark, topic.path, "other").publish(make_payload_df(spark, [b"x"]))
    topic.publish(make_payload_df(spark, [b"a"]))
    rows = topic.read().collect()
    expected = [(0, b"a"), (0, b"b"), (0, b"c"), (2, b"a")]
    assert sorted((row.batch_no, row.payload) for row in rows) == expected
    assert len({row.message_id for row in rows}) == 4


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.range(4).selectExpr(
        "binary('{}') AS value",
        "'topic2' AS topic",
        "int(id % 2) AS `partition`",
        "id DIV 2 AS `offset`",
        "timestamp_seconds(3600) AS `timestamp`",
    )
    rows = from_kafka_records(records_df).collect()
    assert len({row.message_id for row in rows}) == 4
    assert rows[0][1:] == ("topic2", 0, datetime.datetime(1970, 1, 1, 1), b"{}")


def test_open_topic_selects_backend_from_address(spark):
    # The broker address is a placeholder; no connection is made.
    kafka_topic = open_topic(spark, "kafka://broker.invalid:9092", "planets", "latest")
    assert kafka_topic == KafkaTopic(spark, "broker.invalid:9092", "planets", "latest")
    assert kafka_topic.subscription()["startingOffsets"] == "latest"
    assert open_topic(spark, "some/log") == FolderTopic(spark, "some/log")
