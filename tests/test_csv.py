"""Tests for reading, loading and publishing CSV exports. The malformed lines are synthetic."""

import itertools
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from exosift.functions.text_fields import (
    all_plain_numbers,
    converted,
    is_integer,
    narrowest_type,
)
from exosift.jobs.ingest import load_export
from exosift.jobs.publish import publish_export
from exosift.jobs.train import _materialize_with_key
from exosift.plans import exports
from exosift.plans.common_sql import CSV_ROWS_CTE
from exosift.schema import CATALOG_FIELDS, RECORD_FIELDS
from exosift.sources import csv_export
from exosift.sources.csv_archive import restore_files
from exosift.sources.csv_export import (
    read_with_inferred_types,
    store_with_inferred_types,
)
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_df,
    is_missing,
    run_sql,
    temporary_settings,
)

HEADER = ",".join(CATALOG_FIELDS).upper()
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def make_csv_line(**fields):
    return ",".join(fields.get(name, "") for name in CATALOG_FIELDS)


def write_export(export_dir, files):
    export_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (export_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(export_dir)


def test_schema_inference_considers_every_value_in_every_file(spark, tmp_path):
    cases = [
        ("1", "-2147483648", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "9223372036854775808", "double"),
        ("1", "1e3", "double"),
        ("1", "NaN", "double"),
        ("1.5", "1d", "string"),
        ("1.5", " 2", "string"),
        ("true", "false", "string"),
        ("2020-01-01", "", "date"),
        ("2020-01-01", "2020-02-30", "string"),
        ("2020-01-01", "2020", "string"),
        ("", "", None),
    ]
    first_row, second_row, expected = zip(*cases)
    header = ",".join(f"C{i}" for i in range(len(cases)))
    files = {
        "a.csv": [header] + [",".join(first_row)] * 50,
        "b.csv": [header, ",".join(second_row)],
    }
    export = read_with_inferred_types(spark, write_export(tmp_path, files))
    assert tuple(export.inferred.values()) == expected
    df = export.rows()
    assert [data_type for _, data_type in df.dtypes] == [
        expected_type or "string" for expected_type in expected
    ]
    assert len(df.collect()) == 51


def test_restore_preserves_lines_and_splits_large_files(spark, tmp_path):
    texts = ['"a ""b""", c', "#not a comment", " padded ,", "\\", "é,\t", "\0,\0"] * 40
    lines_df = make_df(
        spark,
        [("f", line_no, text) for line_no, text in enumerate(["A,B", *texts])],
        LINES_SCHEMA,
    )
    restore_files(lines_df, str(tmp_path / "out"), by_file=True, lines_per_part=10)
    parts = [
        path.read_text("utf-8").splitlines() for path in Path(tmp_path).rglob("*.csv")
    ]
    assert all(part[0] == "A,B" and len(part) <= 11 for part in parts)
    assert sorted(text for part in parts for text in part[1:]) == sorted(texts)


def test_restore_rejects_mismatched_headers(spark, tmp_path):
    lines_df = make_df(
        spark, [("f", 0, "A,B"), ("g", 0, "B,A"), ("g", 1, "1,2")], LINES_SCHEMA
    )
    with pytest.raises(Exception, match="a different header"):
        restore_files(lines_df, str(tmp_path / "out"))


def test_load_quarantines_malformed_lines_and_overwrites_previous_load(
    new_table, tmp_path
):
    malformed_lines = {
        "short": make_csv_line(p_name='"a, b, c"')[:-1],
        "long": make_csv_line() + ",",
        "misfit": make_csv_line(
            p_name='" say ""hi"", twice "', s_name=" x ", p_omega="n/a"
        ),
    }
    file_name = "export 1+2%.csv"
    path = write_export(
        tmp_path / "1",
        {
            file_name: [
                HEADER,
                "",
                make_csv_line(p_name="ok"),
                *malformed_lines.values(),
            ]
        },
    )
    accepted = new_table("accepted")
    quarantine = new_table("quarantine")
    load_export(path, accepted, quarantine)
    assert accepted.read().dtypes == [("file_name", "string"), *CATALOG_FIELDS.items()]
    assert accepted.read().select("file_name", "p_name").collect() == [
        (file_name, "ok")
    ]
    assert_same_rows(
        quarantine.read().collect(),
        [(file_name, *item) for item in malformed_lines.items()],
    )

    load_export(
        write_export(tmp_path / "2", {"b.csv": [HEADER, make_csv_line()]}),
        accepted,
        quarantine,
    )
    assert [row.file_name for row in accepted.read().collect()] == ["b.csv"]
    assert quarantine.read().isEmpty()


def test_load_rejects_reordered_columns(new_table, tmp_path):
    path = write_export(
        tmp_path, {"a.csv": [",".join(reversed(CATALOG_FIELDS)), make_csv_line()]}
    )
    with pytest.raises(Exception, match="a different header"):
        load_export(path, new_table("accepted"), new_table("quarantine"))


def test_split_file_skips_header_without_losing_data_rows(spark, tmp_path):
    lines = ["\ufeffA,B", *["A,B", "\t", "1,2", "  "] * 100]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        rows = read_with_inferred_types(
            spark, write_export(tmp_path, {"a.csv": lines})
        ).fields.collect()
    assert_same_rows(rows, [("A", "B"), ("\t", None), ("1", "2")] * 100)


def test_audit_load_and_publish_agree_on_tab_only_line_and_long_file_name(
    spark, tmp_path
):
    file_name = "天" * 196 + ".csv"
    data_dir = str(tmp_path)
    rows = [
        {
            "line_id": line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate([HEADER, "\t", make_csv_line(p_name="ok"), " "])
    ]
    column_types = {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    }
    awkward.write_table(tmp_path, "catalog_csv_lines", rows, **column_types)
    assert exports.audit_csv_files(spark, data_dir).collect() == [
        (file_name, 3, 1, 1, 0, 0, 1)
    ]
    loaded_rows = exports.load_csv_validated(spark, data_dir).collect()
    assert [row[:2] for row in loaded_rows] == [(file_name, "ok")]
    published_rows = exports.publish_csv_as_messages(spark, data_dir).collect()
    assert sorted(row.p_name for row in published_rows) == ["\t", "ok"]


def test_publish_enforces_record_schema_and_preserves_other_columns(
    spark, topic, tmp_path
):
    lines = [
        "P_NAME,P_YEAR,P_OMEGA,EXTRA",
        "007,2019,n/a,1",
        "008,soon,NaN,2",
        "009,,1.5",
    ]
    publish_export(spark, write_export(tmp_path / "csv", {"a.csv": lines}), topic)
    assert sorted(row.payload for row in topic.read().collect()) == [
        b'{"P_NAME":"007","P_YEAR":2019,"P_OMEGA":"n/a","EXTRA":1}',
        b'{"P_NAME":"008","P_YEAR":null,"P_OMEGA":null,"EXTRA":2}',
        b'{"P_NAME":"009","P_YEAR":null,"P_OMEGA":"1.5","EXTRA":null}',
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_published_messages_decode_to_csv_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = run_sql(f"WITH {CSV_ROWS_CTE} FROM csv_rows", data_dir).to_pylist()
    expected = [
        [None if is_missing(row[name]) else row[name] for name in RECORD_FIELDS]
        for row in rows
    ]
    published_rows = exports.publish_csv_as_messages(spark, data_dir).collect()
    assert all(
        list(json.loads(row.payload)) == HEADER.split(",") for row in published_rows
    )
    assert_same_rows([row[1:] for row in published_rows], expected)


def test_training_parses_each_line_once_and_preserves_duplicates(spark, tmp_path):
    lines = [
        make_csv_line(p_name=f"planet {i % 4}", p_habitable="1") for i in range(10)
    ]
    path = write_export(tmp_path / "export", {"a.csv": [HEADER, *lines]})
    parse_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(name):
        parse_count.add(1)
        return True

    def store(df):
        return _materialize_with_key(df.where(count_row("p_name")))

    export = store_with_inferred_types(spark, path, store)
    assert export.fields.select("row_id").distinct().count() == len(lines)
    assert parse_count.value == len(lines)


def test_training_writes_parsed_rows_once(spark, tmp_path, monkeypatch):
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        original_write(writer, path, **options)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    path = write_export(
        tmp_path, {"a.csv": ["P_NAME,P_RADIUS", "a,1.5", "a,1.5", "b,2"]}
    )
    assert (
        store_with_inferred_types(spark, path, _materialize_with_key).fields.count()
        == 3
    )
    assert written_row_counts == [3]


def test_type_inference_skips_per_field_regex_for_plain_numbers(
    spark, tmp_path, monkeypatch
):
    def infer_name_type_only(field):
        return f"IF({field} = 'a', {narrowest_type(field)}, raise_error('matched ' || {field}))"

    monkeypatch.setattr(csv_export, "narrowest_type", infer_name_type_only)
    lines = ["P_NAME,P_YEAR,P_RADIUS", "a,2019,1e-3", "a,2019.0,2", "a,,"]
    export = store_with_inferred_types(
        spark, write_export(tmp_path, {"a.csv": lines}), lambda df: df
    )
    assert export.inferred == {
        "p_name": "string",
        "p_year": "double",
        "p_radius": "double",
    }
    expected = [("a", 2019, 0.001), ("a", None, 2.0), ("a", None, None)]
    assert_same_rows(export.rows().collect(), expected)


def test_field_type_is_unaffected_by_type_mismatch_in_same_row(spark, tmp_path):
    cases = {
        "": ("0", None, None),
        "+999999999": ("1", 999999999, 999999999.0),
        "-2147483648": ("1", -(2**31), -(2.0**31)),
        "00000000007": ("1", 7, 7.0),
        "2147483648": ("2", None, 2.0**31),
        "9223372036854775808": ("3", None, 2.0**63),
        "12345678901.": ("3", None, 12345678901.0),
        "1E3": ("3", None, 1000.0),
        "NaN": ("3", None, float("nan")),
        "2020-02-29": ("4", None, None),
        **dict.fromkeys(["2021-02-29", "1d", " 2", "Infinity", "é"], ("5", None, None)),
    }
    esi_type_codes = {"1.5": "3", "n/a": "5"}
    lines = [
        f"{text},{text},{text},{esi_text}"
        for text in cases
        for esi_text in esi_type_codes
    ]
    path = write_export(tmp_path, {"a.csv": ["P_NAME,P_YEAR,P_RADIUS,P_ESI", *lines]})
    stored_rows = []

    def store(df):
        stored_rows.extend(
            df.select("p_name", "_types", "p_year", "p_radius").collect()
        )
        return df

    store_with_inferred_types(spark, path, store)
    expected = [
        (text or None, type_code * 3 + esi_type_code, int_value, double_value)
        for text, (type_code, int_value, double_value) in cases.items()
        for esi_type_code in esi_type_codes.values()
    ]
    assert_same_rows(stored_rows, expected)


def test_fast_path_type_inference_matches_strict_conversion(spark):
    char_sequences = (
        chars
        for length in range(5)
        for chars in itertools.product("09+-.eENa :", repeat=length)
    )
    texts_df = make_df(
        spark, [("".join(chars),) for chars in char_sequences], "text string"
    )
    strict_expr = f"""
        CASE
            WHEN {converted("text", "int")} IS NOT NULL THEN 'int'
            WHEN {converted("text", "double")} IS NOT NULL THEN 'double'
            ELSE 'string'
        END"""
    fast_path_expr = f"IF({all_plain_numbers(['text'])}, IF({is_integer('text')}, 'int', 'double'), 'string')"
    actual = set(
        texts_df.selectExpr(
            strict_expr, fast_path_expr, narrowest_type("text")
        ).collect()
    )
    assert actual == {(data_type,) * 3 for data_type in ("int", "double", "string")}
