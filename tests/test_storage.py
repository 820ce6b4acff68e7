"""Tests for scratch storage, versioning and idempotent table appends."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from exosift.plans import cleaning, streams
from exosift.session import WIDE_ROW_SETTINGS, build_session
from exosift.sources.warehouse import KeyedTable
from exosift.storage import (
    SHARED_FOLDER_SETTING,
    latest_version,
    materialize,
    new_version,
    scratch_path,
    scratch_scope,
    temporary_folder,
)
from tests.support import temporary_settings


def ids(table):
    return sorted(row.id for row in table.read().collect())


def make_session_without_shared_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_temporary_folder_is_created_in_shared_dir_and_cleaned_up(spark):
    with temporary_folder(spark, "trial") as temp_dir:
        assert Path(temp_dir).parent == Path(spark.conf.get(SHARED_FOLDER_SETTING))
        assert Path(temp_dir).is_dir()
    assert not Path(temp_dir).exists() and Path(temp_dir).parent.is_dir()


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(1), "inside").inputFiles()
    assert scoped_files and not any(
        Path(url.removeprefix("file:")).exists() for url in scoped_files
    )
    assert unscoped_df.count() == 1


def test_queries_do_not_modify_caller_session_config(spark, awkward_dir, monkeypatch):
    session = spark.newSession()
    original_conf = session.conf.getAll
    monkeypatch.setattr(session.conf, "set", pytest.fail)
    for query in (cleaning.fill_with_zero, streams.stream_confusion_matrix):
        assert query(session, awkward_dir).count()
    assert session.conf.getAll == original_conf


def test_local_scratch_path_requires_local_master():
    assert scratch_path(
        make_session_without_shared_dir("local[2]"), "trial"
    ).startswith("file:")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_path(make_session_without_shared_dir("yarn"), "trial")


def test_build_session_preserves_config_overrides(spark):
    overrides = dict.fromkeys(WIDE_ROW_SETTINGS, "77")
    timezone_key = "spark.sql.session.timeZone"
    with temporary_settings(spark, overrides):
        build_session(settings={timezone_key: spark.conf.get(timezone_key)})
        assert {key: spark.conf.get(key) for key in overrides} == overrides


def test_latest_version_ignores_uncommitted_versions(spark, tmp_path):
    assert latest_version(spark, str(tmp_path)) is None
    with new_version(spark, str(tmp_path)) as committed_path:
        pass
    with pytest.raises(ZeroDivisionError), new_version(
        spark, str(tmp_path)
    ) as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise ZeroDivisionError
    assert latest_version(spark, str(tmp_path)) == committed_path


def test_ensure_preserves_existing_rows_and_validates_schema(spark, new_table):
    table = new_table()
    table.ensure({"id": "bigint"})
    assert table.name.split(".")[0] in [
        database.name for database in spark.catalog.listDatabases()
    ]
    spark.range(2).write.insertInto(table.name)
    table.ensure({"id": "bigint"})
    assert ids(table) == [0, 1]
    with pytest.raises(ValueError, match="has the columns"):
        table.ensure({"id": "string"})


def test_append_is_idempotent_per_token(spark, new_table, tmp_path):
    table = replace(new_table(), location=str(tmp_path / "it's 100% odd"))
    table.ensure_for_appends({"id": "bigint"})
    for token in ("a", "a", "b"):
        table.append_once(spark.range(2), token)
    assert ids(table) == [0, 0, 1, 1]


def test_retrying_interrupted_append_does_not_duplicate_rows(
    spark, new_table, tmp_path
):
    table = replace(new_table(), location=str(tmp_path))
    df = spark.range(0, 40, numPartitions=4)
    table.ensure_for_appends({"id": "bigint"})
    with pytest.raises(Exception, match="task failed"):
        table.append_once(df.where("assert_true(id < 35, 'task failed') IS NULL"), "a")
    assert ids(table) == []

    # Simulate a driver crash partway through Spark's commit.
    df.where("id < 10").write.mode("append").parquet(str(tmp_path / "append_id=a"))
    assert ids(table) == []
    table.append_once(df, "a")
    assert ids(table) == list(range(40))

    spark.sql(f"DROP TABLE {table.name}")
    table.ensure_for_appends({"id": "bigint"})
    assert ids(table) == list(range(40))


@pytest.mark.parametrize("layout", ["USING json", "USING orc PARTITIONED BY (part)"])
def test_append_resolves_columns_by_name_for_any_table_layout(spark, new_table, layout):
    table = new_table()
    df = spark.range(4).selectExpr("int(id % 2) AS part", "id")
    table.root()
    spark.sql(f"CREATE TABLE {table.name} (id bigint, part int) {layout}")
    table.ensure_for_appends(dict(df.dtypes))
    table.append_once(df.where("id < 3"), "a", ["id"], may_repeat=False)
    table.append_once(df, "a", ["id"])
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    assert all(path.endswith(layout.split()[1]) for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="unpartitioned Parquet"):
        table.replace(df)


def test_merge_rewrites_only_affected_buckets(spark, new_table):
    table = KeyedTable(new_table(), ["id"], ["n"], buckets=4)
    table.seed(spark.range(100).selectExpr("id", "1 AS n"))
    original_files = set(table.read().inputFiles())
    table.merge(spark.range(1).selectExpr("id", "2 AS n"))
    assert (
        len(original_files),
        len(original_files & set(table.read().inputFiles())),
    ) == (4, 3)

    spark.sql(f"DROP TABLE {table.table.name}")
    table.ensure({"id": "bigint", "n": "int"})
    assert sorted(table.read().collect()) == [
        (0, 2),
        *((key, 1) for key in range(1, 100)),
    ]


def test_ensure_recovers_replaced_table_dropped_from_catalog(spark, new_table):
    table = new_table()
    table.replace(spark.range(3))
    table.replace(table.read().where("id > 0"))
    spark.sql(f"DROP TABLE {table.name}")
    table.ensure({"id": "bigint"})
    assert ids(table) == [1, 2]


def test_seed_can_be_retried_after_alter_table_fails(spark, new_table, monkeypatch):
    table = KeyedTable(new_table(), ["id"], ["n"])
    df = spark.range(2).selectExpr("id", "1 AS n")
    original_sql = spark.sql

    def fail_on_alter_table(statement, **kwargs):
        if statement.startswith("ALTER TABLE"):
            raise OSError("process lost")
        return original_sql(statement, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(spark, "sql", fail_on_alter_table)
        table.seed(df)
    table.seed(df)
    assert ids(table) == [0, 1]
