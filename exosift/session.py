"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}

# In strict mode, Hive rejects inserts in which all partition columns are dynamic.
_HIVE_SETTINGS = {"hive.exec.dynamic.partition.mode": "nonstrict"}

# Whole-stage codegen over dozens of columns generates methods that are too long, or take too many
# arguments, for the JVM to optimise. Disabling it for those operators is up to six times faster.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "24"}


def build_session(
    master: str | None = None,
    *,
    hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for wide tables. These settings do not affect results.

    This is the only place where the library modifies a session visible to the caller.
    With `hive`, tables are registered in the cluster's configured Hive metastore.
    """
    builder = SparkSession.builder.appName("exosift")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport().config(map=_HIVE_SETTINGS)
    spark = builder.getOrCreate()
    for key, value in _get_unset_settings(spark, WIDE_ROW_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config and current database, plus `settings` overrides."""
    session = spark.newSession()
    parent_settings = spark.conf.getAll
    for key, value in {
        **parent_settings,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def get_wide_row_session(spark: SparkSession) -> SparkSession:
    """Return `spark` if its wide-row settings are already set, otherwise a clone that adds them."""
    missing = _get_unset_settings(spark, WIDE_ROW_SETTINGS)
    return clone_session(spark, missing) if missing else spark


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session in the application to `spark`. Triggers no jobs."""
    if df.sparkSession is spark:
        return df
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply `func` to the items concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
