"""Catalog tables with idempotent appends and replacements.

Spark commits every write, and the catalog tracks which directories belong to each table.
Data is never overwritten in place.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.functions.sql import to_ddl, quote, string_literal
from exosift.schema import Fields
from exosift.storage import Location, cached, latest_version, new_version, list_versions

# Partition column of tables created for appends. `Table.read` drops it.
APPEND_ID = "append_id"

KEY_BUCKETS = 16

_KEY_BUCKET = "key_bucket"


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f"LOCATION {string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


class _TableLayout(NamedTuple):
    provider: str
    is_partitioned: bool
    folder: Location


@dataclass(frozen=True)
class Table:
    """A table of any format and partitioning, named ``table`` or ``database.table``.

    Tables created by this class store their files under `location`, or in the database directory
    by default. If the catalog entry is lost, as with an in-memory catalog, `ensure` registers the
    existing files again.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    @property
    def identifier(self) -> str:
        """The table name as a quoted SQL identifier."""
        return _quote_identifier(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        return self.read_as_stored().drop(APPEND_ID, _KEY_BUCKET)

    def read_as_stored(self) -> DataFrame:
        """Like `read`, but include the internal partition columns."""
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def ensure(
        self,
        fields: Fields,
        provider: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create the database and table if they do not exist. `provider` may also be 'hive'.

        An existing table keeps its format and partitioning, but its schema must match `fields`.
        """
        if self.exists():
            existing_fields = dict(self.spark.table(self.identifier).dtypes)
            if _normalize_schema(existing_fields) != _normalize_schema(fields):
                raise ValueError(
                    f"table {self.name} has the columns {existing_fields}, not {dict(fields)}"
                )
            return
        root = self.root()
        latest_path = None if partition_by else latest_version(self.spark, root)
        table_dir = Location(self.spark, latest_path or root)
        table_dir.make_folder()
        partition_columns = ", ".join(map(quote, partition_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({to_ddl(fields)}) "
            f"USING {quote(provider)} {partition_clause} LOCATION {string_literal(table_dir.url)}"
        )
        if partition_by and table_dir.names():
            self.alter("RECOVER PARTITIONS")

    def ensure_for_appends(self, fields: Fields, provider: str = "parquet") -> None:
        """Like `ensure`, but partition a new table by append ID."""
        self.ensure({**fields, APPEND_ID: "string"}, provider, [APPEND_ID])

    def root(self) -> str:
        """Return the root path for table files and versions, creating the database if needed."""
        database, _, table_name = self.name.rpartition(".")
        database = database or self.spark.catalog.currentDatabase()
        if not self.spark.catalog.databaseExists(_quote_identifier(database)):
            ensure_database(self.spark, database)
        if self.location:
            return self.location
        return f"{self.spark.catalog.getDatabase(_quote_identifier(database)).locationUri}/{table_name}"

    def append_once(
        self,
        rows: DataFrame,
        append_id: str,
        keys: Sequence[str] = (),
        may_repeat: bool = True,
    ) -> None:
        """Insert rows by column name, using the table's existing format and partitioning.

        If `may_repeat` is set, skip rows already written by an earlier attempt with the same
        `append_id`. Rows are matched within that append's partition on `keys`, or on all columns
        if no keys are given. A table not partitioned by append ID is scanned in full, so `keys`
        must be unique across appends; without keys, a retry inserts duplicates.
        """
        has_append_id = APPEND_ID in self.spark.table(self.identifier).columns
        partition_spec = (
            f"PARTITION ({APPEND_ID} = {string_literal(append_id)})"
            if has_append_id
            else ""
        )
        if (
            may_repeat
            and has_append_id
            and (self._layout().folder / f"{APPEND_ID}={append_id}").exists()
        ):
            self.alter(f"ADD IF NOT EXISTS {partition_spec}")
            rows = _find_missing_rows(
                rows, self.read_as_stored().where(F.col(APPEND_ID) == append_id), keys
            )
        elif may_repeat and keys and not has_append_id:
            rows = _find_missing_rows(rows, self.read(), keys)
        statement = f"INSERT INTO {self.identifier} {partition_spec} BY NAME SELECT * FROM {{rows}}"
        rows.sparkSession.sql(statement, rows=rows)

    def replace(self, rows: DataFrame) -> None:
        """Write rows as a new version of an unpartitioned table, then point the table at it.

        Files from previous versions are retained.
        """
        self.ensure(dict(rows.dtypes))
        provider, is_partitioned, _ = self._layout()
        if is_partitioned or provider not in ("parquet", "orc"):
            raise ValueError(
                f"{self.name} is not an unpartitioned Parquet or ORC table"
            )
        with new_version(self.spark, self.root()) as path:
            rows.write.save(path, provider)
            # Switch before marking the version complete, so the catalog never lags behind it.
            self.alter(f"SET LOCATION {string_literal(Location(self.spark, path).url)}")

    def alter(self, clause: str) -> None:
        """Run ``ALTER TABLE`` with the given clause."""
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _layout(self) -> _TableLayout:
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier}"
        ).collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        table_dir = Location(self.spark, metadata["Location"])
        return _TableLayout(
            metadata["Provider"].lower(),
            "# Partition Information" in metadata,
            table_dir,
        )


@dataclass
class KeyedTable:
    """A table that keeps the latest row per key: the one with the highest `order` values.

    Rows are hash-partitioned by key into `buckets` partitions, and that count must never change.
    A merge rewrites only the affected buckets to new directories, then updates their partition
    locations. Directories written by this instance are deleted one merge after they are
    superseded, giving running queries time to finish.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]
    buckets: int = KEY_BUCKETS
    _written: dict[int, Location] = field(default_factory=dict, init=False)
    _superseded: list[tuple[int, Location]] = field(default_factory=list, init=False)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()

    def ensure(self, fields: Fields) -> None:
        """Create the table if it does not exist, recovering each bucket's latest files, if any."""
        spark = self.table.spark
        is_new = not self.table.exists()
        self.table.ensure({**fields, _KEY_BUCKET: "int"}, partition_by=[_KEY_BUCKET])
        if is_new:
            for version_path in list_versions(spark, self.table.root()):
                self._point_to(Location(spark, version_path))

    def seed(self, rows: DataFrame) -> None:
        """Load the initial `rows` unless the table is already seeded. Call before any merge."""
        self.ensure(dict(rows.dtypes))
        if latest_version(self.table.spark, self.table.root()) is None:
            self.merge(rows)

    def merge(self, rows: DataFrame) -> None:
        """Upsert rows, keeping the latest per key. This operation is idempotent."""
        bucket_expr = F.pmod(
            F.xxhash64(*map(quote, self.keys)), F.lit(self.buckets)
        ).cast("int")
        with cached(rows.withColumn(_KEY_BUCKET, bucket_expr)) as updates_df:
            (affected_buckets,) = updates_df.agg(F.collect_set(_KEY_BUCKET)).first()
            if not affected_buckets:
                return
            existing_df = self.table.read_as_stored().where(
                F.col(_KEY_BUCKET).isin(affected_buckets)
            )
            with new_version(self.table.spark, self.table.root()) as path:
                latest_df = self._winners(updates_df.unionByName(existing_df))
                latest_df.write.partitionBy(_KEY_BUCKET).parquet(path)
                version_dir = Location(self.table.spark, path)
                self._point_to(version_dir)
        self._remove_superseded()
        self._superseded = [
            (bucket, self._written[bucket])
            for bucket in affected_buckets
            if bucket in self._written
        ]
        self._written.update(dict.fromkeys(affected_buckets, version_dir))

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key. Partial aggregation before the shuffle handles skew."""
        latest_row = F.max_by(F.struct("*"), F.struct(*map(quote, self.order))).alias(
            "winner"
        )
        return rows.groupBy(*map(quote, self.keys)).agg(latest_row).select("winner.*")

    def _point_to(self, version_dir: Location) -> None:
        partition_rows = self.table.spark.sql(
            f"SHOW PARTITIONS {self.table.identifier}"
        ).collect()
        existing_partitions = {row.partition for row in partition_rows}
        for name in version_dir.names():
            if name.startswith(f"{_KEY_BUCKET}="):
                clause = (
                    f"PARTITION ({name}) SET"
                    if name in existing_partitions
                    else f"ADD PARTITION ({name})"
                )
                self.table.alter(
                    f"{clause} LOCATION {string_literal((version_dir / name).url)}"
                )

    def _remove_superseded(self) -> None:
        for bucket, version_dir in self._superseded:
            (version_dir / f"{_KEY_BUCKET}={bucket}").remove()
            if not any(name.startswith(_KEY_BUCKET) for name in version_dir.names()):
                version_dir.remove()


def _find_missing_rows(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    if keys:
        return rows.join(existing_df, list(keys), "left_anti")
    return rows.exceptAll(existing_df.select(*map(quote, rows.columns)))


def _normalize_schema(fields: Fields) -> Mapping[str, str]:
    return {name.lower(): dtype for name, dtype in fields.items() if name != APPEND_ID}


def _quote_identifier(name: str) -> str:
    return ".".join(map(quote, name.split(".")))
