"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN = float("nan")


@contextmanager
def temporary_settings(spark, settings):
    """Override Spark session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark, rows, schema_ddl, num_partitions=3):
    """Build a DataFrame from tuples and a DDL schema, with ``num_partitions`` partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).repartition(num_partitions)


def read_rows(data_dir, table_name):
    """Read a Parquet table from ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(query, data_dir):
    """Run a query in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def same_value(left, right):
    """Compare values, treating NaNs as equal and tolerating float error from summation order."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(same_value, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _row_sort_key(row):
    """Sort by exact values first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, repr(tuple(row))


def assert_same_rows(actual, expected):
    """Assert that two collections contain the same rows, ignoring order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert same_value(
            tuple(row), tuple(expected_row)
        ), f"{tuple(row)} differs from {tuple(expected_row)}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names and rows."""
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def build_feature_vector(record, features):
    """Build a record's feature vector from the models' ``saved_features`` rows."""
    vector = []
    for feature in sorted(features, key=lambda feature: feature["feature_no"]):
        value = record[feature["column_name"]]
        categories = feature["categories"]
        if isinstance(value, str):
            value = categories.index(value) if value in categories else None
        vector.append(feature["fill_value"] if is_missing(value) else float(value))
    return vector


def get_decision_path(nodes, vector):
    """Return the tree nodes visited for a feature vector, from root to leaf."""
    nodes_by_id = {node.node_no: node for node in nodes}
    path = [nodes_by_id[0]]
    while (node := path[-1]).left_child >= 0:
        value = vector[node.feature_no]
        goes_left = (
            value in node.left_codes if node.left_codes else value <= node.threshold
        )
        path.append(nodes_by_id[node.left_child if goes_left else node.right_child])
    return path
