"""Publish each row of a CSV export as a JSON message."""

import logging

from pyspark.sql import SparkSession

from exosift.functions.sql import quote
from exosift.operators.columns import replace_columns
from exosift.schema import CATALOG_FIELDS, RECORD_FIELDS
from exosift.sources.csv_export import read_with_inferred_types
from exosift.sources.messages import to_payload
from exosift.sources.topics import Topic

_log = logging.getLogger(__name__)


def publish_export(spark: SparkSession, csv_path: str, topic: Topic) -> None:
    """Publish each row under `csv_path` once, with all headers as keys and missing values as null.

    Record columns are cast to the types that consumers expect, and mismatched values become null.
    Any other column is sent as a string if inference finds a type mismatch, to avoid data loss.
    """
    export = read_with_inferred_types(spark, csv_path)
    mismatched_columns = export.misfit_columns()
    if mismatched_columns:
        _log.info(
            "values in %s do not fit their declared types",
            ", ".join(mismatched_columns),
        )
    string_columns = [name for name in mismatched_columns if name not in RECORD_FIELDS]
    df = export.rows({**CATALOG_FIELDS, **dict.fromkeys(string_columns, "string")})
    df = replace_columns(
        df, {name: f"nullif({quote(name)}, 'NaN')" for name in string_columns}
    )
    topic.publish(df.select(to_payload(dict(df.dtypes)).alias("payload")))
