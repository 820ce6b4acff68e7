"""Message serialization and auditing, and drift checks of the feed against the training catalog."""

from pyspark.sql import DataFrame, SparkSession

from exosift.operators.drift import compare_numeric_stats, count_unseen_categories
from exosift.plans.common import (
    CATALOG_TABLE,
    MESSAGE_TABLE,
    get_feed_topic,
    read_feed_records,
    read_catalog,
    read_table,
)
from exosift.schema import (
    KEY,
    RECORD_FIELDS,
    numeric_candidates,
    select_record_fields,
    categorical_candidates,
)
from exosift.sources.message_audit import audit_fields, count_unknown_keys
from exosift.sources.messages import inspect_payloads, to_payload


def encode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each catalog row as a JSON payload, including null fields."""
    catalog = read_table(spark, data_dir, CATALOG_TABLE, spread_by=KEY)
    return catalog.select(
        KEY, to_payload(dict(catalog.drop(KEY).dtypes)).alias("payload")
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the logged message payloads from all topics as UTF-8 text."""
    messages = inspect_payloads(read_table(spark, data_dir, MESSAGE_TABLE))
    return messages.select(
        "message_id", "topic", "byte_count", "is_utf8", "payload_text"
    )


def audit_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's absent, null, NaN, type-mismatched and usable values per field."""
    return audit_fields(get_feed_topic(spark, data_dir).read())


def unknown_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys in the feed that are not in the record schema."""
    return count_unknown_keys(get_feed_topic(spark, data_dir).read())


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric features' missing-value rates and means between the catalog and the feed."""
    columns = numeric_candidates(RECORD_FIELDS)
    serving_df = read_feed_records(spark, data_dir, select_record_fields(columns))
    return compare_numeric_stats(
        {"catalog": read_catalog(spark, data_dir), "feed": serving_df}, columns
    )


def unseen_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed categories not seen in the catalog, which all map to the same code."""
    columns = categorical_candidates(RECORD_FIELDS)
    serving_df = read_feed_records(spark, data_dir, select_record_fields(columns))
    return count_unseen_categories(read_catalog(spark, data_dir), serving_df, columns)
