"""Audit valid messages for data the record schema drops: type mismatches and unknown keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.functions.json_fields import (
    is_json_object,
    extract_members,
    parse_members,
    cast_member,
)
from exosift.functions.sql import constant
from exosift.operators.reshape import melt, reindex_by_column, with_struct_fields
from exosift.schema import RECORD_FIELDS, Fields
from exosift.sources.messages import PAYLOAD_TEXT, member_expr

_OUTCOMES = ("absent", "null", "nan", "misfit", "usable")


def audit_fields(messages: DataFrame, fields: Fields = RECORD_FIELDS) -> DataFrame:
    """Count messages with an absent, null, NaN, mistyped or usable value per ``column_name``."""
    types = list(fields.values())
    when_clauses = (
        f"WHEN '{data_type}' THEN {cast_member('value', data_type)} IS NOT NULL"
        for data_type in set(types)
    )
    is_castable = f"CASE {constant(types, 'array<string>')}[column_no] {' '.join(sorted(when_clauses))} END"
    outcome_expr = f"""
        CASE
            WHEN value IS NULL THEN 'absent'
            WHEN value.source = 'null' THEN 'null'
            WHEN value.source = 'NaN' THEN 'nan'
            WHEN {is_castable} THEN 'usable'
            ELSE 'misfit'
        END AS outcome"""
    counts = {
        f"{name}_count": F.count_if(F.col("outcome") == name) for name in _OUTCOMES
    }
    audit_df = (
        melt(
            _parse_valid_payloads(messages),
            (member_expr("members", name) for name in fields),
        )
        .selectExpr("column_no", outcome_expr)
        .groupBy("column_no")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return reindex_by_column(audit_df, list(fields), list(counts)).drop("column_no")


def count_unknown_keys(
    messages: DataFrame, fields: Fields = RECORD_FIELDS
) -> DataFrame:
    """Return message counts for each top-level ``key_name`` that is not in the schema.

    ``message_count`` counts messages that contain the key, and ``value_count`` those where its
    last value is neither null nor an unquoted NaN.
    """
    return (
        _parse_valid_payloads(messages)
        .selectExpr("explode_outer(members) AS (key_name, value)")
        .where(~F.col("key_name").isin([name.upper() for name in fields]))
        .groupBy("key_name")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.expr("value.source NOT IN ('null', 'NaN')")).alias(
                "value_count"
            ),
        )
    )


def _parse_valid_payloads(messages: DataFrame) -> DataFrame:
    """Return the ``members`` of each payload that is a valid JSON object."""
    parsed_df = messages.selectExpr(f"{PAYLOAD_TEXT} AS text").selectExpr(
        "text", f"{parse_members('text')} AS frame"
    )
    flagged_df = with_struct_fields(
        parsed_df, f"struct({is_json_object('text', 'frame')} AS readable)"
    )
    return flagged_df.where("readable").selectExpr(
        f"{extract_members('text', 'frame')} AS members"
    )
