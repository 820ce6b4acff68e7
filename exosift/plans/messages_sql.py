"""DuckDB SQL equivalents of the queries in `messages`."""

from exosift.plans.common_sql import (
    JSON_MEMBERS_CTE,
    RECORDS_CTE,
    column_names_cte,
    melt_numeric_cte,
    melt_categorical_cte,
    cast_json_member,
)
from exosift.schema import RECORD_FIELDS, numeric_candidates, categorical_candidates

_RECORD_NUMERIC_COLUMNS = numeric_candidates(RECORD_FIELDS)
_RECORD_CATEGORICAL_COLUMNS = categorical_candidates(RECORD_FIELDS)
_IS_NAN = "(kind = 'DOUBLE' AND isnan(try_cast(text AS DOUBLE)))"

PAYLOAD_TEXTS_SQL = """
    SELECT message_id, topic, octet_length(payload)::INT AS byte_count,
        IF(payload IS NULL, NULL, try(decode(payload)) IS NOT NULL) AS is_utf8,
        try(decode(payload)) AS payload_text
    FROM planet_messages"""

_TYPE_CHECK_CASES = " ".join(
    f"WHEN '{name}' THEN {cast_json_member(data_type)} IS NOT NULL"
    for name, data_type in RECORD_FIELDS.items()
)

FIELD_AUDIT_SQL = f"""
    WITH {JSON_MEMBERS_CTE}, {column_names_cte(list(RECORD_FIELDS))}
    SELECT column_name,
        (SELECT count(*) FROM feed WHERE readable) - count(key) AS absent_count,
        count(*) FILTER (kind = 'NULL') AS null_count,
        count(*) FILTER (is_nan) AS nan_count,
        count(*) FILTER (kind != 'NULL' AND NOT is_nan AND NOT fits) AS misfit_count,
        count(*) FILTER (NOT is_nan AND fits) AS usable_count
    FROM (
        SELECT *, {_IS_NAN} AS is_nan, CASE column_name {_TYPE_CHECK_CASES} END AS fits
        FROM names LEFT JOIN members ON key = upper(column_name))
    GROUP BY column_name"""

UNKNOWN_KEYS_SQL = f"""
    WITH {JSON_MEMBERS_CTE}, {column_names_cte(list(RECORD_FIELDS))}
    SELECT key AS key_name, count(*) AS message_count,
        count(*) FILTER (kind != 'NULL' AND NOT {_IS_NAN}) AS value_count
    FROM members ANTI JOIN names ON key = upper(column_name) GROUP BY key"""

NUMERIC_DRIFT_SQL = f"""
    WITH {RECORDS_CTE}, {column_names_cte(_RECORD_NUMERIC_COLUMNS)},
    {melt_numeric_cte("planet_catalog", _RECORD_NUMERIC_COLUMNS, name="trained")},
    {melt_numeric_cte("records", _RECORD_NUMERIC_COLUMNS, name="served")}
    SELECT * EXCLUDE (column_no) FROM names
    LEFT JOIN (
        SELECT column_name, avg((value IS NULL)::INT) AS catalog_missing_share,
            avg(value) AS catalog_mean
        FROM trained GROUP BY ALL) USING (column_name)
    LEFT JOIN (
        SELECT column_name, avg((value IS NULL)::INT) AS feed_missing_share, avg(value) AS feed_mean
        FROM served GROUP BY ALL) USING (column_name)"""

UNSEEN_CATEGORIES_SQL = f"""
    WITH {RECORDS_CTE}, {column_names_cte(_RECORD_CATEGORICAL_COLUMNS)},
    {melt_categorical_cte("planet_catalog", _RECORD_CATEGORICAL_COLUMNS, name="trained")},
    {melt_categorical_cte("records", _RECORD_CATEGORICAL_COLUMNS, name="served")}
    SELECT column_name, count(value) AS value_count,
        count(value) FILTER (seen IS NULL) AS unseen_count,
        count(DISTINCT value) FILTER (seen IS NULL) AS unseen_distinct
    FROM names LEFT JOIN served USING (column_name)
        LEFT JOIN (SELECT DISTINCT *, true AS seen FROM trained) USING (column_name, value)
    GROUP BY column_name"""
