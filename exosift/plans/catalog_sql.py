"""DuckDB reference SQL for the queries in `catalog`."""

from exosift.plans.common_sql import (
    EXTRA_COLUMN_ARRAYS,
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    render_per_column,
    means_cte,
    column_names_cte,
    melt_numeric_cte,
)
from exosift.schema import CATALOG_FIELDS, RECORD_FIELDS

COLUMN_PROFILE_SQL = f"""
    SELECT column_name, (row_number() OVER () - 1)::INT AS column_no,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type,
        CASE
            WHEN column_name = 'row_id' THEN 'key'
            WHEN column_name = 'p_habitable' THEN 'label'
            WHEN column_name IN ({render_per_column("'{name}'", CATEGORICAL_COLUMNS)}) THEN 'categorical'
            WHEN column_name IN ({render_per_column("'{name}'", NUMERIC_COLUMNS)}) THEN 'numeric'
            ELSE 'unused'
        END AS column_role,
        (SELECT count(*) FROM planet_catalog) AS row_count
    FROM (DESCRIBE planet_catalog)"""

FIRST_ROWS_SQL = f"""
    SELECT row_id, {render_per_column("{name}", RECORD_FIELDS)}, {EXTRA_COLUMN_ARRAYS}
    FROM planet_catalog ORDER BY row_id LIMIT 20"""

_NUMERIC_AND_LABEL_COLUMNS = [
    name for name in CATALOG_FIELDS if name in NUMERIC_COLUMNS or name == "p_habitable"
]

USED_COLUMNS_SQL = f"""
    SELECT row_id, {render_per_column("{name}", _NUMERIC_AND_LABEL_COLUMNS)}, [{render_per_column("{name}", CATEGORICAL_COLUMNS)}] AS texts
    FROM planet_catalog"""

TRANSPORT_RECORDS_SQL = f"""
    SELECT * REPLACE (strftime(p_update, '%Y-%m-%d') AS p_update, p_habitable::FLOAT AS p_habitable)
    FROM (SELECT row_id, {render_per_column("{name}", RECORD_FIELDS)} FROM planet_catalog)"""

MISSING_COUNTS_SQL = render_per_column(
    """
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(*) FILTER ('{type}' = 'double' AND isnan(try_cast({name} AS DOUBLE))) AS nan_count
    FROM planet_catalog""",
    [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, "p_update", "p_habitable"],
    " UNION ALL",
)

MEANS_AND_FILL_VALUES_SQL = f"""
    WITH {column_names_cte(NUMERIC_COLUMNS)}, {melt_numeric_cte("planet_catalog", NUMERIC_COLUMNS)}, {means_cte()}
    SELECT column_name, coalesce(value_count, 0) AS value_count, mean_value, fill_value
    FROM names LEFT JOIN means USING (column_name)"""

CORRELATIONS_SQL = f"""
    WITH {column_names_cte(NUMERIC_COLUMNS)}, {melt_numeric_cte("planet_catalog", NUMERIC_COLUMNS, "row_id,")}, {means_cte()},
    filled AS (
        SELECT row_id, column_name, coalesce(value, fill_value) AS value
        FROM numbers JOIN means USING (column_name)),
    measured AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b,
            nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS coefficient
        FROM filled AS a JOIN filled AS b USING (row_id) GROUP BY ALL),
    pairs AS (
        SELECT column_name AS column_a, unnest((SELECT list(column_name) FROM names)) AS column_b
        FROM names)
    SELECT column_a, column_b, IF(column_a = column_b, 1, coefficient) AS correlation
    FROM pairs LEFT JOIN measured USING (column_a, column_b)"""
