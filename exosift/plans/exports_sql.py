"""DuckDB SQL equivalents of the queries in `exports`."""

from exosift.plans.common_sql import (
    CSV_ROWS_CTE,
    EXTRA_COLUMN_ARRAYS,
    render_per_column,
    tree_leaves_cte,
    column_names_cte,
    feature_vectors_cte,
    cast_csv_field,
)
from exosift.schema import CATALOG_FIELDS, RECORD_FIELDS

# A line has a type mismatch ('misfit') if casting turns any non-empty field into null.
_LINE_VALIDATION_CTE = f"""
    verdicts AS (
        SELECT line_id, CASE
            WHEN len(fields) < {len(CATALOG_FIELDS)} THEN 'short'
            WHEN len(fields) > {len(CATALOG_FIELDS)} THEN 'long'
            WHEN list_count([{render_per_column("{name}::VARCHAR", CATALOG_FIELDS)}]) < list_count(fields) THEN 'misfit'
            ELSE 'valid'
        END AS verdict
        FROM csv_rows)"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({cast_csv_field('field', data_type)}) = count(field) THEN '{data_type}'"
    for data_type in ("int", "bigint", "double", "date")
)

INFERRED_TYPES_SQL = f"""
    WITH {CSV_ROWS_CTE}, {column_names_cte([name.upper() for name in CATALOG_FIELDS])},
    cells AS (SELECT unnest(range(len(fields))) AS column_no, unnest(fields) AS field FROM csv_rows)
    SELECT column_name, names.column_no,
        CASE WHEN count(field) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END
            AS data_type
    FROM names LEFT JOIN cells USING (column_no) GROUP BY ALL"""

LINE_COUNTS_SQL = f"""
    WITH {CSV_ROWS_CTE}, {_LINE_VALIDATION_CTE}
    SELECT file_name,
        count(*) FILTER (line_no > 0) AS line_count,
        count(*) FILTER (line_no > 0 AND is_blank) AS blank_count,
        count(*) FILTER (verdict = 'short') AS short_count,
        count(*) FILTER (verdict = 'long') AS long_count,
        count(*) FILTER (verdict = 'misfit') AS misfit_count,
        count(*) FILTER (verdict = 'valid') AS valid_count
    FROM lines LEFT JOIN verdicts USING (line_id) GROUP BY file_name"""

ACCEPTED_ROWS_SQL = f"""
    WITH {CSV_ROWS_CTE}, {_LINE_VALIDATION_CTE}
    SELECT file_name, {render_per_column("{name}", RECORD_FIELDS)}, {EXTRA_COLUMN_ARRAYS}
    FROM csv_rows JOIN verdicts USING (line_id) WHERE verdict = 'valid'"""

EXPORT_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {CSV_ROWS_CTE}, {feature_vectors_cte("csv_rows", "line_id")}, {tree_leaves_cte()}
    SELECT p_name, p_year, p_update, p_habitable, leaf_no, prediction
    FROM csv_rows JOIN leaves ON id = line_id"""
