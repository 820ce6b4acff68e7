"""DuckDB reference SQL for the queries in `cleaning`."""

from exosift.plans.common_sql import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    render_per_column,
    means_cte,
    column_names_cte,
    melt_numeric_cte,
    quartiles_cte,
    fill_missing_template,
)

_MELTED_NUMERIC_CTE = melt_numeric_cte(
    "planet_catalog", NUMERIC_COLUMNS, "row_id, p_habitable,"
)
_MEASURED_ARRAY_EXPR = (
    f"[{render_per_column('{name}::DOUBLE', NUMERIC_COLUMNS)}] AS measured"
)


def _imputed_columns_sql(fill_expr: str, suffix: str = "") -> str:
    return render_per_column(
        fill_missing_template(fill_expr) + "::{type} AS {name}" + suffix,
        NUMERIC_COLUMNS,
    )


_MEAN_SUBQUERY = "(SELECT fill_value FROM means WHERE column_name = '{name}')"
_MEDIAN_SUBQUERY = "(SELECT q2 FROM quartiles WHERE column_name = '{name}')"

MEAN_FILLED_SQL = f"""
    WITH {_MELTED_NUMERIC_CTE}, {means_cte()}
    SELECT row_id, {_imputed_columns_sql(_MEAN_SUBQUERY)} FROM planet_catalog"""

ZERO_FILLED_SQL = f"""
    SELECT row_id, {_imputed_columns_sql("0")}, [{render_per_column("{name}", CATEGORICAL_COLUMNS)}] AS texts
    FROM planet_catalog"""

MEAN_IMPUTED_COLUMNS_SQL = f"""
    WITH {_MELTED_NUMERIC_CTE}, {means_cte()}
    SELECT row_id, {_MEASURED_ARRAY_EXPR}, {_imputed_columns_sql(_MEAN_SUBQUERY, "_imputed")} FROM planet_catalog"""

MEDIAN_IMPUTED_COLUMNS_SQL = f"""
    WITH {_MELTED_NUMERIC_CTE}, {quartiles_cte()}
    SELECT row_id, {_MEASURED_ARRAY_EXPR}, {_imputed_columns_sql(_MEDIAN_SUBQUERY, "_imputed")} FROM planet_catalog"""

EXACT_QUARTILES_SQL = f"""
    WITH {column_names_cte(NUMERIC_COLUMNS)}, {_MELTED_NUMERIC_CTE}, {quartiles_cte()}
    SELECT column_name, coalesce(value_count, 0) AS value_count, q1, q3, q3 - q1 AS iqr
    FROM names LEFT JOIN quartiles USING (column_name)"""

ROWS_WITHIN_BOUNDS_SQL = f"""
    WITH {_MELTED_NUMERIC_CTE}, {means_cte()},
    filled AS MATERIALIZED (
        SELECT row_id, column_name, coalesce(value, fill_value) AS value
        FROM numbers JOIN means USING (column_name)),
    {quartiles_cte("filled")}
    SELECT row_id, p_name, p_habitable FROM planet_catalog
    WHERE row_id NOT IN (
        SELECT row_id FROM filled JOIN quartiles USING (column_name)
        WHERE value < low_fence OR value > high_fence)"""

OUTLIER_COUNTS_SQL = f"""
    WITH {column_names_cte(NUMERIC_COLUMNS)}, {_MELTED_NUMERIC_CTE}, {quartiles_cte()}
    SELECT column_name, low_fence, high_fence,
        count(*) FILTER (value < low_fence) AS below_count,
        count(*) FILTER (value > high_fence) AS above_count,
        count(*) FILTER (value NOT BETWEEN low_fence AND high_fence AND p_habitable IN (1, 2))
            AS habitable_outside
    FROM names LEFT JOIN quartiles USING (column_name) LEFT JOIN numbers USING (column_name)
    GROUP BY ALL"""
