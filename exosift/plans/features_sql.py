"""DuckDB SQL equivalents of the queries in `features`."""

from exosift.plans.common_sql import (
    CSV_ROWS_CTE,
    LABELLED_CTE,
    NUMERIC_COLUMNS,
    RECORDS_CTE,
    CATEGORICAL_COLUMNS,
    category_codes_cte,
    render_per_column,
    category_code_expr,
    column_names_cte,
    melt_numeric_cte,
    prepared_features_cte,
    quartiles_cte,
    feature_vectors_cte,
    melt_categorical_cte,
    fill_missing_template,
)
from exosift.schema import CATALOG_FIELDS, RECORD_FIELDS, REDUNDANT_COLUMNS

SCORING_NUMERIC_COLUMNS = [
    name
    for name in NUMERIC_COLUMNS
    if name in RECORD_FIELDS and name not in REDUNDANT_COLUMNS
]
SCORING_CATEGORICAL_COLUMNS = [
    name
    for name in CATEGORICAL_COLUMNS
    if name in RECORD_FIELDS and name not in REDUNDANT_COLUMNS
]

_CANDIDATE_COLUMNS = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
_DOUBLE_COLUMNS = [name for name in NUMERIC_COLUMNS if CATALOG_FIELDS[name] == "double"]
_PIVOT_TEMPLATE = "any_value(value) FILTER (column_name = '{name}')"

# For each feature in the `prepared` CTE, find the first preceding feature whose absolute
# correlation with it exceeds the threshold.
_REDUNDANCY_CTE = """
    placed AS (SELECT * FROM prepared JOIN names USING (column_name)),
    causes AS (
        SELECT b.column_name, a.column_name AS caused_by,
            nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
        FROM placed AS a JOIN placed AS b ON a.row_id = b.row_id AND a.column_no < b.column_no
        GROUP BY b.column_name, a.column_name, a.column_no
        HAVING abs(correlation) > 0.9
        QUALIFY row_number() OVER (PARTITION BY b.column_name ORDER BY a.column_no) = 1)"""

# Run a chi-square test on `observations` for each feature in `tested`. The p-value (upper tail) is
# a finite sum of Poisson terms, plus the tail for one degree of freedom when `dof` is odd.
_RANKING_CTE = """
    counted AS (
        SELECT column_name, category, p_habitable, count(*) AS observed,
            sum(count(*)) OVER (PARTITION BY column_name, category)
                * sum(count(*)) OVER (PARTITION BY column_name, p_habitable)
                / sum(count(*)) OVER (PARTITION BY column_name) AS expected
        FROM observations GROUP BY column_name, category, p_habitable),
    statistics AS (
        SELECT column_name,
            (count(DISTINCT [category]) - 1) * (count(DISTINCT p_habitable) - 1) AS dof,
            IF(dof = 0, 0, greatest(fsum(observed * observed / expected - observed), 0))
                AS chi_square
        FROM tested LEFT JOIN counted USING (column_name) GROUP BY column_name),
    tails AS (
        SELECT *, chi_square / 2 AS x, CASE WHEN x = 0 THEN 1 ELSE
            coalesce(list_sum([
                exp((dof / 2 - k) * ln(x) - x - lgamma(dof / 2 - k + 1))
                FOR k IN range(1, dof // 2 + 1)]), 0)
            + IF(dof % 2 = 1 AND x < 40,
                1 - list_sum([exp((k + 0.5) * ln(x) - x - lgamma(k + 1.5)) FOR k IN range(200)]), 0)
            END AS tail
        FROM statistics),
    ranking AS (
        SELECT *, row_number() OVER (
                ORDER BY round(p_value, 9), IF(dof = 0, 0, round(chi_square / dof, 6)) DESC,
                    column_name
            )::INT AS feature_rank, feature_rank <= 15 AS selected
        FROM (
            SELECT column_name, chi_square, dof, IF(tail < 1e-9, 0, tail) AS p_value
            FROM tails))"""

# `chosen` indexes the 15 features selected by the full preprocessing pipeline.
_SELECTED_FEATURES_CTE = f"""
    {LABELLED_CTE}, {column_names_cte(_CANDIDATE_COLUMNS)}, {prepared_features_cte("labelled", _CANDIDATE_COLUMNS, "row_id")},
    {_REDUNDANCY_CTE},
    tested AS (SELECT column_name FROM names ANTI JOIN causes USING (column_name)),
    observations AS (SELECT column_name, value AS category, p_habitable FROM prepared),
    {_RANKING_CTE},
    chosen AS MATERIALIZED (
        SELECT column_name, (row_number() OVER (ORDER BY column_no) - 1)::INT AS feature_no
        FROM ranking JOIN names USING (column_name) WHERE selected)"""

VOCABULARY_SQL = f"""
    WITH {melt_categorical_cte("planet_catalog", CATEGORICAL_COLUMNS)}, {category_codes_cte()}
    SELECT * FROM codes WHERE category IS NOT NULL"""

ENCODED_CATEGORIES_SQL = f"""
    WITH {melt_categorical_cte("planet_catalog", CATEGORICAL_COLUMNS, "row_id,")}, {category_codes_cte()},
    coded AS (
        SELECT row_id, column_name,
            {category_code_expr("texts.column_name", "texts.value")}::DOUBLE AS value
        FROM texts)
    SELECT row_id, {render_per_column(_PIVOT_TEMPLATE + " AS {name}_indexed", CATEGORICAL_COLUMNS)} FROM coded GROUP BY row_id"""

NUMERIC_VECTORS_SQL = f"""
    SELECT row_id, p_habitable,
        [{render_per_column(fill_missing_template("0"), NUMERIC_COLUMNS)}] AS features
    FROM planet_catalog"""

REDUNDANT_CANDIDATES_SQL = f"""
    WITH {column_names_cte(_CANDIDATE_COLUMNS)}, {prepared_features_cte("planet_catalog", _CANDIDATE_COLUMNS, "row_id")}, {_REDUNDANCY_CTE}
    SELECT column_name, caused_by IS NOT NULL AS dropped, caused_by, correlation
    FROM names LEFT JOIN causes USING (column_name)"""

RANKING_BY_VALUE_SQL = f"""
    WITH {LABELLED_CTE}, {column_names_cte(_CANDIDATE_COLUMNS)}, tested AS (FROM names),
    {melt_numeric_cte("labelled", NUMERIC_COLUMNS, "p_habitable,")},
    {melt_categorical_cte("labelled", CATEGORICAL_COLUMNS, "p_habitable,")},
    observations AS (
        SELECT column_name, (value + 0)::VARCHAR AS category, p_habitable FROM numbers
        UNION ALL
        SELECT column_name, value, p_habitable FROM texts),
    {_RANKING_CTE}
    FROM ranking"""

RANKING_BY_QUARTILE_SQL = f"""
    WITH {LABELLED_CTE}, {column_names_cte(_DOUBLE_COLUMNS)}, tested AS (FROM names),
    {melt_numeric_cte("labelled", _DOUBLE_COLUMNS, "p_habitable,")}, {quartiles_cte()},
    observations AS (
        SELECT column_name, p_habitable,
            (value > q1)::INT + (value > q2)::INT + (value > q3)::INT AS category
        FROM numbers JOIN quartiles USING (column_name)),
    {_RANKING_CTE}
    FROM ranking"""

CATALOG_FEATURE_TABLE_SQL = f"""
    WITH {_SELECTED_FEATURES_CTE}
    SELECT row_id, feature_no, column_name, value AS feature_value, p_habitable
    FROM prepared JOIN chosen USING (column_name)"""

EXPORT_FEATURE_TABLE_SQL = f"""
    WITH {_SELECTED_FEATURES_CTE}, {CSV_ROWS_CTE},
    {melt_numeric_cte("csv_rows", NUMERIC_COLUMNS, "line_id,", "new_numbers")},
    {melt_categorical_cte("csv_rows", CATEGORICAL_COLUMNS, "line_id,", "new_texts")}
    SELECT line_id, feature_no, column_name, coalesce(value, fill_value, 0) AS feature_value
    FROM new_numbers JOIN chosen USING (column_name) LEFT JOIN means USING (column_name)
    UNION ALL
    SELECT line_id, feature_no, column_name,
        {category_code_expr("new_texts.column_name", "new_texts.value")}
    FROM new_texts JOIN chosen USING (column_name)"""

PREPARED_BATCHES_SQL = f"""
    WITH {RECORDS_CTE},
    {prepared_features_cte("records", SCORING_NUMERIC_COLUMNS + SCORING_CATEGORICAL_COLUMNS, "message_id", by="batch_no")}
    SELECT message_id, batch_no,
        {render_per_column(f"({_PIVOT_TEMPLATE})" + "::{type} AS {name}", SCORING_NUMERIC_COLUMNS)},
        {render_per_column(_PIVOT_TEMPLATE + " AS {name}_indexed", SCORING_CATEGORICAL_COLUMNS)}
    FROM prepared JOIN (SELECT message_id, batch_no FROM records) USING (message_id)
    GROUP BY message_id, batch_no"""

BATCHES_WITHOUT_REDUNDANT_COLUMNS_SQL = f"""
    WITH verdicts AS MATERIALIZED ({REDUNDANT_CANDIDATES_SQL}), {RECORDS_CTE},
    {prepared_features_cte("records", list(RECORD_FIELDS), "message_id", by="batch_no")}
    SELECT message_id, batch_no, column_name, value AS feature_value
    FROM prepared
        JOIN verdicts USING (column_name)
        JOIN (SELECT message_id, batch_no FROM records) USING (message_id)
    WHERE NOT dropped"""

MESSAGE_VECTORS_SQL = f"""
    WITH {RECORDS_CTE}, {feature_vectors_cte("records", "message_id")}
    SELECT id AS message_id, features FROM vectors"""
