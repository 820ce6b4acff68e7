"""DuckDB queries for the output of the `streams` jobs after the message log is fully consumed."""

from exosift.plans.common_sql import (
    JSON_MEMBERS_CTE,
    RECORDS_CTE,
    REFITTED_FEED_CTE,
    SCORED_FEED_CTE,
    category_codes_cte,
    render_per_column,
    argmax_class_expr,
    category_code_expr,
    tree_leaves_cte,
    means_cte,
    column_names_cte,
    melt_numeric_cte,
    feature_vectors_cte,
    melt_categorical_cte,
    fill_missing_template,
)
from exosift.plans.features_sql import (
    SCORING_NUMERIC_COLUMNS,
    SCORING_CATEGORICAL_COLUMNS,
)
from exosift.schema import RECORD_FIELDS, numeric_candidates, categorical_candidates

_FIELDS = render_per_column("{name}", RECORD_FIELDS)

DECODED_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT message_id, {_FIELDS} FROM records"

CATALOG_AND_FEED_RECORDS_SQL = f"""
    WITH {RECORDS_CTE} SELECT {_FIELDS} FROM planet_catalog UNION ALL SELECT {_FIELDS} FROM records"""

RECORDS_BY_YEAR_PARTITION_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT *, 'p_year=' || p_year AS year_folder
    FROM (
        SELECT 'catalog' AS origin, row_id AS origin_id, {_FIELDS} FROM planet_catalog
        UNION ALL
        SELECT 'feed', message_id, {_FIELDS} FROM records)"""

MALFORMED_MESSAGES_SQL = f"""
    WITH {JSON_MEMBERS_CTE}
    SELECT message_id, batch_no, octet_length(payload)::INT AS byte_count, CASE
        WHEN payload IS NULL OR byte_count = 0 THEN 'no_payload'
        WHEN document IS NULL THEN 'not_utf8'
        ELSE 'not_json_object'
    END AS reason
    FROM feed WHERE NOT readable"""

_ZERO_FILL_TEMPLATE = fill_missing_template("0") + "::{type} AS {name}"
_ENCODE_TEMPLATE = (
    category_code_expr("'{name}'", "{name}") + "::DOUBLE AS {name}_indexed"
)

PREPARED_WITH_CATALOG_CODES_SQL = f"""
    WITH {RECORDS_CTE}, {melt_categorical_cte("planet_catalog", SCORING_CATEGORICAL_COLUMNS)}, {category_codes_cte()}
    SELECT message_id, {render_per_column(_ZERO_FILL_TEMPLATE, SCORING_NUMERIC_COLUMNS)}, {render_per_column(_ENCODE_TEMPLATE, SCORING_CATEGORICAL_COLUMNS)}
    FROM records"""

SCORED_RECORDS_SQL = f"""
    WITH RECURSIVE {SCORED_FEED_CTE}
    SELECT message_id, {_FIELDS}, probability_0, probability_1, probability_2, prediction
    FROM scored"""

IMPORTED_TREE_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {RECORDS_CTE},
    {melt_numeric_cte("planet_catalog", numeric_candidates(RECORD_FIELDS))}, {means_cte()},
    {melt_categorical_cte("planet_catalog", categorical_candidates(RECORD_FIELDS))}, {category_codes_cte()},
    {melt_numeric_cte("records", numeric_candidates(RECORD_FIELDS), "message_id,", "new_numbers")},
    {melt_categorical_cte("records", categorical_candidates(RECORD_FIELDS), "message_id,", "new_texts")},
    places AS (
        SELECT unnest(feature_names) AS column_name, generate_subscripts(feature_names, 1) AS place
        FROM imported_model),
    vectors AS MATERIALIZED (
        SELECT message_id, list(value ORDER BY place) AS features
        FROM places JOIN (
            SELECT message_id, column_name, coalesce(value, fill_value, 0) AS value
            FROM new_numbers LEFT JOIN means USING (column_name)
            UNION ALL
            SELECT message_id, column_name,
                {category_code_expr("new_texts.column_name", "new_texts.value")}
            FROM new_texts) USING (column_name)
        GROUP BY message_id),
    walk AS (
        SELECT message_id, features, 0 AS node_id FROM vectors
        UNION ALL
        SELECT message_id, features, IF(
            CASE
                WHEN num_categories < 0
                    THEN features[feature_index + 1] <= left_categories_or_threshold[1]
                WHEN features[feature_index + 1] >= num_categories
                    THEN 2 * len(left_categories_or_threshold) > num_categories
                ELSE list_contains(left_categories_or_threshold, features[feature_index + 1])
            END, left_child, right_child)
        FROM walk JOIN imported_nodes USING (node_id) WHERE left_child >= 0)
    SELECT message_id, p_name,
        impurity_stats[1] / raw_count AS probability_0,
        impurity_stats[2] / raw_count AS probability_1,
        impurity_stats[3] / raw_count AS probability_2,
        {argmax_class_expr("probability")} AS prediction
    FROM walk JOIN imported_nodes USING (node_id) JOIN records USING (message_id)
    WHERE left_child < 0"""

REFITTED_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {RECORDS_CTE}, {REFITTED_FEED_CTE}
    SELECT message_id, batch_no, p_name, leaf_no, prediction
    FROM records JOIN refitted ON id = message_id"""

DEDUPLICATED_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {SCORED_FEED_CTE}
    SELECT message_id, batch_no, p_name, prediction
    FROM scored JOIN feed USING (message_id, batch_no) WHERE readable
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY batch_no, message_id) = 1"""

LATEST_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {RECORDS_CTE},
    winners AS MATERIALIZED (
        FROM (
            SELECT 'catalog' AS origin, row_id AS origin_id, {_FIELDS} FROM planet_catalog
            UNION ALL
            SELECT 'feed', message_id, {_FIELDS} FROM records)
        WHERE p_name != ''
        QUALIFY row_number() OVER (
            PARTITION BY p_name
            ORDER BY p_update DESC NULLS LAST, origin = 'feed' DESC, origin_id DESC) = 1),
    {feature_vectors_cte("winners", "p_name")}, {tree_leaves_cte()}
    SELECT p_name, origin, origin_id, p_update, p_radius, prediction
    FROM winners JOIN leaves ON id = p_name"""

FEED_CONFUSION_MATRIX_SQL = f"""
    WITH RECURSIVE {SCORED_FEED_CTE}
    SELECT p_habitable AS true_class, prediction AS predicted_class, count(*) AS message_count
    FROM scored WHERE p_habitable IN (0, 1, 2) GROUP BY ALL"""

HOURLY_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {SCORED_FEED_CTE}
    SELECT date_trunc('hour', sent_at) AS hour_start, prediction, count(*) AS message_count,
        avg([probability_0, probability_1, probability_2][prediction + 1]) AS mean_confidence
    FROM scored GROUP BY ALL"""

FEED_MEANS_SQL = f"""
    WITH {RECORDS_CTE}, {column_names_cte(numeric_candidates(RECORD_FIELDS))},
    {melt_numeric_cte("records", numeric_candidates(RECORD_FIELDS), "message_id,")}
    SELECT column_name, count(message_id) - count(value) AS missing_count,
        count(value) AS value_count, avg(value) AS mean_value
    FROM names LEFT JOIN numbers USING (column_name) GROUP BY column_name"""

FEED_VOCABULARY_SQL = f"""
    WITH {RECORDS_CTE}, {melt_categorical_cte("records", categorical_candidates(RECORD_FIELDS))}, {category_codes_cte()}
    SELECT column_name, category, row_count AS message_count, code
    FROM codes WHERE category IS NOT NULL"""
