"""DuckDB SQL equivalents of the queries in `scoring`."""

from exosift.plans.common_sql import (
    LABELLED_CTE,
    PREDICTED_COUNTS,
    REFITTED_FEED_CTE,
    SCORED_FEED_CTE,
    argmax_class_expr,
    tree_leaves_cte,
    feature_vectors_cte,
)

_VECTORS_CTE = feature_vectors_cte("planet_catalog", "row_id")

TREE_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {_VECTORS_CTE}, {tree_leaves_cte()}
    SELECT row_id, p_name, leaves.* EXCLUDE (id, tree_no)
    FROM planet_catalog JOIN leaves ON id = row_id"""

FOREST_PREDICTIONS_SQL = f"""
    WITH RECURSIVE {_VECTORS_CTE}, {tree_leaves_cte("random_forest")}
    SELECT *, {argmax_class_expr("probability")} AS prediction
    FROM (
        SELECT id AS row_id, avg(probability_0) AS probability_0,
            avg(probability_1) AS probability_1, avg(probability_2) AS probability_2
        FROM leaves GROUP BY id)"""

LOGISTIC_PREDICTIONS_SQL = f"""
    WITH {_VECTORS_CTE},
    margins AS (
        SELECT id AS row_id, [
            class.intercept + list_dot_product(class.weights, features) FOR class IN classes
        ] AS margin, [exp(value - list_max(margin)) FOR value IN margin] AS odds
        FROM (
            SELECT *, (SELECT list(saved_weights ORDER BY class_no) FROM saved_weights) AS classes
            FROM vectors))
    SELECT row_id, margin[1] AS margin_0, margin[2] AS margin_1, margin[3] AS margin_2,
        odds[1] / list_sum(odds) AS probability_0,
        odds[2] / list_sum(odds) AS probability_1,
        odds[3] / list_sum(odds) AS probability_2,
        {argmax_class_expr("margin")} AS prediction
    FROM margins"""

SAVED_MODEL_COMPARISON_SQL = f"""
    WITH {LABELLED_CTE},
    predictions AS (
        SELECT 'decision_tree' AS model_name, row_id, prediction FROM ({TREE_PREDICTIONS_SQL})
        UNION ALL
        SELECT 'random_forest', row_id, prediction FROM ({FOREST_PREDICTIONS_SQL})
        UNION ALL
        SELECT 'logistic_regression', row_id, prediction FROM ({LOGISTIC_PREDICTIONS_SQL})),
    pairs AS (
        SELECT model_name, p_habitable AS true_class, prediction
        FROM predictions JOIN labelled USING (row_id)),
    layout AS (
        SELECT model_name, unnest([0, 1, 2]) AS true_class
        FROM unnest(['decision_tree', 'random_forest', 'logistic_regression']) AS t(model_name))
    SELECT model_name, true_class, {PREDICTED_COUNTS}, (
        SELECT avg((prediction = true_class)::INT) FROM pairs
        WHERE pairs.model_name = layout.model_name) AS accuracy
    FROM layout LEFT JOIN pairs USING (model_name, true_class)
    GROUP BY layout.model_name, true_class"""

REFIT_CHANGES_SQL = f"""
    WITH RECURSIVE {SCORED_FEED_CTE}, {REFITTED_FEED_CTE}
    SELECT batch_no, count(*) AS message_count,
        count(*) FILTER (scored.leaf_no != refitted.leaf_no) AS changed_leaf_count,
        count(*) FILTER (scored.prediction != refitted.prediction) AS changed_class_count
    FROM scored JOIN refitted USING (id) GROUP BY batch_no"""
