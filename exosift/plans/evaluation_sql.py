"""DuckDB SQL equivalents of the queries in `evaluation`."""

from exosift.plans.common_sql import PREDICTED_COUNTS

_IS_VALID_PAIR = "prediction IN (0, 1, 2) AND p_habitable IN (0, 1, 2)"

_CLASSES_CTE = f"""
    pairs AS (SELECT * FROM holdout_pairs WHERE {_IS_VALID_PAIR}),
    classes AS (
        SELECT run_id, model_name, p_habitable::INT AS class_no FROM pairs
        UNION
        SELECT run_id, model_name, prediction::INT FROM pairs)"""

CONFUSION_MATRIX_SQL = f"""
    WITH {_CLASSES_CTE}
    SELECT run_id, model_name, class_no AS true_class, {PREDICTED_COUNTS}
    FROM classes LEFT JOIN (SELECT *, p_habitable::INT AS class_no FROM pairs)
        USING (run_id, model_name, class_no)
    GROUP BY ALL"""

CLASS_METRICS_SQL = f"""
    WITH {_CLASSES_CTE}
    SELECT run_id, model_name, class_no,
        count(*) FILTER (p_habitable = class_no) AS true_count,
        count(*) FILTER (prediction = class_no) AS predicted_count,
        count(*) FILTER (p_habitable = class_no AND prediction = class_no) AS correct_count,
        IF(predicted_count = 0, 0, correct_count / predicted_count) AS class_precision,
        IF(true_count = 0, 0, correct_count / true_count) AS class_recall,
        IF(correct_count = 0, 0,
            2 * class_precision * class_recall / (class_precision + class_recall)) AS class_f1
    FROM classes JOIN pairs USING (run_id, model_name)
    GROUP BY run_id, model_name, class_no"""

ACCURACY_RANKS_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY accuracy DESC)::INT AS accuracy_rank
    FROM (
        SELECT run_id, model_name,
            sum(true_count)::BIGINT AS pair_count,
            sum(correct_count)::BIGINT AS correct_count,
            sum(correct_count) / sum(true_count) AS accuracy,
            max(true_count) / sum(true_count) AS majority_share
        FROM ({CLASS_METRICS_SQL}) GROUP BY run_id, model_name)"""

WEIGHTED_METRICS_SQL = f"""
    SELECT run_id, model_name, sum(true_count)::BIGINT AS pair_count,
        sum(class_precision * true_count) / pair_count AS weighted_precision,
        sum(class_recall * true_count) / pair_count AS weighted_recall,
        sum(class_f1 * true_count) / pair_count AS weighted_f1
    FROM ({CLASS_METRICS_SQL}) GROUP BY run_id, model_name"""

HYPERPARAMETER_SCORES_SQL = f"""
    WITH folds AS (
        SELECT run_id, max_depth, min_rows, fold_no, avg((prediction = p_habitable)::INT) AS share
        FROM tuning_pairs WHERE {_IS_VALID_PAIR} GROUP BY ALL),
    settings AS (
        SELECT run_id, max_depth, min_rows, count(*)::INT AS fold_count, avg(share) AS mean_accuracy
        FROM folds GROUP BY ALL)
    SELECT *, row_number() OVER (
        PARTITION BY run_id
        ORDER BY fold_count DESC, round(mean_accuracy, 9) DESC, max_depth, min_rows) = 1 AS is_best
    FROM settings"""
