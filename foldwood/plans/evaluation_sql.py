"""DuckDB reference SQL for the queries in ``evaluation``."""

from foldwood.plans import inputs_sql
from foldwood.plans.inputs_sql import VALID_PREDICTIONS

CONFUSION_MATRIX = f"""
    WITH classes AS (
        SELECT DISTINCT model_id, unnest([label, prediction]) AS class_label
        FROM {VALID_PREDICTIONS}),
    grid AS (
        SELECT model_id, a.class_label AS label, b.class_label AS prediction
        FROM classes a JOIN classes b USING (model_id))
    SELECT model_id, label, prediction, count(prediction_id) AS n
    FROM grid LEFT JOIN {VALID_PREDICTIONS} USING (model_id, label, prediction) GROUP BY ALL"""

ACCURACY_INTERVAL = f"""
    SELECT *, n_correct / n AS accuracy, 1.96 * sqrt(accuracy * (1 - accuracy) / n) AS half_width,
           accuracy - half_width AS lower_bound, accuracy + half_width AS upper_bound,
           1.96 * sqrt(accuracy * (1 - accuracy) / 50) AS half_width_50
    FROM (SELECT model_id, count(*) AS n, count(*) FILTER (label = prediction) AS n_correct
          FROM {VALID_PREDICTIONS} GROUP BY model_id)"""

CLASS_RECALL = f"""
    SELECT model_id, count(*) FILTER (label = '0') AS support,
           count(*) FILTER (label = '0' AND prediction = '0') AS n_hit,
           n_hit / nullif(support, 0) AS recall_0
    FROM {VALID_PREDICTIONS} GROUP BY model_id"""

ONE_VS_REST_COUNTS = (
    f"SELECT * FROM {inputs_sql.build_one_vs_rest_sql(VALID_PREDICTIONS, 'model_id')}"
)

CLASS_MEASURES = f"""
    SELECT model_id, class_label, support, {inputs_sql.CLASS_METRIC_EXPRS}
    FROM ({ONE_VS_REST_COUNTS}) WHERE counting = 'standard'"""

WEIGHTED_MEASURES = f"SELECT * FROM {inputs_sql.build_weighted_metrics_sql(VALID_PREDICTIONS, 'model_id')}"

MEAN_FOLD_MEASURES = f"""
    SELECT model_id, count(*)::INTEGER AS n_folds,
           {", ".join(f"avg({name}) AS {name}" for name in inputs_sql.METRIC_NAMES)}
    FROM {inputs_sql.build_weighted_metrics_sql(VALID_PREDICTIONS, "model_id, fold")}
    WHERE counting = 'standard' AND fold IS NOT NULL GROUP BY model_id"""
