"""Shared DuckDB SQL fragments."""

TRAINING_PASSENGERS = """(
    SELECT passenger_id, route_id, survived AS label, pclass, sex, age, sibsp, parch, fare, embarked
    FROM passengers
    WHERE survived IN (0, 1) AND isfinite(age) AND isfinite(fare)
      AND pclass IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL
      AND sex IS NOT NULL AND embarked IS NOT NULL)"""

TRAINING_TRIALS = """(
    SELECT * FROM balance_trials
    WHERE label IS NOT NULL AND left_weight IS NOT NULL AND left_distance IS NOT NULL
      AND right_weight IS NOT NULL AND right_distance IS NOT NULL)"""

VALID_PREDICTIONS = """(
    SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL)"""

CLASS_METRIC_EXPRS = """
    (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision",
    tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""

METRIC_NAMES = ("accuracy", '"precision"', "specificity", "recall", "f1")


def build_one_vs_rest_sql(predictions: str, group_by: str) -> str:
    """Build SQL for one-vs-rest confusion counts of ``predictions`` under both counting methods."""
    return f"""(
        WITH p AS (SELECT * FROM {predictions}),
        classes AS (SELECT {group_by}, label AS class_label FROM p UNION SELECT {group_by}, prediction FROM p),
        marked AS (
            SELECT {group_by}, class_label, label = class_label AS own, prediction = class_label AS named,
                   label = prediction AS correct
            FROM p JOIN classes USING ({group_by}))
        SELECT {group_by}, 'standard' AS counting, class_label, count(*) FILTER (own) AS support,
               count(*) FILTER (own AND named) AS tp, count(*) FILTER (NOT own AND NOT named) AS tn,
               count(*) FILTER (NOT own AND named) AS fp, count(*) FILTER (own AND NOT named) AS fn
        FROM marked GROUP BY {group_by}, class_label
        UNION ALL
        SELECT {group_by}, 'by_correctness', class_label, count(*) FILTER (own),
               1 + count(*) FILTER (own AND correct), 1 + count(*) FILTER (NOT own AND NOT correct),
               1 + count(*) FILTER (NOT own AND correct), 1 + count(*) FILTER (own AND NOT correct)
        FROM marked GROUP BY {group_by}, class_label)"""


def build_weighted_metrics_sql(predictions: str, group_by: str) -> str:
    """Build SQL for the five support-weighted metrics under both counting methods."""
    weighted_means = ", ".join(
        f"sum(support * coalesce({name}, 0)) / sum(support) AS {name}"
        for name in METRIC_NAMES
    )
    return f"""(
        SELECT {group_by}, counting, sum(support)::BIGINT AS n, {weighted_means}
        FROM (SELECT *, {CLASS_METRIC_EXPRS} FROM {build_one_vs_rest_sql(predictions, group_by)})
        GROUP BY {group_by}, counting)"""
