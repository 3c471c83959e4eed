"""DuckDB SQL equivalents of the single-split queries in ``tree_learning``."""

from foldwood.plans.inputs_sql import TRAINING_PASSENGERS, TRAINING_TRIALS

_PASSENGER_VALUES = f"""(
    SELECT label, unnest(['pclass', 'age', 'sibsp', 'parch', 'fare']) AS feature,
           unnest([pclass, age, sibsp, parch, fare]) AS threshold
    FROM {TRAINING_PASSENGERS})"""

TRIAL_VALUES = f"""(
    SELECT rig_id, label, unnest([0, 1, 2, 3]) AS place,
           unnest(['left_weight', 'left_distance', 'right_weight', 'right_distance']) AS feature,
           unnest([left_weight, left_distance, right_weight, right_distance]) AS threshold
    FROM {TRAINING_TRIALS})"""

SPLIT_ORDER_BY = "round(gain, 12) DESC, place DESC, threshold DESC"


def build_split_gains_sql(values_sql: str, group_by: str) -> str:
    """Build SQL for Gini gain (parent minus weighted child impurity) per group and threshold."""
    return f"""(
        WITH counts AS (SELECT {group_by}, threshold, label, count(*) AS n FROM {values_sql} GROUP BY ALL),
        sides AS (
            SELECT {group_by}, threshold,
                   sum(coalesce(n, 0)) OVER (PARTITION BY {group_by}, label ORDER BY threshold DESC) AS t,
                   sum(n) OVER (PARTITION BY {group_by}, label) - t AS f
            FROM (SELECT DISTINCT {group_by}, threshold FROM counts)
            JOIN (SELECT DISTINCT {group_by}, label FROM counts) USING ({group_by})
            LEFT JOIN counts USING ({group_by}, threshold, label)),
        impurities AS (
            SELECT {group_by}, threshold, sum(t)::BIGINT AS n_true, sum(f)::BIGINT AS n_false,
                   1 - sum((t + f) ** 2) / sum(t + f) ** 2 AS whole,
                   1 - sum(t ** 2) / sum(t) ** 2 AS true_side,
                   1 - sum(f ** 2) / sum(f) ** 2 AS false_side
            FROM sides GROUP BY {group_by}, threshold HAVING sum(f) > 0)
        SELECT {group_by}, threshold, n_true, n_false,
               whole - (n_true * true_side + n_false * false_side) / (n_true + n_false) AS gain
        FROM impurities)"""


SPLIT_CANDIDATES = (
    f"SELECT feature, threshold, count(*) AS n FROM {_PASSENGER_VALUES} GROUP BY ALL"
)

SPLIT_GAINS = f"SELECT * FROM {build_split_gains_sql(_PASSENGER_VALUES, 'feature')}"

BEST_SPLIT_BY_RIG = f"""
    WITH best AS (
        SELECT * FROM {build_split_gains_sql(TRIAL_VALUES, "rig_id, place, feature")} WHERE round(gain, 12) > 0
        QUALIFY row_number() OVER (PARTITION BY rig_id ORDER BY {SPLIT_ORDER_BY}) = 1)
    SELECT rig_id, n, feature, threshold, n_true, coalesce(gain, 0) AS gain
    FROM (SELECT rig_id, count(*) AS n FROM {TRAINING_TRIALS} GROUP BY rig_id)
    LEFT JOIN best USING (rig_id)"""
