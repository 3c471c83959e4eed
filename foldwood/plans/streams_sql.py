"""DuckDB reference SQL for the output tables in ``streams`` after all input is processed."""

from foldwood.plans.inputs_sql import VALID_PREDICTIONS
from foldwood.plans.raw_files_sql import PARSED_MANIFESTS
from foldwood.plans.stored_trees_sql import CLASSIFIED_TRIALS
from foldwood.plans.tree_learning_sql import (
    SPLIT_ORDER_BY,
    TRIAL_VALUES,
    build_split_gains_sql,
)

STREAM_MANIFEST_UPSERT = f"""
    SELECT * EXCLUDE (file_id, line_no, status), file_id, line_no
    FROM {PARSED_MANIFESTS} WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY file_id DESC, line_no DESC) = 1"""

STREAM_CONFUSION_COUNTS = f"""
    SELECT model_id, label, prediction, count(*) AS n, max(scored_at) AS last_scored_at
    FROM {VALID_PREDICTIONS} GROUP BY ALL"""

STREAM_DAILY_ACCURACY = f"""
    SELECT *, n_correct / n AS accuracy, 1.96 * sqrt(accuracy * (1 - accuracy) / n) AS half_width
    FROM (SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS score_date, count(*) AS n,
                 count(*) FILTER (label = prediction) AS n_correct
          FROM {VALID_PREDICTIONS} GROUP BY ALL)"""

STREAM_TREE_MONITORING = f"""
    SELECT rig_id, make_timestamp(epoch_us(measured_at))::DATE AS trial_date, count(*) AS n_trials,
           count(prediction) AS n_predicted, count(label = prediction) AS n_tested,
           count(*) FILTER (label = prediction) AS n_correct
    FROM {CLASSIFIED_TRIALS} GROUP BY ALL"""

STREAM_SPLIT_GAINS = f"""
    SELECT * EXCLUDE (place), row_number() OVER (ORDER BY {SPLIT_ORDER_BY}) = 1 AS is_best
    FROM {build_split_gains_sql(TRIAL_VALUES, "place, feature")}"""
