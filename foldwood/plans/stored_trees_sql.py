"""DuckDB reference SQL for ``stored_trees``, using recursive CTEs to traverse the trees."""

from foldwood.plans.inputs_sql import METRIC_NAMES, build_weighted_metrics_sql

_LEAF_COUNTS = """(
    SELECT rig_id, node_path, entry.label AS label, sum(entry.n)::BIGINT AS n
    FROM (SELECT *, unnest(class_counts) AS entry FROM rig_trees WHERE feature IS NULL)
    WHERE entry.label IS NOT NULL AND entry.n > 0 GROUP BY ALL)"""

_ROUTED_TRIALS = """(
    WITH RECURSIVE walk(trial_id, rig_id, node_path) AS (
        SELECT trial_id, rig_id, '' FROM balance_trials
        UNION ALL
        SELECT trial_id, rig_id, node_path || if(answer, 'T', 'F')
        FROM (SELECT trial_id, rig_id, node_path,
                     CASE feature WHEN 'left_weight' THEN left_weight
                                  WHEN 'left_distance' THEN left_distance
                                  WHEN 'right_weight' THEN right_weight
                                  WHEN 'right_distance' THEN right_distance
                     END >= threshold AS answer
              FROM walk JOIN rig_trees USING (rig_id, node_path)
              JOIN balance_trials USING (trial_id, rig_id))
        WHERE answer IS NOT NULL),
    arrived AS (
        SELECT trial_id, node_path FROM walk JOIN rig_trees USING (rig_id, node_path)
        WHERE feature IS NULL)
    SELECT * FROM balance_trials LEFT JOIN arrived USING (trial_id))"""

CLASSIFIED_TRIALS = f"""(
    SELECT * FROM {_ROUTED_TRIALS} LEFT JOIN (
        SELECT rig_id, node_path, first(label ORDER BY n DESC, label) AS prediction,
               max(n) / sum(n) AS share
        FROM {_LEAF_COUNTS} GROUP BY rig_id, node_path) USING (rig_id, node_path))"""

TREE_RULES = f"""
    WITH RECURSIVE reach(rig_id, node_path, conditions) AS (
        SELECT DISTINCT rig_id, '', []::VARCHAR[] FROM rig_trees
        UNION ALL
        SELECT rig_id, node_path || unnest(['T', 'F']),
               conditions || [feature || unnest([' >= ', ' < ']) || threshold]
        FROM reach JOIN rig_trees USING (rig_id, node_path)
        WHERE feature IS NOT NULL AND threshold IS NOT NULL),
    histograms AS (
        SELECT rig_id, node_path, string_agg(label || ':' || n, ',' ORDER BY label) AS histogram
        FROM {_LEAF_COUNTS} GROUP BY rig_id, node_path)
    SELECT rig_id, node_path, length(node_path)::INTEGER AS depth,
           (row_number() OVER (PARTITION BY rig_id ORDER BY replace(node_path, 'T', 'A')) - 1)
               ::INTEGER AS visit_order,
           feature IS NULL AS is_leaf,
           if(node_path = '', 'TRUE', array_to_string(conditions, ' AND ')) AS predicate, histogram
    FROM rig_trees LEFT JOIN reach USING (rig_id, node_path)
    LEFT JOIN histograms USING (rig_id, node_path)"""

LEAF_PERCENTAGES = f"""
    SELECT *, trunc(n::DOUBLE / n_leaf * 100)::INTEGER AS percentage
    FROM (SELECT *, (sum(n) OVER (PARTITION BY rig_id, node_path))::BIGINT AS n_leaf
          FROM {_LEAF_COUNTS})"""

TREE_ROUTE = f"""
    SELECT trial_id, rig_id, node_path AS leaf_path,
           if(node_path IS NULL, NULL, coalesce(l, 0)) AS n_l,
           if(node_path IS NULL, NULL, coalesce(b, 0)) AS n_b,
           if(node_path IS NULL, NULL, coalesce(r, 0)) AS n_r
    FROM {_ROUTED_TRIALS} LEFT JOIN (
        SELECT rig_id, node_path, max(n) FILTER (label = 'L') AS l,
               max(n) FILTER (label = 'B') AS b, max(n) FILTER (label = 'R') AS r
        FROM {_LEAF_COUNTS} GROUP BY rig_id, node_path) USING (rig_id, node_path)"""

TREE_MAJORITY_PREDICTIONS = (
    f"SELECT trial_id, label, prediction, share FROM {CLASSIFIED_TRIALS}"
)

STORED_TREE_EVALUATION = f"""
    WITH labelled AS (SELECT * FROM {CLASSIFIED_TRIALS} WHERE label IS NOT NULL),
    scored AS (SELECT * FROM labelled WHERE prediction IS NOT NULL),
    measures AS (SELECT * FROM {build_weighted_metrics_sql("scored", "rig_id")} WHERE counting = 'standard')
    SELECT rig_id, n_trials, n_scored, {", ".join(METRIC_NAMES)}
    FROM (SELECT rig_id, count(*) AS n_trials, count(prediction) AS n_scored
          FROM labelled GROUP BY rig_id)
    LEFT JOIN measures USING (rig_id)"""

LEAF_COUNTS_MERGE = f"""
    SELECT rig_id, node_path, label, coalesce(stored.n, 0) AS n_stored,
           coalesce(added.n, 0) AS n_added, n_stored + n_added AS n
    FROM {_LEAF_COUNTS} AS stored FULL JOIN (
        SELECT rig_id, node_path, label, count(*) AS n FROM {_ROUTED_TRIALS}
        WHERE label IS NOT NULL AND node_path IS NOT NULL GROUP BY ALL) AS added
    USING (rig_id, node_path, label)"""
