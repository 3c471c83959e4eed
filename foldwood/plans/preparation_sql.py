"""DuckDB reference SQL for the queries in ``preparation`` that have exact expected results."""

from itertools import combinations, product

from foldwood.plans.inputs_sql import TRAINING_PASSENGERS, TRAINING_TRIALS

_NUMERIC_FEATURES = ("pclass", "age", "sibsp", "parch", "fare")
_NUMERIC_COLUMNS = ("survived", *_NUMERIC_FEATURES)
_STORED_COLUMNS = (
    "passenger_id route_id survived pclass full_name sex age sibsp parch ticket fare cabin embarked"
).split()


def _pair(a: str, b: str) -> str:
    finite_filter = f"FILTER (isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE))"
    has_variance = f"count(DISTINCT {a}) {finite_filter} > 1 AND count(DISTINCT {b}) {finite_filter} > 1"
    return f"""'{a}' AS col_a, '{b}' AS col_b, count(*) {finite_filter} AS n,
               if({has_variance}, corr({a}, {b}) {finite_filter}, NULL) AS correlation"""


PASSENGER_PREVIEW = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 20"

PASSENGER_EXAMPLE_ROW = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position,
               CASE typeof({name}) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    ELSE lower(typeof({name})) END AS data_type,
               typeof({name}) <> 'VARCHAR' AS is_numeric,
               if(is_numeric, try_cast({name} AS DOUBLE), NULL) AS number_value,
               if(is_numeric, NULL, {name}::VARCHAR) AS text_value
        FROM (SELECT * FROM passengers ORDER BY passenger_id LIMIT 1)"""
    for position, name in enumerate(_STORED_COLUMNS)
)

NUMERIC_COLUMN_MEANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n, avg({name}) AS mean_value
        FROM passengers WHERE isfinite({name}::DOUBLE)""" for name in _NUMERIC_COLUMNS
)

CLASS_COUNTS = """
    SELECT DISTINCT rig_id, label,
           count(*) OVER (PARTITION BY rig_id, label) AS n,
           count(*) OVER (PARTITION BY rig_id) AS n_rig,
           count(*) OVER (PARTITION BY label) AS n_label,
           count(*) OVER () AS n_total
    FROM balance_trials WHERE label IS NOT NULL"""

GINI_IMPURITY_BY_RIG = f"""
    SELECT rig_id, n_rig AS n, count(*)::INTEGER AS n_classes, 1 - sum((c.n / n_rig) ** 2) AS gini
    FROM ({CLASS_COUNTS}) c GROUP BY rig_id, n_rig"""

PASSENGER_CORRELATION_MATRIX = " UNION ALL ".join(
    f"SELECT {_pair(a, b)} FROM passengers"
    for a, b in product(_NUMERIC_COLUMNS, repeat=2)
)

CORRELATION_BY_ROUTE = " UNION ALL ".join(
    f"SELECT route_id, {_pair(a, b)} FROM passengers GROUP BY route_id"
    for a, b in combinations(_NUMERIC_COLUMNS, 2)
)

LABELLED_COMPLETE_ROWS = """
    SELECT * FROM (
        SELECT passenger_id, survived AS label, pclass, sex, age, sibsp, parch, fare, embarked
        FROM passengers WHERE NOT isnan(age) AND NOT isnan(fare))
    WHERE COLUMNS(*) IS NOT NULL"""

MEAN_REPLACED_VARIANTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS variant, * EXCLUDE (route_id) REPLACE (avg({name}) OVER () AS {name})
        FROM {TRAINING_PASSENGERS}"""
    for name in _NUMERIC_FEATURES
)

THRESHOLD_PARTITION = """
    SELECT trial_id, label, left_distance,
           CASE WHEN left_distance >= 3 THEN 'T' WHEN left_distance < 3 THEN 'F' END AS side
    FROM balance_trials"""

CATEGORY_INDEX = f"""
    SELECT feature, category, count(*) AS n,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INTEGER
               AS category_index
    FROM (SELECT unnest(['sex', 'embarked']) AS feature, unnest([sex, embarked]) AS category
          FROM {TRAINING_PASSENGERS})
    GROUP BY feature, category"""

ONE_HOT_NEW_PASSENGERS = f"""
    WITH known AS ({CATEGORY_INDEX}),
    widths AS (SELECT feature, max(category_index) AS width FROM known GROUP BY feature),
    asked AS (
        SELECT DISTINCT message_id, unnest(['sex', 'embarked']) AS feature,
               unnest([sex, embarked]) AS category
        FROM passenger_feed)
    SELECT message_id, feature,
           CASE WHEN category IS NULL THEN 'missing' WHEN category_index IS NULL THEN 'unseen'
                ELSE 'known' END AS status,
           category_index, width, nullif(category_index, width) AS hot_position
    FROM asked JOIN widths USING (feature) LEFT JOIN known USING (feature, category)"""

ASSEMBLED_FEATURE_VECTORS = f"""
    WITH kept AS (
        SELECT feature, feature || '=' || category AS term, category_index FROM ({CATEGORY_INDEX})
        QUALIFY category_index < max(category_index) OVER (PARTITION BY feature)
        UNION ALL SELECT name, name, 0 FROM unnest({list(_NUMERIC_FEATURES)}) AS numbers(name)),
    terms AS (
        SELECT term, (count(*) OVER ())::INTEGER AS width,
               (row_number() OVER (ORDER BY list_position(
                   ['pclass', 'sex', 'age', 'sibsp', 'parch', 'fare', 'embarked'], feature),
                   category_index) - 1)::INTEGER AS position
        FROM kept),
    entries AS (
        SELECT passenger_id, label,
               unnest({list(_NUMERIC_FEATURES)} || ['sex=' || sex, 'embarked=' || embarked]) AS term,
               unnest([pclass, age, sibsp, parch, fare, 1, 1]) AS value
        FROM {TRAINING_PASSENGERS})
    SELECT passenger_id, position, term, value, label, width
    FROM entries JOIN terms USING (term) WHERE value <> 0"""

CONTIGUOUS_FOLD_ASSIGNMENT = f"""
    SELECT trial_id, row_number() OVER (ORDER BY trial_id) - 1 AS row_position,
           (ntile(101) OVER (ORDER BY trial_id) - 1)::INTEGER AS chunk
    FROM {TRAINING_TRIALS}"""

FOLD_TRAIN_TEST_SETS = f"""
    WITH chunked AS (
        SELECT * FROM ({CONTIGUOUS_FOLD_ASSIGNMENT}) JOIN balance_trials USING (trial_id)),
    spans AS (
        SELECT chunk AS fold, min(trial_id) AS first_test_id, max(trial_id) AS last_test_id
        FROM chunked GROUP BY chunk)
    SELECT fold, label, count(*) FILTER (chunk <> fold) AS n_train,
           count(*) FILTER (chunk = fold) AS n_test, first_test_id, last_test_id
    FROM (SELECT label, chunk, unnest(range(100))::INTEGER AS fold FROM chunked)
    JOIN spans USING (fold)
    GROUP BY fold, label, first_test_id, last_test_id"""
