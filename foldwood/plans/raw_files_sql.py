"""DuckDB reference SQL for the queries in ``raw_files`` that have exact expected results."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_MANIFEST_TYPES = {
    "passenger_id": "BIGINT",
    "survived": "INTEGER",
    "pclass": "INTEGER",
    "full_name": "VARCHAR",
    "sex": "VARCHAR",
    "age": "DOUBLE",
    "sibsp": "INTEGER",
    "parch": "INTEGER",
    "ticket": "VARCHAR",
    "fare": "DOUBLE",
    "cabin": "VARCHAR",
    "embarked": "VARCHAR",
}


def _build_strict_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that strictly casts ``expr`` to ``sql_type``, yielding null for invalid input."""
    cast_expr = f"try_cast({expr} AS {sql_type})"
    if sql_type == "VARCHAR":
        return f"nullif({expr}, '')"
    if sql_type == "DOUBLE":
        return f"if(regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), {cast_expr}, NULL)"


_TOKENISED_MANIFESTS = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
        [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM manifest_lines)"""

_MANIFEST_VALUES = {
    name: _build_strict_cast_sql(f"fields[{position}]", sql_type)
    for position, (name, sql_type) in enumerate(_MANIFEST_TYPES.items(), 1)
}
_HAS_CAST_ERROR = " OR ".join(
    f"(fields[{position}] <> '' AND {expr} IS NULL)"
    for position, expr in enumerate(_MANIFEST_VALUES.values(), 1)
)
_TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', {expr}, NULL) AS {name}"
    for name, expr in _MANIFEST_VALUES.items()
)

PARSED_MANIFESTS = f"""(
    SELECT file_id, line_no, status, {_TYPED_FIELDS}
    FROM (SELECT *, CASE WHEN line_text = '' THEN 'blank'
                         WHEN len(fields) IS DISTINCT FROM 12 THEN 'bad_shape'
                         WHEN {_HAS_CAST_ERROR} THEN 'bad_number' ELSE 'ok' END AS status
          FROM {_TOKENISED_MANIFESTS}))"""

MANIFEST_CSV_INGEST = f"SELECT * FROM {PARSED_MANIFESTS} WHERE line_no > 1"

USABLE_MANIFEST_ROWS = f"""
    SELECT * FROM (
        SELECT file_id, line_no, {_build_strict_cast_sql("fields[2]", "INTEGER")} AS label,
               {_build_strict_cast_sql("fields[3]", "DOUBLE")} AS pclass, nullif(fields[5], '') AS sex,
               {_build_strict_cast_sql("fields[6]", "DOUBLE")} AS age,
               {_build_strict_cast_sql("fields[7]", "DOUBLE")} AS sibsp,
               {_build_strict_cast_sql("fields[8]", "DOUBLE")} AS parch,
               {_build_strict_cast_sql("fields[10]", "DOUBLE")} AS fare, nullif(fields[12], '') AS embarked
        FROM {_TOKENISED_MANIFESTS} WHERE len(fields) = 12)
    WHERE label IN (0, 1) AND COLUMNS(*) IS NOT NULL"""

MANIFEST_SCHEMA_INFERENCE = f"""
    WITH lines AS (SELECT * FROM {_TOKENISED_MANIFESTS} WHERE fields IS NOT NULL),
    headers AS (SELECT * FROM lines WHERE line_no = 1 AND line_text <> ''),
    names AS (
        SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
        FROM headers),
    cells AS (
        SELECT l.file_id, generate_subscripts(l.fields, 1) AS place, unnest(l.fields) AS cell
        FROM lines l JOIN headers h ON l.file_id = h.file_id
        WHERE len(l.fields) = len(h.fields) AND l.line_text <> h.line_text)
    SELECT file_id, (place - 1)::INTEGER AS position, column_name,
           CASE count(cell) WHEN 0 THEN 'string'
                WHEN count({_build_strict_cast_sql("cell", "INTEGER")}) THEN 'int'
                WHEN count({_build_strict_cast_sql("cell", "BIGINT")}) THEN 'bigint'
                WHEN count({_build_strict_cast_sql("cell", "DOUBLE")}) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(cell) AS n_values
    FROM names LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (file_id, place)
    GROUP BY file_id, place, column_name"""

_VALID_TRIAL_LINES = """(
    SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_position,
           fields[1] AS label, numbers[1] AS left_weight, numbers[2] AS left_distance,
           numbers[3] AS right_weight, numbers[4] AS right_distance
    FROM (SELECT *, [try_cast(f AS INTEGER) FOR f IN fields[2:]] AS numbers
          FROM (SELECT *, string_split(line_text, ',') AS fields FROM balance_lines
                WHERE regexp_full_match(line_text, '[LBR](,[0-9]+){4}')))
    WHERE list_count(numbers) = 4)"""

BALANCE_ROWS_INGEST = f"""
    SELECT file_id, line_no,
           CASE WHEN line_text = '' THEN 'blank' WHEN label IS NULL THEN 'bad'
                ELSE 'ok' END AS status,
           row_position, label, left_weight, left_distance, right_weight, right_distance
    FROM balance_lines LEFT JOIN {_VALID_TRIAL_LINES} USING (file_id, line_no)"""

BALANCE_CORRELATION_REPORT = f"""
    WITH cells AS (
        SELECT row_position,
               unnest(['left_weight', 'left_distance', 'right_weight', 'right_distance']) AS col,
               unnest([left_weight, left_distance, right_weight, right_distance]) AS x
        FROM {_VALID_TRIAL_LINES})
    SELECT a.col AS col_a, b.col AS col_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (row_position) GROUP BY a.col, b.col"""

SPARSE_VECTORS_INGEST = f"""
    WITH tokens AS (
        SELECT file_id, line_no, generate_subscripts(parts, 1) AS place, unnest(parts) AS token
        FROM (SELECT *, [t FOR t IN string_split(line_text, ' ') IF t <> ''] AS parts
              FROM sparse_lines)),
    line_labels AS (
        SELECT file_id, line_no, {_build_strict_cast_sql("token", "DOUBLE")} AS label
        FROM tokens WHERE place = 1),
    entries AS (
        SELECT *, lag(idx, 1, 0) OVER (PARTITION BY file_id, line_no ORDER BY place) AS previous
        FROM (SELECT file_id, line_no, place, len(halves) AS n_halves,
                     {_build_strict_cast_sql("halves[1]", "INTEGER")} AS idx,
                     {_build_strict_cast_sql("halves[2]", "DOUBLE")} AS value
              FROM (SELECT *, string_split(token, ':') AS halves FROM tokens WHERE place > 1))),
    malformed AS (
        SELECT file_id, line_no FROM entries
        WHERE (n_halves = 2 AND idx > previous AND value IS NOT NULL) IS NOT TRUE)
    SELECT file_id, line_no, coalesce(idx, 0) - 1 AS position, value, label,
           coalesce(max(idx) OVER (), 0) AS width
    FROM line_labels ANTI JOIN malformed USING (file_id, line_no)
    LEFT JOIN entries USING (file_id, line_no)
    WHERE label IS NOT NULL"""
