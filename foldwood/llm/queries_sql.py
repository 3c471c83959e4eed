"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_NEIGHBOURS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5"""

REPEATED_SUBSTRINGS = r"""
    WITH split AS (
        SELECT row_number() OVER () AS row_id, doc_id,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS run
        FROM placed WINDOW ahead AS (
            PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    ), marked AS (
        SELECT row_id, place, word, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows
    ), kept AS (
        SELECT * FROM marked
        QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING)
    ), rest AS (
        SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM kept GROUP BY row_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN rest USING (row_id)"""
