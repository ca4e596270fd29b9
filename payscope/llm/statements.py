"""Reference DuckDB queries for some corpus jobs, run against views named after the tables.

The queries compare words, shingles and vectors directly, without hashes, indexes or pivots. They
define the expected results for the tests, assume unique ids, and are not designed to scale.
"""

_WORD = r"'[^\x20\x09-\x0D]+'"


def _word_windows_sql(text_expr: str, size: int) -> str:
    """Build SQL for each word, its position, and the window of up to `size` words starting there."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER ahead AS spelled, count(*) OVER ahead = {size} AS is_whole
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD}) AS words FROM documents)
    )
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    )"""


SUBSTRING_DEDUP_SQL = f"""
WITH windows AS ({_word_windows_sql("text", 20)}),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY spelled ORDER BY doc_id, place) AS nth FROM windows
),
judged AS (
    SELECT *, bool_or(is_whole AND nth > 1) OVER covering AS removed
    FROM counted WINDOW covering AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

MINHASH_DEDUP_SQL = f"""
WITH RECURSIVE windows AS (
    {_word_windows_sql("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')", 3)}
),
shingles AS (SELECT DISTINCT doc_id, spelled FROM windows WHERE is_whole OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b USING (spelled)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, min(other) = doc_id AS kept
FROM reached
GROUP BY doc_id
"""

QUALITY_RULES_SQL = f"""
WITH windows AS ({_word_windows_sql("text", 3)}),
counted AS (SELECT *, count(*) OVER (PARTITION BY doc_id, spelled) AS times FROM windows),
judged AS (
    SELECT *, bool_or(is_whole AND times > 1) OVER covering AS repeated
    FROM counted WINDOW covering AS (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
),
of_words AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (repeated) AS n_repeat_words,
        count(*) FILTER (regexp_full_match(word, '[^a-z]*[A-Z][^a-z]*')) AS n_shouted_words
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
),
of_lines AS (
    SELECT doc_id, count(*) FILTER (has_word) AS n_lines,
        n_lines - count(DISTINCT line) FILTER (has_word) AS n_dup_lines
    FROM (
        SELECT *, regexp_matches(line, {_WORD}) AS has_word
        FROM (SELECT doc_id, unnest(split(coalesce(text, ''), chr(10))) AS line FROM documents)
    )
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 4 * n_symbols <= n_words AND 2 * n_shouted_words <= n_words
        AND 2 * n_dup_lines <= n_lines AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM of_words JOIN of_lines USING (doc_id)
"""

EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE components AS (
    SELECT vec_id, label, len(embedding) AS size, unnest(embedding)::DOUBLE AS x,
        generate_subscripts(embedding, 1) AS place
    FROM embeddings
),
units AS (
    SELECT *, x / sqrt(sum(x * x) OVER vector) AS share
    FROM components WINDOW vector AS (PARTITION BY vec_id)
    QUALIFY bool_and(isfinite(x) IS TRUE) OVER vector AND bool_or(x <> 0) OVER vector
),
links AS MATERIALIZED (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM units a JOIN units b USING (label, size, place)
    WHERE a.vec_id <> b.vec_id
    GROUP BY a.vec_id, b.vec_id
    HAVING sum(a.share * b.share) >= 0.93
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, target FROM reached JOIN links ON other = source
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""
