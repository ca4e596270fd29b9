WITH counts AS (
    SELECT column_name, @written(raw) AS value, count(*) AS n
    FROM salary_rows UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_id, received_at, submitted_at))))
    GROUP BY 1, 2
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE salary_rows) WHERE column_type = 'VARCHAR'
)
SELECT column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
       count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       CASE WHEN n_distinct < 10
            THEN coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) END AS few_values
FROM counts
GROUP BY column_name
