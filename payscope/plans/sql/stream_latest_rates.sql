WITH calls AS (
    SELECT *, row_number() OVER (
        PARTITION BY currency ORDER BY fetched_at DESC, response_id DESC) - 1 AS n_later
    FROM $fx_parse_responses
)
SELECT currency, arg_min(rate, n_later) FILTER (outcome = 'ok') AS rate,
       arg_min(response_id, n_later) FILTER (outcome = 'ok') AS response_id,
       arg_min(fetched_at, n_later) FILTER (outcome = 'ok') AS fetched_at,
       count(*) AS n_calls,
       coalesce(min(n_later) FILTER (outcome = 'ok'), count(*)) AS n_failed_since
FROM calls
GROUP BY currency
