WITH calls AS (
    SELECT DISTINCT response_id, currency, fetched_at, status,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM fx_responses
),
members AS (
    SELECT *, CASE WHEN json_type(document, '$.conversion_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   THEN TRY_CAST(document ->> '$.conversion_rate' AS DOUBLE) END AS number
    FROM calls
)
SELECT response_id, currency, fetched_at,
       CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'bad_status'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN isfinite(number) THEN 'ok' ELSE 'no_rate' END AS outcome,
       CASE WHEN outcome = 'ok' THEN number END AS rate
FROM members
