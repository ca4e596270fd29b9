WITH winners AS (
    SELECT * FROM $fx_parse_responses
    WHERE outcome = 'ok'
      AND epoch_us(TIMESTAMP '2025-03-31 12:00:00') - epoch_us(fetched_at) BETWEEN 0 AND 3599999999
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT currency, coalesce(rate, if(currency = 'EUR', 0.94::DOUBLE, NULL)) AS rate,
       CASE WHEN outcome = 'ok' THEN 'service' WHEN currency = 'EUR' THEN 'fallback'
            ELSE 'none' END AS rate_source,
       response_id, fetched_at
FROM (SELECT currency FROM fx_responses UNION SELECT 'EUR') LEFT JOIN winners USING (currency)
