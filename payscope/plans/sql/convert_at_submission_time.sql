WITH matched AS (
    SELECT *, epoch_us(submitted_at) - epoch_us(fetched_at) < 3600000000 AS fresh
    FROM $typed_rows ASOF LEFT JOIN $euro_rates ON submitted_at >= fetched_at
)
SELECT row_id, if(fresh, response_id, NULL) AS response_id, if(fresh, rate, 0.94) AS rate,
       salary_in_usd * if(fresh, rate, 0.94) AS salary_in_eur
FROM matched
