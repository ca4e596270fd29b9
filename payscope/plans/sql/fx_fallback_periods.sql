WITH periods AS (
    SELECT lag(fetched_at) OVER (ORDER BY fetched_at) + INTERVAL 3600 SECOND AS period_start,
           fetched_at AS period_end
    FROM $euro_rates
    QUALIFY period_start < period_end
)
SELECT *,
       (SELECT count(DISTINCT response_id) FROM fx_responses
        WHERE currency = 'EUR' AND fetched_at >= period_start AND fetched_at < period_end
       ) AS n_failed_calls,
       (SELECT count(*) FROM salary_rows
        WHERE received_at >= period_start AND received_at < period_end) AS n_salary_rows
FROM periods
