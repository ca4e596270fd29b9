WITH amounts AS (
    SELECT batch_id, if(isfinite(salary_in_usd) AND salary_in_usd > 0, salary_in_usd, NULL) AS usd
    FROM $typed_rows
),
batches AS (
    SELECT batch_id, count(usd) AS n_values, median(usd) AS median_usd,
           median(usd) / (SELECT median(salary_in_usd::DOUBLE) FROM stored_salaries
                          WHERE salary_in_usd > 0) AS ratio
    FROM amounts GROUP BY batch_id
)
SELECT *, (n_values >= 20 AND ratio NOT BETWEEN 0.5 AND 2) IS TRUE AS drifted FROM batches
