SELECT row_id, salary_currency, work_year, salary / salary_in_usd AS implied_rate,
       median(implied_rate) OVER (PARTITION BY salary_currency, work_year) AS usual_rate
FROM $typed_rows
WHERE isfinite(salary) AND salary > 0 AND isfinite(salary_in_usd) AND salary_in_usd > 0
  AND salary_currency IS NOT NULL AND work_year IS NOT NULL
QUALIFY round(implied_rate / usual_rate, 9) NOT BETWEEN 0.95::DOUBLE AND 1.05::DOUBLE
