SELECT @day(submitted_at) AS submitted_day, experience_level, count(*) AS n_rows,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS n_late,
       avg(salary_in_usd) * 0.94::DOUBLE AS avg_eur
FROM $typed_rows
WHERE submitted_at IS NOT NULL AND isfinite(salary_in_usd) AND salary_in_usd > 0
GROUP BY 1, 2
