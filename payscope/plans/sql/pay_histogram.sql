WITH bands AS (
    SELECT experience_level, floor(salary_in_eur / 10000)::BIGINT * 10000 AS band_start,
           count(*) AS n_rows
    FROM stored_salaries WHERE salary_in_eur IS NOT NULL GROUP BY 1, 2
)
SELECT *, n_rows / sum(n_rows) OVER level AS band_share,
       sum(n_rows) OVER (level ORDER BY band_start) / sum(n_rows) OVER level AS cumulative_share
FROM bands
WINDOW level AS (PARTITION BY experience_level)
