SELECT row_number() OVER (ORDER BY avg_eur DESC NULLS FIRST, work_setting NULLS LAST)::INT AS place,
       work_setting, mode_label, avg_eur, min_eur, max_eur, stddev_eur, n_rows,
       avg_senior, avg_mid, avg_entry,
       @cents(100 * n_rows / (SELECT count(*) FROM stored_salaries))::DECIMAL(5, 2) AS pct_rows
FROM $stream_work_mode_stats
LEFT JOIN (VALUES ('Remote', 'Télétravail'), ('In-person', 'Présentiel'), ('Hybrid', 'Hybride'))
    labels (work_setting, mode_label) USING (work_setting)
