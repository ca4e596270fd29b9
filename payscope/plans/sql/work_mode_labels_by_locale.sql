WITH modes AS (
    SELECT replace(@cleaned(work_setting), '-', '_') AS label_key, count(*) AS n_rows,
           @cents(@exact_mean(salary_in_eur)) AS avg_eur
    FROM stored_salaries WHERE work_setting IS NOT NULL GROUP BY 1
),
built_in (locale, label_key, french) AS (
    VALUES ('fr', 'remote', 'Télétravail'), ('fr', 'in_person', 'Présentiel'),
           ('fr', 'hybrid', 'Hybride')
),
locales AS (SELECT locale FROM mode_labels UNION SELECT 'fr')
SELECT locale, label_key, coalesce(label_text, french) AS label_text, n_rows, avg_eur
FROM (SELECT *, unnest((SELECT list(locale) FROM locales)) AS locale FROM modes)
LEFT JOIN mode_labels USING (locale, label_key)
LEFT JOIN built_in USING (locale, label_key)
