WITH aliases AS (
    SELECT field_name, @cleaned(spelling) AS spelt, min(standard_value) AS standard
    FROM value_aliases GROUP BY 1, 2
)
SELECT row_id, coalesce(l.standard, r.experience_level) AS experience_level,
       l.standard IS NOT NULL AS level_matched,
       coalesce(list_position(['entry', 'mid', 'senior', 'executive'],
                              coalesce(l.standard, r.experience_level)), 5) AS level_rank,
       coalesce(s.standard, r.work_setting) AS work_setting,
       s.standard IS NOT NULL AS setting_matched
FROM $typed_rows r
LEFT JOIN aliases l ON l.field_name = 'experience_level' AND l.spelt = r.experience_level
LEFT JOIN aliases s ON s.field_name = 'work_setting' AND s.spelt = @cleaned(r.work_setting)
