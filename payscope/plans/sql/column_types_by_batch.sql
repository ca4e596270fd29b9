SELECT batch_id, column_name,
       CASE WHEN count(text) = 0 THEN 'empty'
            WHEN count(number) < count(text) THEN 'text'
            WHEN count(*) = count(TRY_CAST(text AS BIGINT))
                 FILTER (NOT regexp_matches(text, '[.a-zA-Z]')) THEN 'integer'
            ELSE 'float' END AS inferred_type,
       count(text) AS n_values, count(text) - count(number) AS n_not_number,
       arg_min(text, row_id) FILTER (number IS NULL AND text IS NOT NULL) AS first_offender
FROM $numeric_cells
GROUP BY batch_id, column_name
