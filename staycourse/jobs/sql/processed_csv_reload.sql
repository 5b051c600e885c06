WITH cells AS (
    FROM (SELECT nullif(COLUMNS(* EXCLUDE (dropout_label))::VARCHAR, '') FROM {closed_cohort})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'number'
        WHEN count(try_strptime(value, '%Y-%m-%d')) = count(value) THEN 'date'
        ELSE 'text'
    END AS kind,
    count(*) AS n_rows,
    count(value) AS n_filled
FROM cells
GROUP BY column_name
