SELECT
    filter_id,
    start_year,
    count(*) AS n_rows,
    sum(dropout_label)::BIGINT AS n_dropouts,
    100 * n_dropouts / n_rows AS dropout_pct
FROM {filtered_cohort}
WHERE start_year IS NOT NULL
GROUP BY filter_id, start_year
