WITH breakdowns AS (
    SELECT
        filter_id,
        dropout_label,
        unnest(['age_group', 'sex_hiv']) AS breakdown,
        unnest([age_group, sex]) AS level,
        unnest(['All', hiv_status]) AS hiv_status
    FROM {filtered_cohort}
)
SELECT filter_id, breakdown, level, hiv_status, count(*) AS n_rows, 100 * sum(dropout_label) / count(*) AS dropout_pct
FROM breakdowns
GROUP BY ALL
