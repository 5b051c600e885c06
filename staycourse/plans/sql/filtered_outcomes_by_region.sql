SELECT filter_id, region, outcome, count(*) AS n_rows
FROM {filtered_cohort}
GROUP BY ALL
