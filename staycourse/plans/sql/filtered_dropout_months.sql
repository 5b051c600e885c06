SELECT filter_id, dropout_month, count(*) AS n_dropouts
FROM {filtered_cohort}
WHERE dropout_label = 1 AND dropout_month IS NOT NULL
GROUP BY ALL
