WITH periods AS (
    SELECT
        dropout_label,
        unnest(['start_year', 'start_quarter', 'registration_month']) AS grain,
        unnest([
            date_trunc('year', start_date), date_trunc('quarter', start_date), date_trunc('month', registration_date)
        ])::DATE AS period_start
    FROM {closed_cohort}
)
SELECT
    grain,
    period_start,
    count(*) AS n_rows,
    sum(dropout_label)::BIGINT AS n_dropouts,
    100 * n_dropouts / n_rows AS dropout_pct
FROM periods
WHERE period_start IS NOT NULL
GROUP BY grain, period_start
