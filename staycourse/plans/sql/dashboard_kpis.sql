SELECT
    round(10000 * count(*) FILTER (outcome = 'Defaulted') / nullif(count(*), 0)) / 100 AS dropout_rate_pct,
    round(10000 * count(*) FILTER (outcome IN ('Cured', 'Treatment Completed')) / nullif(count(*), 0)) / 100
        AS success_rate_pct,
    count(*) AS total_patients,
    count(*) FILTER (outcome = 'Died') AS n_deaths,
    round(10 * sum(dropout_month) / count(dropout_month)) / 10 AS avg_dropout_month,
    round(10000 * count(*) FILTER (hiv_status = 'Positive') / nullif(count(*), 0)) / 100 AS hiv_coinfection_pct
FROM {closed_cohort}
