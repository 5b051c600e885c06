SELECT
    [
        'region+hiv_status+start_year', 'region+hiv_status', 'region+start_year', 'region',
        'hiv_status+start_year', 'hiv_status', 'start_year', 'none'
    ][1 + grouping(region, hiv_status, start_year)] AS sliced_by,
    region,
    hiv_status,
    start_year,
    count(*) AS n_rows,
    100 * sum(dropout_label) / count(*) AS dropout_pct,
    avg(risk_score) AS avg_risk_score,
    count(*) FILTER (risk_score >= 0.5) AS high_risk_count,
    sum(if(risk_score >= 0.2, if(dropout_label = 1, 5000, -50), 0))::BIGINT AS cost_savings_usd
FROM {imputed_cohort}
LEFT JOIN {latest_predictions} USING (patient_id)
GROUP BY CUBE (region, hiv_status, start_year)
HAVING count(*) > 0
