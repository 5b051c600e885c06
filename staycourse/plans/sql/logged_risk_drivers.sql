SELECT
    risk_tier,
    top_risk_factor,
    count(*) AS n_patients,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY risk_tier) AS share_pct,
    avg(risk_score) AS avg_probability,
    row_number() OVER (PARTITION BY risk_tier ORDER BY count(*) DESC, top_risk_factor)::INTEGER AS rank
FROM {latest_predictions}
JOIN patients USING (patient_id)
WHERE top_risk_factor IS NOT NULL
GROUP BY risk_tier, top_risk_factor
