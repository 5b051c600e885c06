SELECT
    patient_id,
    dropout_probability AS risk_score,
    CASE WHEN risk_score >= 0.7 THEN 'HIGH' WHEN risk_score >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
    top_risk_factor
FROM ml_predictions
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY prediction_date DESC, prediction_id DESC) = 1
