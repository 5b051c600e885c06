SELECT prediction_date, rank, prediction_id, patient_id, region, dropout_probability, top_risk_factor
FROM {high_risk_ranks}
