-- The ten highest HIGH-tier predictions of registered patients on each date.
SELECT
    row_number() OVER (
        PARTITION BY prediction_date ORDER BY dropout_probability DESC, patient_id, prediction_id
    )::INTEGER AS rank,
    * EXCLUDE (created_at)
FROM ml_predictions
JOIN patients USING (patient_id)
WHERE dropout_probability >= 0.7
QUALIFY rank <= 10
