WITH scored AS {scored_cohort}
(
    SELECT 'true_positive' AS case_name, treatment_id, patient_id, outcome, risk_score
    FROM scored
    WHERE dropout_label = 1 AND risk_score >= 0.5
    ORDER BY risk_score DESC, treatment_id
    LIMIT 1
)
UNION ALL
(
    SELECT 'true_negative', treatment_id, patient_id, outcome, risk_score
    FROM scored
    WHERE dropout_label = 0 AND risk_score < 0.3
    ORDER BY risk_score, treatment_id
    LIMIT 1
)
