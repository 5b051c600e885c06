WITH starts AS (
    SELECT patient_id, start_date, max(treatment_id) AS treatment_id
    FROM treatments
    WHERE start_date IS NOT NULL
    GROUP BY ALL
), missed AS (
    SELECT treatment_id, visit_month::BIGINT AS month
    FROM visits v
    ASOF JOIN starts s ON v.patient_id = s.patient_id AND v.visit_date >= s.start_date
    GROUP BY ALL
    HAVING NOT bool_or(attendance)
), results AS (
    SELECT
        treatment_id,
        result_date,
        result_id,
        CASE
            WHEN smear_result IN ('+', '++', '+++') OR culture_result = 'Positive' THEN true
            WHEN 'Negative' IN (smear_result, culture_result) THEN false
        END AS positive
    FROM lab_results r
    ASOF JOIN starts s ON r.patient_id = s.patient_id AND r.result_date >= s.start_date
    WHERE test_month >= 5
), labs AS (
    SELECT treatment_id, bool_or(positive) AS any_positive, last(positive ORDER BY result_date, result_id) AS last_positive
    FROM results
    WHERE positive IS NOT NULL
    GROUP BY ALL
)
SELECT
    treatment_id,
    patient_id,
    outcome,
    gaps.treatment_id IS NOT NULL AS interrupted,
    any_positive IS TRUE AS late_positive,
    last_positive IS FALSE AS final_negative,
    CASE
        WHEN outcome IN ('Cured', 'Treatment Completed', 'Still on Treatment') AND interrupted THEN 'possible_dropout'
        WHEN outcome IN ('Cured', 'Treatment Completed', 'Still on Treatment') AND late_positive THEN 'possible_failure'
        WHEN outcome = 'Cured' AND NOT final_negative THEN 'unconfirmed_cure'
        WHEN outcome = 'Treatment Failed' AND NOT late_positive THEN 'unconfirmed_failure'
    END AS finding
FROM treatments
LEFT JOIN labs USING (treatment_id)
LEFT JOIN (
    SELECT DISTINCT a.treatment_id FROM missed a JOIN missed b ON a.treatment_id = b.treatment_id AND b.month = a.month + 1
) gaps USING (treatment_id)
