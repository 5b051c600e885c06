SELECT
    treatment_id, patient_id, start_date, end_date, regimen, treatment_center, supporter, dot_method, outcome,
    dropout_month, update_id,
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN treatment_id IN (SELECT treatment_id FROM treatments) THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM (FROM treatments UNION ALL BY NAME FROM treatment_updates)
QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY recorded_at DESC NULLS LAST, update_id DESC) = 1
