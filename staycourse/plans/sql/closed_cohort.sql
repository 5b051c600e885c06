-- Closed treatments of registered patients, with raw values and the label.
SELECT
    p.* EXCLUDE (created_at),
    t.* EXCLUDE (patient_id, created_at),
    (outcome = 'Defaulted')::INTEGER AS dropout_label
FROM treatments AS t
JOIN patients AS p ON p.patient_id = t.patient_id
WHERE outcome NOT IN ('Still on Treatment', 'Transferred Out')
