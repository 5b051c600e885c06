WITH erased AS (
    SELECT DISTINCT patient_id, true AS is_erased
    FROM record_requests
    JOIN patients USING (patient_id)
    WHERE request_kind = 'erase'
)
SELECT
    table_name,
    count(row_id) AS n_before,
    count(is_erased) AS n_deleted,
    n_before - n_deleted AS n_after,
    count(DISTINCT patient_id) FILTER (is_erased) AS n_patients
FROM (SELECT unnest(['patients', 'treatments', 'visits', 'lab_results', 'ml_predictions']) AS table_name)
LEFT JOIN {row_links} USING (table_name)
LEFT JOIN erased USING (patient_id)
GROUP BY table_name
