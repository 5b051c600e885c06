WITH classified AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY table_name, row_id) > 1 AS is_repeat
    FROM {row_links}
    JOIN (SELECT table_name, row_id, bool_or(broken) AS is_invalid FROM {rule_results} GROUP BY ALL)
        USING (table_name, row_id)
), statuses AS (
    SELECT table_name, row_id, CASE
        WHEN is_repeat THEN 'repeat'
        WHEN is_invalid THEN 'invalid'
        WHEN patient_id IN (SELECT row_id FROM classified WHERE table_name = 'patients' AND NOT is_invalid)
            THEN 'loaded'
        ELSE 'orphan'
    END AS status
    FROM classified
), wanted AS (
    SELECT table_name, unnest(['repeat', 'invalid', 'orphan', 'loaded']) AS status
    FROM (SELECT unnest(['patients', 'treatments', 'visits', 'lab_results']) AS table_name)
)
SELECT table_name, status, count(row_id) AS n_rows
FROM wanted
LEFT JOIN statuses USING (table_name, status)
GROUP BY ALL
