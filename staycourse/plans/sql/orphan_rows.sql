SELECT table_name, row_id, patient_id, count(*) AS n_copies
FROM {row_links}
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
GROUP BY ALL
