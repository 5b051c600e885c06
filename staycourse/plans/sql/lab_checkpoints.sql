WITH firsts AS (
    SELECT *
    FROM lab_results
    WHERE patient_id IS NOT NULL AND test_month IN (0, 2, 5)
    QUALIFY row_number() OVER (PARTITION BY patient_id, test_month ORDER BY result_id) = 1
)
SELECT
    patient_id,
    max(smear_result) FILTER (test_month = 0) AS smear_baseline,
    max(xray_result) FILTER (test_month = 0) AS xray_baseline,
    max(cd4_count) FILTER (test_month = 0) AS cd4_baseline,
    max(viral_load) FILTER (test_month = 0) AS viral_load_baseline,
    max(smear_result) FILTER (test_month = 2) AS smear_month2,
    max(culture_result) FILTER (test_month = 2) AS culture_month2,
    max(smear_result) FILTER (test_month = 5) AS smear_month5,
    max(culture_result) FILTER (test_month = 5) AS culture_month5
FROM firsts
GROUP BY patient_id
