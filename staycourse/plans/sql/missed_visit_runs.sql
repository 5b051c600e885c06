WITH months AS (
    SELECT
        patient_id,
        visit_month,
        count(*) FILTER (NOT attendance) > 0 AND count(*) FILTER (attendance) = 0 AS missed
    FROM visits
    WHERE patient_id IS NOT NULL AND visit_month IS NOT NULL
    GROUP BY patient_id, visit_month
), islands AS (
    SELECT *, visit_month - row_number() OVER (PARTITION BY patient_id ORDER BY visit_month) AS island
    FROM months
    WHERE missed
), runs AS (
    SELECT patient_id, min(visit_month) AS first_month, count(*) AS n FROM islands GROUP BY patient_id, island
)
SELECT
    patient_id,
    coalesce(sum(n), 0)::INTEGER AS n_missed_months,
    coalesce(max(n), 0)::INTEGER AS longest_run,
    first(first_month ORDER BY n DESC, first_month) AS run_start_month,
    longest_run >= 2 AS interrupted
FROM (SELECT DISTINCT patient_id FROM months)
LEFT JOIN runs USING (patient_id)
GROUP BY patient_id
