SELECT
    patient_id,
    count(*) AS n_visits,
    count(*) FILTER (attendance) AS n_attended,
    count(*) FILTER (NOT attendance) AS n_missed,
    round(10000 * n_attended / n_visits) / 100 AS attendance_rate_pct,
    attendance_rate_pct < 70 AS low_attendance,
    avg(adherence_score) AS avg_adherence,
    max(visit_date) AS last_visit_date
FROM (SELECT DISTINCT * FROM visits)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
