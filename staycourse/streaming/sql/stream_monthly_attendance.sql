SELECT
    coalesce(region, 'Unknown') AS region,
    date_trunc('month', visit_date)::DATE AS month_start,
    count(*) AS n_visits,
    count(*) FILTER (attendance) AS n_attended,
    count(*) FILTER (side_effects IN ('Moderate', 'Severe')) AS n_severe_side_effects,
    100 * n_attended / n_visits AS attendance_pct
FROM (SELECT DISTINCT * FROM visits)
JOIN patients USING (patient_id)
WHERE visit_date IS NOT NULL
GROUP BY 1, 2
