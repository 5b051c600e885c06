SELECT
    patient_id,
    count(*) AS total_visits_scheduled,
    count(*) FILTER (attendance) AS visits_attended,
    count(*) FILTER (NOT attendance) AS visits_missed,
    round(10000 * visits_attended / count(*)) / 100 AS attendance_rate_pct,
    (visits_missed > 0)::INTEGER AS had_any_absence,
    avg(adherence_score) AS avg_adherence_score,
    count(*) FILTER (side_effects IN ('Moderate', 'Severe')) AS n_severe_side_effects,
    count(*) FILTER (social_worker_visit) AS n_social_worker_visits,
    min(weight_kg) AS min_weight,
    max(weight_kg) AS max_weight,
    (max(weight_kg) - min(weight_kg))::DECIMAL(6, 2) AS weight_gain_kg
FROM visits
WHERE patient_id IS NOT NULL
GROUP BY patient_id
