SELECT
    patient_id,
    count(*) AS visits_in_window,
    count(*) FILTER (attendance) AS visits_attended,
    sum(adherence_score)::DOUBLE / count(adherence_score) AS avg_adherence,
    count(*) FILTER (side_effects IN ('Moderate', 'Severe')) AS n_severe_side_effects,
    count(*) FILTER (social_worker_visit) AS n_social_worker,
    first(weight_kg ORDER BY visit_month, visit_id) FILTER (weight_kg IS NOT NULL) AS weight_start,
    last(weight_kg ORDER BY visit_month, visit_id) FILTER (weight_kg IS NOT NULL) AS weight_end,
    count(*) FILTER (attendance IS NOT TRUE) AS visits_missed,
    round_even(10000 * visits_attended / count(*), 0) / 100 AS attendance_rate_pct,
    (weight_end - weight_start)::DECIMAL(6, 2) AS weight_gain_kg
FROM visits
WHERE patient_id IS NOT NULL AND visit_month <= 2
GROUP BY patient_id
