WITH factors AS (
    SELECT
        *,
        CASE dot_method
            WHEN 'In-person' THEN 1.0 WHEN 'Video DOT' THEN 1.3 WHEN 'Self-administered' THEN 1.7 ELSE 1.5
        END::DOUBLE AS penalty,
        CASE supporter WHEN 'CHW' THEN 0.7 WHEN 'Family' THEN 0.85 WHEN 'None' THEN 1.3 ELSE 1.0 END::DOUBLE AS factor
    FROM {closed_cohort}
)
SELECT
    treatment_id,
    patient_id,
    round_even(distance_km::DOUBLE * penalty * factor * 100, 0) / 100 AS accessibility_score,
    CASE supporter WHEN 'CHW' THEN 3 WHEN 'Family' THEN 2 WHEN 'Clinic' THEN 1 ELSE 0 END
        + CASE dot_method WHEN 'In-person' THEN 2 ELSE 0 END AS support_score
FROM factors
