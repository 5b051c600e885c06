SELECT * EXCLUDE (created_at)
    REPLACE (nullif(reason_absence, '') AS reason_absence, nullif(side_effects, '') AS side_effects)
FROM visits
