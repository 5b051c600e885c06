WITH flags AS (
    UNPIVOT (SELECT * EXCLUDE (treatment_id, patient_id, n_missing) FROM {missing_matrix})
    ON COLUMNS(*) INTO NAME flag VALUE missing
)
SELECT
    replace(flag, '_missing', '') AS column_name,
    sum(missing)::BIGINT AS n_missing,
    round_even(1000 * sum(missing) / count(*), 0) / 10 AS missing_pct
FROM flags
GROUP BY flag
