WITH levels AS (
    UNPIVOT {imputed_cohort}
    ON sex, hiv_status, education_level, employment_status, alcohol_use, supporter, dot_method, drug_resistance
    INTO NAME variable VALUE level
), rates AS (
    SELECT variable, level, count(*) AS n_rows, sum(dropout_label)::BIGINT AS n_dropouts
    FROM levels
    GROUP BY variable, level
)
SELECT
    *,
    100 * n_dropouts / n_rows AS dropout_pct,
    row_number() OVER (PARTITION BY variable ORDER BY n_dropouts / n_rows DESC, level)::INTEGER AS rank
FROM rates
