WITH levels AS (
    UNPIVOT {imputed_cohort}
    ON sex, region, education_level, employment_status, hiv_status, alcohol_use, smoking, tb_type, drug_resistance,
        regimen, supporter, dot_method, age_group
    INTO NAME feature VALUE level
)
SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level)::INTEGER - 1 AS code, count(*) AS n_rows
FROM levels
GROUP BY feature, level
