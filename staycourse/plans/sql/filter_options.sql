WITH options AS (
    SELECT DISTINCT
        unnest(['region', 'hiv_status', 'start_year']) AS slicer,
        unnest([region, hiv_status, start_year::VARCHAR]) AS option_value
    FROM {imputed_cohort}
)
SELECT *, row_number() OVER (PARTITION BY slicer ORDER BY option_value)::INTEGER AS sort_no
FROM options
WHERE option_value IS NOT NULL
