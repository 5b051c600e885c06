-- Each imputed cohort treatment once for every saved filter that keeps it.
SELECT f.filter_id, c.*
FROM {imputed_cohort} AS c
JOIN dashboard_filters AS f
    ON (f.regions IS NULL OR list_contains(f.regions, c.region))
    AND (f.hiv_statuses IS NULL OR list_contains(f.hiv_statuses, c.hiv_status))
    AND (f.start_years IS NULL OR list_contains(f.start_years, c.start_year))
    AND (f.age_min IS NULL OR c.age >= f.age_min)
    AND (f.age_max IS NULL OR c.age <= f.age_max)
