WITH cells AS (
    SELECT feature, value::DOUBLE AS value, ends_with(feature, '_enc') AS is_code
    FROM (
        UNPIVOT {encoded_cohort}
        ON age, distance_km, household_contacts, expected_months, accessibility_score, diabetes, previous_tb,
            hiv_positive, far_from_clinic, very_far, hiv_and_far, heavy_alcohol, current_smoker, unemployed,
            no_education, mdr_xdr, COLUMNS('_enc$')
        INTO NAME feature VALUE value
    )
), ranges AS (
    SELECT
        feature,
        list_sort(list_distinct(quantile_cont(value, [0.25, 0.5, 0.75]))) AS cuts,
        min(value) AS lowest,
        max(value) AS highest,
        count(*) AS n_all
    FROM cells
    GROUP BY feature
), placed AS (
    SELECT *, if(is_code, value, len([cut FOR cut IN cuts IF cut < value]))::INTEGER AS bin
    FROM cells
    JOIN ranges USING (feature)
)
SELECT
    feature,
    bin,
    if(is_code, 'categorical', 'binned') AS kind,
    count(*) AS n_rows,
    count(*) / max(n_all) AS frequency,
    avg(value) FILTER (NOT is_code) AS mean,
    stddev_pop(value) FILTER (NOT is_code) AS std,
    max(if(bin = 0, lowest, cuts[bin])) FILTER (NOT is_code) AS lower_bound,
    max(coalesce(cuts[bin + 1], highest)) FILTER (NOT is_code) AS upper_bound
FROM placed
GROUP BY feature, bin, is_code
