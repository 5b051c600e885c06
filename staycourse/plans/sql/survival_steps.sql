-- Kaplan-Meier steps of every stratum of every dimension.
WITH members AS (
    SELECT
        dropout_label,
        coalesce(dropout_month, expected_months) AS month,
        unnest(['overall', 'hiv_status', 'region', 'risk_tier']) AS dimension,
        unnest(['all', hiv_status, region, risk_tier]) AS stratum
    FROM {imputed_cohort}
    LEFT JOIN {latest_predictions} USING (patient_id)
), steps AS (
    SELECT
        dimension,
        stratum,
        e.month,
        count(*) FILTER (m.month >= e.month) AS n_at_risk,
        count(*) FILTER (m.month = e.month AND dropout_label = 1) AS n_events
    FROM (SELECT DISTINCT dimension, stratum, month FROM members WHERE dropout_label = 1) AS e
    JOIN members AS m USING (dimension, stratum)
    GROUP BY ALL
)
SELECT dimension, stratum, 0 AS step, 0 AS month, count(*) AS n_at_risk, 0::BIGINT AS n_events, 1::DOUBLE AS survival
FROM members
WHERE stratum IS NOT NULL
GROUP BY dimension, stratum
UNION ALL
SELECT
    dimension, stratum, row_number() OVER so_far::INTEGER, month, n_at_risk, n_events,
    product(1 - n_events / n_at_risk) OVER so_far
FROM steps
WINDOW so_far AS (PARTITION BY dimension, stratum ORDER BY month)
