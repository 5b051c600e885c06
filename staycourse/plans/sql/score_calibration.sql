WITH placed AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY risk_score) - 1) // count(*) OVER () AS decile FROM {scored_cohort}
), deciles AS (
    SELECT
        decile::INTEGER AS decile,
        count(*) AS n_rows,
        sum(dropout_label)::BIGINT AS observed,
        sum(risk_score)::DOUBLE AS expected,
        pow(observed - expected, 2) / nullif(greatest(expected * (1 - expected / n_rows), 0), 0) AS hl_term
    FROM placed
    GROUP BY placed.decile
), tested AS (
    SELECT *, coalesce(sum(hl_term) OVER (), 0) AS hl_statistic, count(hl_term) OVER () - 2 AS k FROM deciles
)
SELECT
    * EXCLUDE (k),
    -- The density of the statistic's square root is integrated numerically upwards.
    CASE WHEN k >= 1 THEN list_sum([
        pow(x, k - 1) * exp(-x * x / 2) FOR x IN [sqrt(hl_statistic) + (i + 0.5) / 2000 FOR i IN range(24000)]
    ]) / 2000 / (pow(2, k / 2 - 1) * gamma(k / 2)) END AS p_value,
    (SELECT avg(pow(risk_score - dropout_label, 2)) FROM placed) AS brier_score
FROM tested
