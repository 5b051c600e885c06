WITH boxed AS (
    SELECT
        *,
        quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY variable, dropout_label) AS q,
        quantile_cont(value, 0.95) OVER (PARTITION BY variable) AS p95,
        round(value - (2.5 * q[1] - 1.5 * q[3]), 9) >= 0 AND round(2.5 * q[3] - 1.5 * q[1] - value, 9) >= 0 AS inside
    FROM {measure_values}
)
SELECT
    variable,
    dropout_label,
    count(*) AS n_values,
    max(q[1]) AS q1,
    max(q[2]) AS median,
    max(q[3]) AS q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers,
    max(p95) AS p95_overall
FROM boxed
GROUP BY ALL
