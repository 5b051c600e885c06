WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY variable, value) AS tied,
        rank() OVER (PARTITION BY variable ORDER BY value) + (tied - 1) / 2 AS mid_rank
    FROM {measure_values}
), sums AS (
    SELECT
        variable,
        count(*) FILTER (dropout_label = 0) AS n0,
        count(*) FILTER (dropout_label = 1) AS n1,
        sum(if(dropout_label = 0, mid_rank, 0)) - n0 * (n0 + 1) / 2 AS u,
        n0 * n1 / 12 * (count(*) + 1 - sum(tied * tied - 1) / nullif(count(*) * (count(*) - 1), 0)) AS variance
    FROM ranked
    GROUP BY variable
), scores AS (
    SELECT * EXCLUDE (variance), (abs(u - n0 * n1 / 2) - 0.5) / sqrt(nullif(variance, 0)) AS z FROM sums
)
SELECT
    *,
    -- The normal density is integrated numerically from z upwards.
    if(z <= 0, 1, sqrt(2 / pi()) / 2000 * list_sum([exp(-pow(z + (i + 0.5) / 2000, 2) / 2) FOR i IN range(20000)]))
        AS p_value,
    CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**' WHEN p_value < 0.05 THEN '*' ELSE 'ns' END
        AS significance
FROM scores
