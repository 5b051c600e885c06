WITH members AS (
    SELECT
        dropout_label,
        risk_score,
        unnest(['all', 'region']) AS scope,
        unnest(['All', coalesce(region, 'Unknown')]) AS region
    FROM {scored_cohort}
), ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(dropout_label) OVER (PARTITION BY scope, region ORDER BY risk_score DESC) AS precision_here
    FROM members
    WINDOW rising AS (PARTITION BY scope, region ORDER BY risk_score)
)
SELECT
    scope,
    region,
    count(*) AS n_rows,
    sum(dropout_label)::BIGINT AS n_dropouts,
    (sum(dropout_label * mid_rank) - n_dropouts * (n_dropouts + 1) / 2) / nullif(n_dropouts * (n_rows - n_dropouts), 0)
        AS roc_auc,
    avg(precision_here) FILTER (dropout_label = 1) AS average_precision
FROM ranked
GROUP BY scope, region
