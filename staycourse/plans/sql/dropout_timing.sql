WITH months AS (
    SELECT dropout_month, count(*) AS n_dropouts
    FROM treatments
    WHERE dropout_month IS NOT NULL AND outcome = 'Defaulted'
    GROUP BY ALL
), everyone AS (
    SELECT sum(n_dropouts) FROM months
)
SELECT
    *,
    round(10000 * n_dropouts / (FROM everyone)) / 100 AS pct_of_total_dropouts,
    sum(n_dropouts) OVER so_far::BIGINT AS cumulative_dropouts,
    100 * sum(n_dropouts) OVER so_far / (FROM everyone) AS cumulative_pct
FROM months
WINDOW so_far AS (ORDER BY dropout_month)
