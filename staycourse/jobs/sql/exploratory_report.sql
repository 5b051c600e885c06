WITH timed AS (
    SELECT dropout_label, if(dropout_label = 1, dropout_month, NULL) AS month FROM {closed_cohort}
), counted AS (
    SELECT *, count(month) OVER (PARTITION BY month) AS in_month, count(month) OVER (ORDER BY month) AS so_far
    FROM timed
)
SELECT
    count(*) AS n_rows,
    count(*) FILTER (dropout_label = 1) AS n_dropouts,
    100 * n_dropouts / nullif(n_rows, 0) AS dropout_pct,
    count(month) AS n_timed,
    first(month ORDER BY in_month DESC, month) AS peak_month,
    coalesce(max(in_month), 0) AS peak_dropouts,
    min(month) FILTER (2 * so_far >= (SELECT count(month) FROM timed)) AS month_50,
    min(month) FILTER (5 * so_far >= (SELECT 4 * count(month) FROM timed)) AS month_80,
    100 * count(*) FILTER (month <= 4) / nullif(n_timed, 0) AS first_four_months_pct
FROM counted
