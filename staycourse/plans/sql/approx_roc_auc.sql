WITH cases AS (
    SELECT
        date_trunc('quarter', prediction_date)::DATE AS quarter_start,
        dropout_label,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ml_predictions
    JOIN {closed_cohort} USING (patient_id)
    WINDOW rising AS (PARTITION BY date_trunc('quarter', prediction_date) ORDER BY dropout_probability)
)
SELECT
    quarter_start,
    sum(dropout_label)::BIGINT AS n_dropouts,
    count(*) - n_dropouts AS n_others,
    (sum(dropout_label * mid_rank) - n_dropouts * (n_dropouts + 1) / 2) / nullif(n_dropouts * n_others, 0) AS roc_auc
FROM cases
GROUP BY quarter_start
