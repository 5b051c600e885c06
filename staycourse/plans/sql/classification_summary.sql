WITH predicted AS (
    SELECT dropout_label, (risk_score > 0.5)::INTEGER AS prediction FROM {scored_cohort}
), classes AS (
    SELECT
        row_name,
        count(*) FILTER (dropout_label = label) AS support,
        count(*) FILTER (dropout_label = label AND prediction = 0) AS predicted_completed,
        count(*) FILTER (dropout_label = label AND prediction = 1) AS predicted_dropout,
        coalesce(avg((dropout_label = label)::INTEGER) FILTER (prediction = label), 0) AS p,
        coalesce(avg((prediction = label)::INTEGER) FILTER (dropout_label = label), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        coalesce(avg((prediction = dropout_label)::INTEGER), 0) AS accuracy
    FROM (VALUES ('Completed', 0), ('Dropout', 1)) AS names (row_name, label)
    LEFT JOIN predicted ON true
    GROUP BY row_name
), shares AS (
    SELECT * REPLACE (unnest([row_name, 'macro avg', 'weighted avg']) AS row_name), unnest([1, 1, support]) AS w
    FROM classes
)
SELECT
    row_name,
    sum(support)::BIGINT AS support,
    sum(predicted_completed)::BIGINT AS predicted_completed,
    sum(predicted_dropout)::BIGINT AS predicted_dropout,
    coalesce(sum(w * p) / nullif(sum(w), 0), 0) AS precision,
    coalesce(sum(w * r) / nullif(sum(w), 0), 0) AS recall,
    coalesce(sum(w * f) / nullif(sum(w), 0), 0) AS f1,
    max(accuracy) AS accuracy
FROM shares
GROUP BY row_name
