SELECT
    threshold,
    count(*) FILTER (dropout_label = 1 AND risk_score >= threshold) AS tp,
    count(*) FILTER (dropout_label = 0 AND risk_score >= threshold) AS fp,
    count(*) FILTER (dropout_label = 1 AND risk_score < threshold) AS fn,
    count(*) FILTER (dropout_label = 0 AND risk_score < threshold) AS tn,
    tp + fp AS patients_flagged,
    tp / (tp + fp + 1e-9) AS precision,
    tp / (tp + fn + 1e-9) AS recall,
    2 * "precision" * recall / ("precision" + recall + 1e-9) AS f1,
    5000 * fn + 50 * fp - 200 * tp AS net_cost_usd
FROM (SELECT (range * 0.01)::DECIMAL(3, 2) AS threshold FROM range(10, 90, 5))
LEFT JOIN {scored_cohort} ON true
GROUP BY threshold
