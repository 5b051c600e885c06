SELECT
    threshold,
    tp + fp + fn + tn AS n_rows,
    tp,
    fp,
    fn,
    patients_flagged,
    net_cost_usd,
    5000 * tp - 50 * fp AS savings_usd,
    savings_usd * 1000 / n_rows AS savings_per_thousand
FROM {threshold_sweep}
WHERE n_rows > 0
ORDER BY net_cost_usd, threshold
LIMIT 1
