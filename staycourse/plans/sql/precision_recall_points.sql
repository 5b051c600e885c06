SELECT
    threshold,
    tp + fp AS n_flagged,
    tp,
    tp / (tp + fp) AS precision,
    tp / nullif(n_dropouts, 0) AS recall,
    n_dropouts / (n_dropouts + n_others) AS prevalence
FROM {flagged_counts}
