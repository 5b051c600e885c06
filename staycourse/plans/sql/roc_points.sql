WITH flagged AS {flagged_counts}, points AS (
    FROM flagged UNION ALL SELECT NULL, 0, 0, max(n_dropouts), max(n_others) FROM flagged
)
SELECT
    row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
    threshold,
    tp,
    fp,
    tp / nullif(n_dropouts, 0) AS tpr,
    fp / nullif(n_others, 0) AS fpr
FROM points
