WITH levels AS (
    SELECT
        unnest(['outcome', 'dropout_label']) AS variable,
        unnest([outcome, if(dropout_label = 1, 'Dropout', 'Completer')]) AS level
    FROM {closed_cohort}
)
SELECT variable, level, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS share_pct
FROM levels
GROUP BY variable, level
