-- Per distinct score: the dropouts and others who score at least that, and the sizes of both classes.
SELECT DISTINCT
    risk_score AS threshold,
    sum(dropout_label) OVER (ORDER BY risk_score DESC)::BIGINT AS tp,
    sum(1 - dropout_label) OVER (ORDER BY risk_score DESC)::BIGINT AS fp,
    sum(dropout_label) OVER () AS n_dropouts,
    sum(1 - dropout_label) OVER () AS n_others
FROM {scored_cohort}
