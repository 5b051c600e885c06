SELECT
    risk_tier,
    action,
    count(treatment_id) AS n_rows,
    coalesce(100 * n_rows / nullif(sum(n_rows) OVER (), 0), 0) AS share_pct
FROM (
    VALUES
        ('HIGH', 'Immediate social worker contact'),
        ('MEDIUM', 'Follow-up call within 1 week'),
        ('LOW', 'Routine follow-up')
) AS tiers (risk_tier, action)
LEFT JOIN {scored_cohort} USING (risk_tier)
GROUP BY risk_tier, action
