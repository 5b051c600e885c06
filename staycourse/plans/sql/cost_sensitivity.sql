WITH priced AS (
    SELECT
        scenario_id,
        threshold,
        tp,
        fp,
        fn,
        coalesce(cost_fn, 5000) * fn + coalesce(cost_fp, 50) * fp + coalesce(cost_tp, -200) * tp AS net_cost_usd,
        coalesce(cost_fn, 5000) * (tp + fn) AS no_action_cost_usd
    FROM cost_scenarios, {threshold_sweep}
)
SELECT *, net_cost_usd < no_action_cost_usd AS worthwhile
FROM priced
QUALIFY row_number() OVER (PARTITION BY scenario_id ORDER BY net_cost_usd, threshold) = 1
