"""SQL expressions that map dropout predictions to risk tiers, follow-up actions and costs."""

from staycourse import domain
from staycourse.functions.sql import case_when, lookup


def risk_tier(score: str) -> str:
    """Map a score to HIGH, MEDIUM or LOW, preserving nulls. A score equal to a threshold gets the higher tier."""
    return case_when(
        {
            f"{score} >= {domain.HIGH_RISK_THRESHOLD}": "HIGH",
            f"{score} >= {domain.MEDIUM_RISK_THRESHOLD}": "MEDIUM",
            f"{score} IS NOT NULL": "LOW",
        }
    )


def tier_action(tier: str) -> str:
    return lookup(tier, domain.TIER_ACTIONS)


def net_cost(
    cost_fn: int | str = domain.COST_FN,
    cost_fp: int | str = domain.COST_FP,
    cost_tp: int | str = domain.COST_TP,
) -> str:
    """Compute the programme's net cost from the confusion matrix columns `fn`, `fp` and `tp`."""
    return f"({cost_fn} * fn + {cost_fp} * fp + {cost_tp} * tp)"


def savings(true_positives: str, false_positives: str) -> str:
    """Compute the dollars saved relative to a no-intervention baseline."""
    return (
        f"({domain.COST_FN} * {true_positives} - {domain.COST_FP} * {false_positives})"
    )
