"""Kaplan-Meier curves of treatment retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import LABEL, SCORE
from staycourse.functions.clinical import coalesce_unknown
from staycourse.functions.risk import risk_tier
from staycourse.functions.sql import (
    explode_structs,
    literal,
    aliased_columns,
    named_struct,
)
from staycourse.operators.survival import kaplan_meier
from staycourse.plans.cohort import cohort
from staycourse.plans.logged_scores import scored_cohort
from staycourse.sources.tables import TableFolder

# Maps each dimension to its stratum expression. A null stratum excludes the treatment from that dimension.
STRATA = {
    "overall": "'all'",
    "hiv_status": "IF(hiv_status IN ('Negative', 'Positive'), hiv_status, NULL)",
    "region": coalesce_unknown("region"),
    "risk_tier": risk_tier(SCORE),
}


def retention(treatments_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute retention curves for multiple dimensions in a single pass.

    A treatment ends at its dropout month if recorded, otherwise after its planned duration.
    All outcomes other than dropout, including death, are censored at that point.
    """
    strata = explode_structs(
        named_struct(dimension=literal(name), stratum=STRATA[name])
        for name in dimensions
    )
    exits_df = treatments_df.select(
        strata,
        *aliased_columns(
            month="int(coalesce(dropout_month, expected_months))",
            n_rows="1L",
            n_events=LABEL,
        )
    )
    return kaplan_meier(
        exits_df.filter("stratum IS NOT NULL"), ["dimension", "stratum"]
    )


def retention_by_hiv_status(treatments_df: DataFrame) -> DataFrame:
    return retention(treatments_df, ["overall", "hiv_status"]).drop("dimension")


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate treatment retention by month, overall and by HIV status."""
    return retention_by_hiv_status(cohort(TableFolder(spark, data_dir)))


def retention_by_region_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate treatment retention by month for each region and each risk tier."""
    return retention(
        scored_cohort(TableFolder(spark, data_dir), keep_unscored=True),
        ["region", "risk_tier"],
    )
