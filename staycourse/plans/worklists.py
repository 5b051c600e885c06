"""Patient follow-up reports: ranked worklists, profile cards and workload counts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse import domain
from staycourse.domain import LABEL, SCORE
from staycourse.functions.arithmetic import percent
from staycourse.functions.risk import risk_tier
from staycourse.functions.sql import (
    explode_structs,
    assign,
    case_when,
    literal,
    aliased_columns,
    named_struct,
)
from staycourse.operators.histograms import Axis, histograms
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.operators.rows import get_latest_per_key, top_rows
from staycourse.operators.running import running_totals
from staycourse.plans.cohort import stage_and_impute, join_patients
from staycourse.plans.logged_scores import latest_scores, scored_cohort
from staycourse.sources.tables import TableFolder, Tables

WORKLIST_LIMIT = 10
REPORT_LIMIT = 50
IS_HIGH_RISK = f"dropout_probability >= {domain.HIGH_RISK_THRESHOLD}"
WORKLIST_TIEBREAKERS = ("patient_id", "prediction_id")
CARD_COLUMNS = ("age", "sex", "region", "distance_km", "hiv_status", "alcohol_use")
REPORT_COLUMNS = ("treatment_id", "patient_id", *CARD_COLUMNS, SCORE, LABEL)

HISTOGRAM_AXES = {
    SCORE: Axis(SCORE, low=0, high=1, n_bins=30),
    "dropout_month": Axis(
        f"IF({LABEL} = 1, dropout_month, NULL)", low=1, high=13, n_bins=12
    ),
}


def high_risk_list(
    predictions_df: DataFrame, patients_df: DataFrame, day: date | None = None
) -> DataFrame:
    """Return the top HIGH-tier predictions for `day` with demographics. Defaults to the latest prediction date."""
    target_date = (
        F.lit(day) if day else predictions_df.agg(F.max("prediction_date")).scalar()
    )
    candidates_df = join_patients(
        predictions_df.filter(F.col("prediction_date") == target_date).filter(
            IS_HIGH_RISK
        ),
        patients_df,
    )
    return top_rows(
        candidates_df, WORKLIST_LIMIT, "dropout_probability", WORKLIST_TIEBREAKERS
    ).select(
        *(
            "rank",
            "patient_id",
            "age",
            "sex",
            "region",
            "hiv_status",
            "distance_km",
            "dropout_probability",
        ),
        *aliased_columns(risk_tier=risk_tier("dropout_probability")),
        "top_risk_factor",
        "prediction_date",
    )


def highest_risk_rows(scored_df: DataFrame) -> DataFrame:
    """Rank the highest-risk treatments for the management report, flagging the top rows for the intervention planner."""
    report_df = scored_df.filter(f"{SCORE} IS NOT NULL").select(*REPORT_COLUMNS)
    return assign(
        top_rows(report_df, REPORT_LIMIT, SCORE, ["treatment_id"]),
        on_planner=f"rank <= {WORKLIST_LIMIT}",
    )


def select_example_cases(
    scored_df: DataFrame, threshold: Decimal = domain.DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the highest-scoring true positive and lowest-scoring true negative, with a leading `case_name` column."""
    cases = {
        f"{LABEL} = 1 AND {SCORE} >= {threshold}": "true_positive",
        f"{LABEL} = 0 AND {SCORE} < {domain.VERY_LOW_RISK_THRESHOLD}": "true_negative",
    }
    candidates_df = assign(
        scored_df,
        case_name=case_when(cases),
        clarity=f"IF({LABEL} = 1, {SCORE}, -{SCORE})",
        seniority="~treatment_id",
    )
    examples_df = get_latest_per_key(
        candidates_df.filter("case_name IS NOT NULL"),
        ["case_name"],
        ["clarity", "seniority"],
    )
    return examples_df.select("case_name", *scored_df.columns)


def tier_workload(scored_df: DataFrame) -> DataFrame:
    """Count rows per risk tier, reporting 0 for empty tiers."""
    count_exprs = {
        tier: f"count_if({risk_tier(SCORE)} = {literal(tier)})"
        for tier in domain.TIER_ACTIONS
    }
    exploded_tiers = explode_structs(
        named_struct(
            risk_tier=literal(tier),
            action=literal(action),
            n_rows=tier,
            share_pct=f"coalesce({percent(tier, 'n_scored')}, 0D)",
        )
        for tier, action in domain.TIER_ACTIONS.items()
    )
    return scored_df.agg(
        *aliased_columns(n_scored=f"count({SCORE})", **count_exprs)
    ).select(exploded_tiers)


def requested_patients(requests_df: DataFrame, request_kind: str) -> DataFrame:
    """Return the distinct patient IDs with a request that exactly matches `request_kind`."""
    return (
        requests_df.filter(F.col("request_kind") == request_kind)
        .filter("patient_id IS NOT NULL")
        .select("patient_id")
        .distinct()
    )


def profile_cards(tables: Tables) -> DataFrame:
    """Build a card for each registered patient with a profile request. Predictions are filtered before ranking."""
    requested_df = requested_patients(tables["record_requests"], "profile")
    predictions_df = join_by_key(
        tables["ml_predictions"],
        "patient_id",
        DimensionTable(requested_df, "left_semi"),
    )
    patients_df = tables["patients"].select(
        "patient_id", *CARD_COLUMNS, "employment_status"
    )
    registered_df = patients_df.join(requested_df, "patient_id", "left_semi")
    cards_df = registered_df.join(latest_scores(predictions_df), "patient_id", "left")
    return assign(
        cards_df,
        recommendation=f"IF({SCORE} >= {domain.MEDIUM_RISK_THRESHOLD}, 'intervene', 'monitor')",
    )


def top_factors_by_tier(predictions_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Count registered patients by the risk tier and top risk factor of their latest prediction."""
    latest_df = latest_scores(predictions_df, "top_risk_factor").filter(
        "top_risk_factor IS NOT NULL"
    )
    registered_df = latest_df.join(patients_df, "patient_id", "left_semi")
    factor_counts_df = registered_df.groupBy(
        *aliased_columns(risk_tier=risk_tier(SCORE)), "top_risk_factor"
    ).agg(
        *aliased_columns(
            n_patients="count(*)", avg_probability=f"double(sum({SCORE})) / count(*)"
        ),
        *aliased_columns(rarity="-count(*)", place="1L"),
    )
    return running_totals(
        factor_counts_df,
        ["risk_tier"],
        ["rarity", "top_risk_factor"],
        ["n_patients", "place"],
    ).select(
        *("risk_tier", "top_risk_factor", "n_patients"),
        *aliased_columns(share_pct=percent("n_patients", "n_patients_total")),
        "avg_probability",
        *aliased_columns(rank="int(place_through)"),
    )


def high_risk_patients(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """List the day's top ten HIGH-tier predictions with demographics, for health workers."""
    tables = TableFolder(spark, data_dir)
    return high_risk_list(tables["ml_predictions"], tables["patients"], day)


def top_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 highest-risk cohort treatments, flagging the top ten for the intervention planner."""
    scored_df = scored_cohort(TableFolder(spark, data_dir), keep_unscored=True)
    return highest_risk_rows(
        stage_and_impute(scored_df.select(*REPORT_COLUMNS), ["age", "distance_km"])
    )


def exemplar_cases(
    spark: SparkSession, data_dir: str, threshold: Decimal = domain.DEFAULT_THRESHOLD
) -> DataFrame:
    """Select the most confident true positive and low-risk true negative by logged score."""
    scored_df = scored_cohort(TableFolder(spark, data_dir)).select(
        "treatment_id", "patient_id", "outcome", SCORE, LABEL
    )
    return select_example_cases(scored_df, threshold).drop(LABEL)


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort treatments per risk tier to estimate the follow-up workload."""
    return tier_workload(scored_cohort(TableFolder(spark, data_dir)))


def risk_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of risk score and dropout month for the cohort."""
    return histograms(
        scored_cohort(TableFolder(spark, data_dir), keep_unscored=True), HISTOGRAM_AXES
    )


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested patient's card: demographics, risk factors, latest score and recommendation."""
    return profile_cards(TableFolder(spark, data_dir))


def logged_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each top risk factor appears in patients' latest predictions, per tier."""
    tables = TableFolder(spark, data_dir)
    return top_factors_by_tier(tables["ml_predictions"], tables["patients"])
