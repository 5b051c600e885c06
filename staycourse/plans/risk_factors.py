"""Compare dropouts with other closed treatments using rank-sum tests, box plot statistics and correlations."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import LABEL
from staycourse.functions.sql import assign, literal, lookup, aliased_columns
from staycourse.operators.association import pairwise_correlations, rank_sum_test
from staycourse.operators.quantiles import (
    box_summary,
    exact_quantiles,
    fill_with_medians,
    compute_medians,
    value_counts,
)
from staycourse.operators.rows import top_rows
from staycourse.plans.cohort import cohort_with_early_visits
from staycourse.sources.tables import TableFolder, Tables, create_small_table
from staycourse.sources.workspace import checkpointed, staged

# Null intake measures are imputed with the cohort median. Null visit measures are excluded.
INTAKE_MEASURES = ("age", "distance_km", "household_contacts")
VISIT_MEASURES = ("attendance_rate_pct", "avg_adherence", "n_severe_side_effects")
MEASURES = INTAKE_MEASURES + VISIT_MEASURES
CORRELATION_COLUMNS = (
    *MEASURES,
    "far_from_clinic",
    "hiv_positive",
    "heavy_alcohol",
    "mdr_xdr",
    "support_score",
    LABEL,
)
N_TOP_CORRELATIONS = 8


def _sum_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    return counts_df.groupBy("variable", *group_cols, "value").agg(
        *aliased_columns(n_rows="sum(n_rows)")
    )


def measure_counts(treatments_df: DataFrame) -> DataFrame:
    """Compute value counts of the six measures per label, imputing intake medians on the counts to save a pass."""
    counts_df = checkpointed(value_counts(treatments_df, MEASURES, by=[LABEL]))
    medians = compute_medians(
        _sum_counts(counts_df.filter(counts_df.variable.isin(*INTAKE_MEASURES)))
    )
    return _sum_counts(
        assign(counts_df, value=f"coalesce(value, {lookup('variable', medians)})"),
        LABEL,
    )


def rank_tests(counts_df: DataFrame) -> DataFrame:
    """Return one rank-sum test result per measure, even if the cohort is empty."""
    measures_df = create_small_table(
        counts_df.sparkSession, [(name,) for name in MEASURES], {"variable": "string"}
    )
    return rank_sum_test(
        counts_df.unionByName(measures_df, allowMissingColumns=True),
        ["variable"],
        LABEL,
    )


def box_plots(counts_df: DataFrame) -> DataFrame:
    """Compute box plot statistics per measure and label, with the overall 95th percentile as the upper axis limit."""
    p95_df = exact_quantiles(
        _sum_counts(counts_df), ["variable"], p95_overall=Decimal("0.95")
    )
    return box_summary(counts_df, ["variable", LABEL]).join(p95_df, "variable")


def correlations(treatments_df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    return pairwise_correlations(
        fill_with_medians(treatments_df, medians, INTAKE_MEASURES),
        CORRELATION_COLUMNS,
        medians,
    )


def top_dropout_correlations(
    matrix_df: DataFrame, k: int = N_TOP_CORRELATIONS
) -> DataFrame:
    label_correlations_df = matrix_df.filter(
        f"variable_b = {literal(LABEL)} AND variable_a <> variable_b AND r IS NOT NULL"
    )
    factors_df = label_correlations_df.select(
        *aliased_columns(
            variable="variable_a",
            r="r",
            direction="IF(r > 0, 'risk factor', 'protective')",
        )
    )
    return top_rows(factors_df, k, "abs(r)", ["variable"])


def _cohort_correlations(tables: Tables) -> DataFrame:
    treatments_df = staged(
        cohort_with_early_visits(tables).select(*CORRELATION_COLUMNS)
    )
    return correlations(
        treatments_df, compute_medians(value_counts(treatments_df, INTAKE_MEASURES))
    )


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether six continuous risk factors differ between dropouts and other closed treatments."""
    return rank_tests(
        measure_counts(cohort_with_early_visits(TableFolder(spark, data_dir)))
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of six continuous risk factors, per class."""
    return box_plots(
        measure_counts(cohort_with_early_visits(TableFolder(spark, data_dir)))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among eleven clinical and behavioural variables and the dropout label."""
    return _cohort_correlations(TableFolder(spark, data_dir))


def top_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight variables most correlated with dropout, labelling each as a risk or protective factor."""
    return top_dropout_correlations(_cohort_correlations(TableFolder(spark, data_dir)))
