"""Exploratory data analysis job that produces chart tables and a summary of key findings."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.concurrency import map_concurrently
from staycourse.domain import LABEL
from staycourse.functions.arithmetic import percent
from staycourse.functions.sql import literal, aliased_columns
from staycourse.jobs.preparation import PreparedDataset, prepare
from staycourse.plans import programme, risk_factors
from staycourse.plans.retention import retention_by_hiv_status
from staycourse.sources.tables import TableFolder, write_table, write_tables
from staycourse.sources.workspace import new_work_folder

CRITICAL_MONTHS = 4


def write_chart_tables(dataset: PreparedDataset, out_dir: str) -> dict[str, DataFrame]:
    """Write one table per chart and return the written tables. Each query scans only the columns it needs."""
    df = dataset.rows

    def write_rates() -> dict[str, DataFrame]:
        tables = {
            "outcome_distribution": programme.outcome_shares(df),
            "rate_by_category": programme.rates_by_level(df),
            "region_profile": programme.regional_profile(df),
            "dropout_timing": programme.dropouts_by_month(df),
            "retention_curves": retention_by_hiv_status(df),
        }
        return write_tables(tables, out_dir)

    def write_distributions() -> dict[str, DataFrame]:
        counts_df = risk_factors.measure_counts(df)
        tables = {
            "mann_whitney": risk_factors.rank_tests(counts_df),
            "box_stats": risk_factors.box_plots(counts_df),
        }
        return write_tables(tables, out_dir)

    def write_correlations() -> dict[str, DataFrame]:
        matrix_df = write_table(
            risk_factors.correlations(df, dataset.encoder.medians),
            out_dir,
            "correlation_matrix",
        )
        top_correlations_df = write_table(
            risk_factors.top_dropout_correlations(matrix_df),
            out_dir,
            "top_target_correlations",
        )
        return {
            "correlation_matrix": matrix_df,
            "top_target_correlations": top_correlations_df,
        }

    results = map_concurrently(
        df.sparkSession,
        lambda writer: writer(),
        [write_rates, write_distributions, write_correlations],
    )
    return {name: table for result in results for name, table in result.items()}


def summarize_findings(outcomes_df: DataFrame, timing_df: DataFrame) -> DataFrame:
    """Summarize dropout counts and timing in one row, using the written chart tables to stay consistent with them."""
    class_counts_df = outcomes_df.filter(f"variable = {literal(LABEL)}").selectExpr(
        "level", "n_rows AS in_class"
    )
    monthly_counts_df = timing_df.withColumnRenamed("n_dropouts", "in_month")
    return class_counts_df.unionByName(monthly_counts_df, allowMissingColumns=True).agg(
        *aliased_columns(
            n_rows="coalesce(sum(in_class), 0)",
            n_dropouts="coalesce(sum(IF(level = 'Dropout', in_class, 0)), 0)",
            dropout_pct=percent("n_dropouts", "n_rows"),
            n_timed="coalesce(sum(in_month), 0)",
            peak_month="min(IF(in_month IS NULL, NULL, struct(-in_month, dropout_month))).dropout_month",
            peak_dropouts="coalesce(max(in_month), 0)",
            month_50="min(IF(cumulative_pct >= 50, dropout_month, NULL))",
            month_80="min(IF(cumulative_pct >= 80, dropout_month, NULL))",
            first_four_months_pct=percent(
                f"sum(IF(dropout_month <= {CRITICAL_MONTHS}, in_month, 0))", "n_timed"
            ),
        )
    )


def exploratory_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the dataset, write the exploratory chart tables, and return the key findings."""
    out_dir = out_dir or new_work_folder(spark, "exploration")
    chart_tables = write_chart_tables(
        prepare(TableFolder(spark, data_dir), out_dir), out_dir
    )
    return summarize_findings(
        chart_tables["outcome_distribution"], chart_tables["dropout_timing"]
    )
