"""Batch job that refreshes the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.plans import saved_filters
from staycourse.plans.programme import regional_sums, rows_to_profile
from staycourse.sources.tables import TableFolder, write_tables
from staycourse.sources.workspace import new_work_folder, releasing_stages, staged

DIMENSION_COLUMNS = (
    *saved_filters.FILTERED_COLUMNS,
    "outcome",
    "dropout_month",
    "age_group",
    "sex",
)


def write_dashboard_tables(
    cohort_df: DataFrame, filters_df: DataFrame, out_dir: str
) -> DataFrame:
    """Write all chart tables for all filters from one pass over the imputed cohort, and return the KPIs."""
    aggregated_df = regional_sums(cohort_df, DIMENSION_COLUMNS)
    filtered_df = staged(saved_filters.kept_by_filters(aggregated_df, filters_df))
    tables = {
        "filter_kpis": saved_filters.filter_indicators(filtered_df, filters_df),
        "filter_outcomes_by_region": saved_filters.outcomes_by_region(filtered_df),
        "filter_yearly_trend": saved_filters.yearly_trend(filtered_df),
        "filter_dropout_months": saved_filters.dropout_months(filtered_df),
        "filter_region_summary": saved_filters.regional_summary(filtered_df),
        "filter_demographic_rates": saved_filters.demographic_rates(filtered_df),
    }
    return write_tables(tables, out_dir)["filter_kpis"]


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and write programme KPIs and chart tables for every saved filter."""
    tables = TableFolder(spark, data_dir)
    out_dir = out_dir or new_work_folder(spark, "dashboard")
    with releasing_stages(spark):
        return write_dashboard_tables(
            rows_to_profile(tables, DIMENSION_COLUMNS),
            tables["dashboard_filters"],
            out_dir,
        )
