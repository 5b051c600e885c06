"""Build the cohort used by most reports and all models: closed treatments of registered patients."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import CATEGORICAL_FEATURES, LABEL, LOW_ATTENDANCE_PCT
from staycourse.functions.clinical import (
    COURSE_FEATURES,
    ENROLLMENT_FEATURES,
    IS_CLOSED,
    RISK_CONDITIONS,
    coalesce_unknown,
)
from staycourse.functions.sql import assign, flag, select_list
from staycourse.operators.joins import (
    JoinOperand,
    DimensionTable,
    many_to_many_join_sql,
    join_by_key,
)
from staycourse.operators.quantiles import (
    fill_with_medians,
    compute_medians,
    value_counts,
)
from staycourse.plans.labs import BASELINE_TESTS, first_results
from staycourse.plans.visits import HISTORY_METRICS, early_visits
from staycourse.sources.schemas import REGISTRY_TABLES, content_columns
from staycourse.sources.tables import TableFolder, Tables
from staycourse.sources.workspace import staged

MASTER_CHECKPOINTS = {
    0: {
        "smear_baseline": "smear_result",
        "xray_baseline": "xray_result",
        "cd4_count": "cd4_count",
        "viral_load": "viral_load",
    },
    2: {"smear_month2": "smear_result"},
}
VIEW_CHECKPOINTS = {
    0: BASELINE_TESTS,
    2: {"smear_month2": "smear_result"},
    5: {"smear_month5": "smear_result"},
}
VIEW_COLUMNS = (
    "patient_id",
    "registration_date",
    "start_date AS treatment_start",
    "end_date AS treatment_end",
    "age",
    "sex",
    "region",
    "education_level",
    "employment_status",
    "distance_km",
    "household_contacts",
    "hiv_status",
    "diabetes",
    "alcohol_use",
    "smoking",
    "previous_tb",
    "tb_type",
    "drug_resistance",
    "regimen",
    "supporter",
    "dot_method",
    "outcome",
    "dropout_month",
    f"{COURSE_FEATURES[LABEL]} AS {LABEL}",
    "total_visits_scheduled",
    "visits_attended",
    "visits_missed",
    "attendance_rate_pct",
    "avg_adherence_score",
    "n_severe_side_effects",
    "n_social_worker_visits",
    "weight_gain_kg",
    *(name for tests in VIEW_CHECKPOINTS.values() for name in tests),
    "year(registration_date) - 1900L - age AS birth_year_approx",
    *(
        f"{ENROLLMENT_FEATURES[name]} AS {name}"
        for name in ("far_from_clinic", "hiv_positive")
    ),
    flag(f"attendance_rate_pct < {LOW_ATTENDANCE_PCT}") + " AS low_attendance_flag",
    "datediff(end_date, start_date) AS treatment_duration_days",
)


def join_patients(
    df: DataFrame, patients_df: DataFrame, *dimension_tables: DimensionTable
) -> DataFrame:
    """Inner join to registered patients on `patient_id`, along with any other per-patient dimension tables."""
    return join_by_key(
        df.drop("created_at"),
        "patient_id",
        DimensionTable(patients_df.drop("created_at"), "inner"),
        *dimension_tables,
    )


def closed_treatments(tables: Tables, *dimension_tables: DimensionTable) -> DataFrame:
    """Return one row per closed treatment of a registered patient, with raw values."""
    return join_patients(
        tables["treatments"].filter(IS_CLOSED), tables["patients"], *dimension_tables
    )


def with_derived_features(treatments_df: DataFrame) -> DataFrame:
    """Add the label, age band, risk flags, scores and calendar columns, computed before imputation."""
    return assign(treatments_df, **COURSE_FEATURES, **ENROLLMENT_FEATURES)


def cohort(tables: Tables, *dimension_tables: DimensionTable) -> DataFrame:
    """Return closed treatments with derived features. Spark prunes the columns a report doesn't use."""
    return with_derived_features(closed_treatments(tables, *dimension_tables))


def cohort_with_early_visits(tables: Tables) -> DataFrame:
    return cohort(tables, DimensionTable(early_visits(tables["visits"])))


def deduplicate_new_forms(tables: Tables) -> DataFrame:
    """Return the enrollment forms (people not yet in the cohort), deduplicated by `form_id`."""
    return tables["enrollment_forms"].dropDuplicates(["form_id"])


def fill_missing_categories(df: DataFrame) -> DataFrame:
    """Fill nulls in categorical features with 'Unknown'."""
    return assign(
        df,
        **{
            name: coalesce_unknown(name)
            for name in CATEGORICAL_FEATURES
            if name in df.columns
        },
    )


def stage_and_impute(
    treatments_df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Impute nulls across the full cohort: 'Unknown' for categorical features, the median for `numeric_cols`.

    The input is staged so that computing medians doesn't rerun upstream joins. Pass only the columns needed.
    """
    staged_df = staged(fill_missing_categories(treatments_df))
    return fill_with_medians(
        staged_df, compute_medians(value_counts(staged_df, numeric_cols)), numeric_cols
    )


def merged_records(tables: Tables) -> DataFrame:
    """Join each closed treatment to its patient, early visit metrics and first lab results (41 columns).

    Visits and labs are reduced to one row per patient first, so all joins share one partitioning.
    """
    visits_dim = DimensionTable(early_visits(tables["visits"]))
    labs_dim = DimensionTable(first_results(tables["lab_results"], MASTER_CHECKPOINTS))
    merged_df = closed_treatments(tables, visits_dim, labs_dim)
    patient_cols = content_columns("patients")
    return merged_df.selectExpr(
        *patient_cols, *(name for name in merged_df.columns if name not in patient_cols)
    )


def analytics_sql(spark: SparkSession, table_refs: Mapping[str, str]) -> str:
    """Build the SQL joining each closed treatment to its full visit history and lab checkpoints (43 columns).

    `table_refs` maps each table name to its SQL reference. Retests are not deduplicated, so a treatment
    appears once per combination of its patient's results.
    """
    lab_queries = (
        f"""SELECT patient_id, result_id AS lab_{month}, {select_list(**tests)}
        FROM {table_refs["lab_results"]} WHERE test_month = {month}"""
        for month, tests in VIEW_CHECKPOINTS.items()
    )
    operands = [
        JoinOperand(
            f"SELECT * FROM {table_refs['treatments']} WHERE {IS_CLOSED}",
            "INNER",
            "treatment_id",
        ),
        JoinOperand(
            f"SELECT * EXCEPT (created_at) FROM {table_refs['patients']}", "INNER"
        ),
        JoinOperand(
            f"SELECT patient_id, {select_list(**HISTORY_METRICS)} FROM {table_refs['visits']} GROUP BY patient_id"
        ),
        *(
            JoinOperand(query, row_id=f"lab_{month}")
            for month, query in zip(VIEW_CHECKPOINTS, lab_queries)
        ),
    ]
    join_sql = many_to_many_join_sql(
        "patient_id", operands, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return f"SELECT {', '.join(VIEW_COLUMNS)} FROM ({join_sql})"


def analytics_view(tables: Tables) -> DataFrame:
    """Run the `analytics_sql` query against the registry DataFrames."""
    spark = tables["patients"].sparkSession
    placeholders = {name: f"{{{name}}}" for name in REGISTRY_TABLES}
    return spark.sql(
        analytics_sql(spark, placeholders),
        **{name: tables[name] for name in REGISTRY_TABLES},
    )


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each closed treatment to patient attributes, the first two months of visits and first lab results."""
    return merged_records(TableFolder(spark, data_dir))


def patient_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closed treatment with patient attributes, full-history visit metrics and lab checkpoints.

    `birth_year_approx` is expressed in years since 1900.
    """
    return analytics_view(TableFolder(spark, data_dir))


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each closed treatment's label, age band, risk flags, planned duration and calendar columns."""
    return cohort(TableFolder(spark, data_dir)).selectExpr(
        "treatment_id",
        "patient_id",
        LABEL,
        "age_group",
        *RISK_CONDITIONS,
        "expected_months",
        "days_on_treatment",
        "start_year",
        "start_quarter",
    )


def access_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access barrier and social support scores for each closed treatment."""
    cohort_df = cohort(TableFolder(spark, data_dir))
    return cohort_df.select(
        "treatment_id", "patient_id", "accessibility_score", "support_score"
    )
