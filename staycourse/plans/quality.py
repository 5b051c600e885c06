"""Data quality rules and audits for the raw registry tables."""

from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.functions.sql import assign, flag, aliased_columns, over
from staycourse.operators.audits import (
    in_range,
    listed,
    max_length,
    missing_counts,
    required,
    rule_violations,
    summarize_shape,
    find_invalid_keys,
)
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.operators.quantiles import QUARTILES, approx_quantiles
from staycourse.operators.rows import union_all
from staycourse.plans.cohort import cohort, merged_records
from staycourse.sources.schemas import (
    CARE_TABLES,
    PATIENT_LINKED_TABLES,
    REGISTRY_TABLES,
    get_primary_key,
)
from staycourse.sources.tables import TableFolder, Tables

# Validation rules for each registry table. 'None' is a string literal, not a null.
RULES = {
    "patients": [
        *required("registration_date", "age", "sex", "region"),
        in_range("age", 0, 120),
        max_length("region", 50),
        max_length("district", 100),
        listed("sex", "Male", "Female"),
        listed("education_level", "None", "Primary", "Secondary", "Tertiary"),
        listed(
            "employment_status",
            "Employed",
            "Unemployed",
            "Informal",
            "Student",
            "Retired",
        ),
        listed("hiv_status", "Positive", "Negative", "Unknown"),
        listed("alcohol_use", "None", "Occasional", "Heavy"),
        listed("smoking", "Never", "Former", "Current"),
        listed("tb_type", "Pulmonary", "Extrapulmonary", "Both"),
        listed("drug_resistance", "Sensitive", "MDR", "XDR", "Unknown"),
    ],
    "treatments": [
        *required("patient_id", "start_date", "regimen"),
        max_length("treatment_center", 100),
        listed(
            "regimen",
            "2HRZE/4HR",
            "2HRZE/4HR3",
            "HRZE/HRE",
            "BPaL",
            "BDQ/DLM/LZD",
            "Other",
        ),
        listed("supporter", "Family", "CHW", "Clinic", "None"),
        listed("dot_method", "In-person", "Video DOT", "Self-administered"),
        listed(
            "outcome",
            "Cured",
            "Treatment Completed",
            "Defaulted",
            "Treatment Failed",
            "Died",
            "Transferred Out",
            "Still on Treatment",
        ),
    ],
    "visits": [
        *required("patient_id", "visit_date", "visit_month", "attendance"),
        in_range("visit_month", 1, 24),
        in_range("adherence_score", 0, 100),
        max_length("reason_absence", 100),
        listed("side_effects", "None", "Mild", "Moderate", "Severe"),
    ],
    "lab_results": [
        *required("patient_id", "result_date"),
        listed("test_month", 0, 2, 5, 6, 8),
        listed("smear_result", "Negative", "+", "++", "+++"),
        listed("culture_result", "Negative", "Positive", "Contaminated", "Pending"),
        listed("xray_result", "Improved", "Stable", "Worsened", "Not done"),
    ],
}

INTAKE_FIELDS = (
    "distance_km",
    "household_contacts",
    "alcohol_use",
    "education_level",
    "accessibility_score",
)

MEASURES = {
    "patients": ("age", "distance_km", "household_contacts"),
    "visits": ("weight_kg", "adherence_score"),
    "lab_results": ("cd4_count", "viral_load"),
}
MEASURE_QUANTILES = (*QUARTILES.values(), Decimal("0.95"))
SKETCH_ACCURACY = 2_500


def union_table_reports(
    table_names: Iterable[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the per-table reports, adding `table_name` as the first column."""
    return union_all(
        build_report(name).select(F.lit(name).alias("table_name"), "*")
        for name in table_names
    )


def find_violations(tables: Tables, table_name: str) -> DataFrame:
    return rule_violations(
        tables[table_name], get_primary_key(table_name), RULES[table_name]
    )


def find_orphan_records(tables: Tables) -> DataFrame:
    """Return rows that reference an unregistered patient, using a single anti-join for all tables."""
    references_df = union_table_reports(
        PATIENT_LINKED_TABLES,
        lambda name: tables[name].select(
            *aliased_columns(row_id=get_primary_key(name)), "patient_id"
        ),
    )
    patients_dim = DimensionTable(tables["patients"].select("patient_id"), "left_anti")
    orphans_df = join_by_key(
        references_df.filter("patient_id IS NOT NULL"), "patient_id", patients_dim
    )
    return orphans_df.groupBy("table_name", "row_id", "patient_id").agg(
        *aliased_columns(n_copies="count(*)")
    )


def rank_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Rank the columns that contain nulls by descending null count."""
    null_counts_df = missing_counts(df, df.columns).filter("n_missing > 0")
    return assign(
        null_counts_df,
        rank=f"row_number() {over(order=['n_missing DESC', 'column_name'])}",
    )


def intake_null_flags(treatments_df: DataFrame) -> DataFrame:
    null_flags = {f"{name}_missing": flag(f"{name} IS NULL") for name in INTAKE_FIELDS}
    return treatments_df.select(
        "treatment_id",
        "patient_id",
        *aliased_columns(**null_flags, n_missing=" + ".join(null_flags)),
    )


def intake_null_rates(treatments_df: DataFrame) -> DataFrame:
    return missing_counts(treatments_df, INTAKE_FIELDS)


def patient_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in the patients table."""
    return find_violations(TableFolder(spark, data_dir), "patients")


def care_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in the treatments, visits and lab results tables."""
    tables = TableFolder(spark, data_dir)
    return union_table_reports(CARE_TABLES, lambda name: find_violations(tables, name))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the registry and the prediction log."""
    tables = TableFolder(spark, data_dir)
    return union_table_reports(
        ("patients", *PATIENT_LINKED_TABLES),
        lambda name: find_invalid_keys(tables[name], get_primary_key(name)),
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the treatments, visits, lab results and predictions that reference unregistered patients."""
    return find_orphan_records(TableFolder(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and the stored column types of each raw table."""
    tables = TableFolder(spark, data_dir)
    return union_table_reports(
        REGISTRY_TABLES, lambda name: summarize_shape(tables.as_stored(name))
    )


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit missing values in the merged table before imputation, ranking columns by descending null count."""
    return rank_columns_with_nulls(merged_records(TableFolder(spark, data_dir)))


def missing_intake_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and percentage for each of the five intake fields."""
    return intake_null_rates(cohort(TableFolder(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and 95th percentiles of patient, visit and lab measures, within 0.1% rank error."""
    tables = TableFolder(spark, data_dir)
    return union_all(
        approx_quantiles(tables[name], columns, MEASURE_QUANTILES, SKETCH_ACCURACY)
        for name, columns in MEASURES.items()
    )
