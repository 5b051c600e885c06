"""Validate recorded outcomes, the source of model labels, against each course's visits and lab results."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.functions.sql import assign, case_when, aliased_columns, is_in, over
from staycourse.sources.tables import TableFolder, Tables

# From this month on, a positive result indicates treatment failure.
LATE_TEST_MONTH = 5
IS_POSITIVE = f"({is_in('smear_result', ('+', '++', '+++'))} OR culture_result = 'Positive') IS TRUE"
HAS_NEGATIVE = "smear_result = 'Negative' OR culture_result = 'Negative'"

_IS_FAVORABLE_OUTCOME = is_in(
    "outcome", ("Cured", "Treatment Completed", "Still on Treatment")
)
FINDINGS = {
    f"{_IS_FAVORABLE_OUTCOME} AND interrupted": "possible_dropout",
    f"{_IS_FAVORABLE_OUTCOME} AND late_positive": "possible_failure",
    "outcome = 'Cured' AND NOT final_negative": "unconfirmed_cure",
    "outcome = 'Treatment Failed' AND NOT late_positive": "unconfirmed_failure",
}
FLAGS = ("interrupted", "late_positive", "final_negative")


def daily_records(tables: Tables) -> DataFrame:
    """Aggregate course starts, attended and missed months, and late lab results by patient and day.

    This limits skew: even a catch-all patient ID is reduced to at most one row per calendar day.
    """
    starts_df = tables["treatments"].selectExpr(
        "patient_id", "start_date AS day", "treatment_id"
    )
    visits_df = tables["visits"].selectExpr(
        "patient_id", "visit_date AS day", "1L * visit_month AS month", "attendance"
    )
    conclusive_df = tables["lab_results"].filter(
        f"test_month >= {LATE_TEST_MONTH} AND ({IS_POSITIVE} OR {HAS_NEGATIVE})"
    )
    labs_df = conclusive_df.selectExpr(
        "patient_id", "result_date AS day", "result_id", f"{IS_POSITIVE} AS positive"
    )
    events_df = starts_df.unionByName(visits_df, allowMissingColumns=True).unionByName(
        labs_df, allowMissingColumns=True
    )
    by_patient_day = events_df.filter(
        "patient_id IS NOT NULL AND day IS NOT NULL"
    ).groupBy("patient_id", "day")
    return by_patient_day.agg(
        *aliased_columns(
            started="max(treatment_id)",
            attended="collect_set(IF(attendance, month, NULL))",
            absent="collect_set(IF(NOT attendance, month, NULL))",
            any_positive="max(positive)",
            last_positive="max_by(positive, result_id)",
        )
    )


def course_evidence(tables: Tables) -> DataFrame:
    """Compute `FLAGS` for each course with records, assigning each record to the latest course started by its date."""
    current_course_expr = (
        f"last(started, true) {over(['patient_id'], ['day'], 'UNBOUNDED PRECEDING')}"
    )
    assigned_df = assign(
        daily_records(tables), treatment_id=current_course_expr
    ).filter("treatment_id IS NOT NULL")
    courses_df = assigned_df.groupBy("patient_id", "treatment_id").agg(
        *aliased_columns(
            missed="array_except(flatten(collect_set(absent)), flatten(collect_set(attended)))",
            late_positive="max(any_positive)",
            final_negative="NOT max_by(last_positive, IF(last_positive IS NULL, NULL, day))",
        )
    )
    has_consecutive_misses = (
        "arrays_overlap(missed, transform(missed, month -> month + 1))"
    )
    return assign(courses_df, interrupted=has_consecutive_misses).select(
        "treatment_id", *FLAGS
    )


def outcome_evidence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each course's recorded outcome against the programme's definitions of dropout, failure and cure."""
    tables = TableFolder(spark, data_dir)
    outcomes_df = tables["treatments"].select("treatment_id", "patient_id", "outcome")
    flagged_df = outcomes_df.join(
        course_evidence(tables), "treatment_id", "left"
    ).fillna(False, FLAGS)
    return assign(flagged_df, finding=case_when(FINDINGS))
