"""Per-patient visit summaries.

The catch-all patient ID used for unidentified visitors is a skewed key. Each summary starts with an
aggregate, so map-side partial aggregation reduces that key's rows before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import EARLY_VISIT_MONTHS, INTERRUPTION_MONTHS
from staycourse.functions.arithmetic import rounded_percent
from staycourse.functions.clinical import HAS_SERIOUS_SIDE_EFFECTS
from staycourse.functions.sql import assign, flag, aliased_columns, over
from staycourse.sources.tables import TableFolder

MONTHS_PER_MASK = 32

HISTORY_METRICS = {
    "total_visits_scheduled": "count(*)",
    "visits_attended": "count_if(attendance)",
    "visits_missed": "count_if(NOT attendance)",
    "attendance_rate_pct": rounded_percent(
        "visits_attended", "total_visits_scheduled", 2
    ),
    "had_any_absence": flag("visits_missed > 0"),
    "avg_adherence_score": "avg(adherence_score)",
    "n_severe_side_effects": f"count_if({HAS_SERIOUS_SIDE_EFFECTS})",
    "n_social_worker_visits": "count_if(social_worker_visit)",
    "min_weight": "min(weight_kg)",
    "max_weight": "max(weight_kg)",
    "weight_gain_kg": "max_weight - min_weight",
}


def visit_history(visits_df: DataFrame) -> DataFrame:
    """Aggregate attendance, adherence, side effects, social support and weight range over all visits per patient."""
    return (
        visits_df.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(*aliased_columns(**HISTORY_METRICS))
    )


def early_visits(visits_df: DataFrame, n_months: int = EARLY_VISIT_MONTHS) -> DataFrame:
    """Aggregate each patient's first `n_months`, before most dropouts occur. Weight gain is last minus first weight."""
    weight_struct = (
        "IF(weight_kg IS NULL, NULL, struct(visit_month, visit_id, weight_kg))"
    )
    by_patient = visits_df.filter(
        f"patient_id IS NOT NULL AND visit_month <= {n_months}"
    ).groupBy("patient_id")
    return by_patient.agg(
        *aliased_columns(
            visits_in_window="count(*)",
            visits_attended="count_if(attendance)",
            avg_adherence="avg(adherence_score)",
            n_severe_side_effects=f"count_if({HAS_SERIOUS_SIDE_EFFECTS})",
            n_social_worker="count_if(social_worker_visit)",
            weight_start=f"min({weight_struct}).weight_kg",
            weight_end=f"max({weight_struct}).weight_kg",
            visits_missed="visits_in_window - visits_attended",
            attendance_rate_pct=rounded_percent(
                "visits_attended", "visits_in_window", 2, half_even=True
            ),
            weight_gain_kg="weight_end - weight_start",
        )
    )


def longest_missed_runs(visits_df: DataFrame) -> DataFrame:
    """Find each patient's longest run of consecutive months with a missed visit and no attended visit.

    Visits are first aggregated into bitmasks with one bit per patient and month. Only missed months are
    exploded back into rows, so each window partition stays small regardless of the number of visits.
    """
    valid_df = visits_df.filter("patient_id IS NOT NULL AND visit_month IS NOT NULL")
    month_bit = f"shiftleft(1L, pmod(visit_month, {MONTHS_PER_MASK}))"
    bitmasks_df = valid_df.groupBy(
        "patient_id",
        *aliased_columns(
            base=f"bigint(visit_month) - pmod(visit_month, {MONTHS_PER_MASK})"
        ),
    ).agg(
        *aliased_columns(
            missed=f"bit_or(IF(NOT attendance, {month_bit}, 0)) & ~bit_or(IF(attendance, {month_bit}, 0))"
        )
    )
    set_bits = "filter(sequence(0, length(bin(missed)) - 1), place -> getbit(missed, place) = 1)"
    missed_months_df = assign(
        bitmasks_df, place=f"explode_outer({set_bits})"
    ).selectExpr("patient_id", "base + place AS month")
    patient_window = over(["patient_id"], ["month"])
    run_starts_df = assign(
        missed_months_df,
        opening=f"IF(lag(month) {patient_window} = month - 1, NULL, month)",
    )
    runs_df = assign(
        run_starts_df,
        run_length=f"coalesce(month - max(opening) {patient_window} + 1, 0)",
    )
    runs_with_max_df = assign(
        runs_df, longest=f"max(run_length) {over(['patient_id'])}"
    )
    return runs_with_max_df.groupBy("patient_id").agg(
        *aliased_columns(
            n_missed_months="int(count(month))",
            longest_run="int(max(run_length))",
            run_start_month="int(min(IF(run_length = longest, month - run_length + 1, NULL)))",
            interrupted=f"longest_run >= {INTERRUPTION_MONTHS}",
        )
    )


def visit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each patient's full visit history."""
    return visit_history(TableFolder(spark, data_dir)["visits"])


def early_visit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the first two months of visits for every patient, including those still on treatment."""
    return early_visits(TableFolder(spark, data_dir)["visits"])


def missed_visit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients who missed two or more consecutive treatment months."""
    return longest_missed_runs(TableFolder(spark, data_dir)["visits"])
