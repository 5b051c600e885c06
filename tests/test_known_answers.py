"""Known-answer tests using a registry of seven synthetic patients with hand-calculated results."""

import pytest

from staycourse.domain import MODEL_FEATURES
from staycourse.modeling import dataset
from staycourse.plans import (
    cohort,
    quality,
    retention,
    visits,
)
from tests.support import (
    collect_by_key,
    write_input_tables,
    collect_records,
    read_stored_rows,
    make_records,
)


@pytest.fixture(scope="module")
def registry(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("registry"),
        patients=make_records(
            "patient_id age region distance_km hiv_status",
            (1, 25, "North", 20, "Positive"),
            (2, 26, "North", 40, "Negative"),
            (3, 65, "South", 40.5, "Positive"),
            (4, 66, "North", None, "Unknown"),
            (5, 40, "South", 10, "Negative"),
            (6, 30, "East", 5, "Negative"),
            (7, 50, "West", 1, "Negative"),
        ),
        treatments=make_records(
            "treatment_id patient_id supporter dot_method regimen outcome dropout_month",
            (1, 1, "CHW", "In-person", "2HRZE/4HR", "Defaulted", 2),
            (2, 2, "None", "Self-administered", "HRZE/HRE", "Cured", None),
            (3, 3, "Clinic", "Video DOT", "BPaL", "Died", None),
            (4, 4, "Family", "In-person", "Other", "Treatment Completed", None),
            (5, 5, None, None, "BDQ/DLM/LZD", "Defaulted", 7),
            (6, 6, "Family", "In-person", "2HRZE/4HR", "Transferred Out", None),
        ),
        visits=make_records(
            "visit_id patient_id visit_month attendance weight_kg adherence_score",
            (1, 1, 1, True, 55, 70),
            (2, 1, 2, False, None, 30),
            (3, 2, 2, True, 60, 80),
            (4, 2, 1, True, 62, 90),
            (5, 2, 3, False, None, 40),
        ),
        lab_results=make_records(
            "result_id patient_id test_month smear_result",
            (9, 2, 2, "+"),
            (8, 2, 2, None),
        ),
        enrollment_forms=make_records(
            "form_id region distance_km visits_attended visits_scheduled",
            (1, "Norte", 20.5, 5, 8),
            (1, "Norte", 20.5, 5, 8),
            (2, "South", 20, 0, 0),
        ),
    )


def test_features_are_derived_from_raw_values(spark, registry):
    derived_df = cohort.derived_features(spark, registry)
    features = collect_by_key(
        derived_df, "patient_id", "age_group", "far_from_clinic", "very_far"
    )
    assert features == {
        1: ("<25", 0, 0),
        2: ("25-35", 1, 0),
        3: ("50-65", 1, 1),
        4: (">65", 0, 0),
        5: ("35-50", 0, 0),
    }
    scores = collect_by_key(
        cohort.access_scores(spark, registry),
        "patient_id",
        "accessibility_score",
        "support_score",
    )
    assert scores == {1: (14, 5), 2: (88.4, 0), 3: (52.65, 1), 4: (None, 4), 5: (15, 0)}


def test_imputation_runs_after_feature_derivation(spark, registry):
    vectors = collect_by_key(
        dataset.feature_matrix(spark, registry), "patient_id", "features"
    )
    imputed = dict(zip(MODEL_FEATURES, vectors[4], strict=True))
    assert (
        imputed["distance_km"],
        imputed["accessibility_score"],
        imputed["far_from_clinic"],
    ) == (30, 33.825, 0)
    assert [vectors[patient_id][-1] for patient_id in range(1, 6)] == [3, 0, 2, 4, 1]


def test_unseen_categories_are_encoded_as_zero(spark, registry):
    forms = collect_by_key(
        dataset.encode_new_patients(spark, registry), "form_id", "region_enc", "unseen"
    )
    assert forms == {
        1: (0, ["region", "regimen", "age_group"]),
        2: (1, ["regimen", "age_group"]),
    }


def test_deaths_are_censored_at_planned_treatment_duration(spark, registry):
    curve_df = retention.retention_curves(spark, registry).filter("stratum = 'all'")
    assert collect_by_key(curve_df, "month", "survival") == pytest.approx(
        {0: 1, 2: 0.8, 7: 0.6}
    )


def test_master_table_uses_early_visits_and_first_lab_results(spark, registry):
    master_df = cohort.master_table(spark, registry)
    rows = collect_by_key(
        master_df,
        "patient_id",
        "attendance_rate_pct",
        "avg_adherence",
        "weight_gain_kg",
        "smear_month2",
    )
    assert len(master_df.columns) == 41
    assert (rows[1], rows[2], rows[3]) == (
        (50, 50, 0, None),
        (100, 85, -2, None),
        (None, None, None, None),
    )


def test_patient_analytics_uses_all_visits_and_lab_results(spark, registry):
    analytics_df = cohort.patient_analytics(spark, registry)
    retest_rows = collect_by_key(
        analytics_df.filter("patient_id = 2"),
        "smear_month2",
        "attendance_rate_pct",
        "weight_gain_kg",
    )
    assert (analytics_df.count(), len(analytics_df.columns)) == (6, 43)
    assert retest_rows == {"+": (66.67, 2), None: (66.67, 2)}


def test_missed_visit_runs_end_at_any_non_missed_month(spark, tmp_path):
    attendance = [
        (1, False),
        (2, False),
        (2, None),
        (3, False),
        (3, True),
        (4, False),
        (6, False),
        (7, False),
        (8, None),
    ]
    rows = make_records(
        "visit_id patient_id visit_month attendance",
        *((i, 1, *visit) for i, visit in enumerate(attendance))
    )
    assert tuple(
        visits.missed_visit_runs(
            spark, write_input_tables(tmp_path, visits=rows)
        ).first()
    ) == (1, 5, 2, 1, True)


def test_approximate_quantiles_are_within_rank_error(spark, medium_dir):
    tables = {name: read_stored_rows(medium_dir, name) for name in quality.MEASURES}
    sorted_values = {
        column: sorted(
            float(row[column]) for row in tables[name] if row[column] is not None
        )
        for name, columns in quality.MEASURES.items()
        for column in columns
    }
    estimates = collect_records(quality.approx_feature_quantiles(spark, medium_dir))
    assert len(estimates) == 28
    for row in estimates:
        values = sorted_values[row["variable"]]
        q = float(row["quantile"])
        assert row["n_values"] == len(values)
        lower_bound = values[int((q - 0.001) * len(values)) - 1]
        upper_bound = values[int((q + 0.001) * len(values)) + 1]
        assert lower_bound <= row["estimate"] <= upper_bound
