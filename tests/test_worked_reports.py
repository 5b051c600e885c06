"""Test audits and reports on a registry of six synthetic patients. All expected values were calculated by hand.

The cohort, with each patient's latest score, is:

    treatment  patient  region   age       km         outcome            score
    1          1        North    20        30         Defaulted          0.8
    2          1        North    20        30         Cured              0.8
    3          2        North    40        10         Died               0.5
    4          3        South    null->30  null->20   Defaulted          0.2
    5          4        Unknown  130       5          Treatment Completed 0.1
"""

import math
from decimal import Decimal

import pytest
from staycourse.plans import evidence, quality, worklists
from tests.support import (
    assert_same_rows,
    collect_by_key,
    write_input_tables,
    collect_records,
    make_records,
)


@pytest.fixture(scope="module")
def registry(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        patients=make_records(
            "patient_id registration_date age sex region distance_km hiv_status alcohol_use education_level",
            (
                1,
                "2023-01-15",
                20,
                "Male",
                "North",
                30,
                "Positive",
                "Heavy",
                "No Formal",
            ),
            (
                2,
                "2023-01-31",
                40,
                "Female",
                "North",
                10,
                "Negative",
                "None",
                "Tertiary",
            ),
            (3, "2024-05-01", None, "Female", "South", None, "Negative", None, "None"),
            (4, None, 130, "male", None, 5, None, "None", None),
            (
                5,
                "2024-06-01",
                120,
                "Male",
                "Central",
                20,
                "Negative",
                "None",
                "Tertiary",
            ),
            (6, "2024-06-01", 0, "Male", "x" * 51, 1, "Negative", "None", "Primary"),
        ),
        treatments=make_records(
            "treatment_id patient_id start_date regimen supporter outcome dropout_month",
            (1, 1, "2023-02-01", "BPaL", "None", "Defaulted", 2),
            (2, 1, "2023-11-01", "BPaL", "Family", "Cured", 4),
            (3, 2, "2023-03-31", "BPaL", "CHW", "Died", None),
            (4, 3, "2024-05-02", "bpal", None, "Defaulted", 5),
            (5, 4, None, "BPaL", None, "Treatment Completed", None),
            (6, 5, "2024-06-02", "BPaL", "CHW", "Still on Treatment", None),
            (7, 99, "2024-06-02", None, None, "Defaulted", 2),
        ),
        visits=make_records(
            "visit_id patient_id visit_date visit_month attendance adherence_score",
            (1, 1, "2023-03-01", 1, True, 100),
            (2, 1, "2023-04-01", 2, False, 101),
            (2, 1, "2023-04-01", 2, False, 101),
            (3, 2, "2023-05-01", 1, True, 0),
            (4, 98, "2023-05-01", 25, None, None),
            (4, 98, "2023-05-01", 25, None, None),
            (5, None, "2023-05-01", 24, True, None),
        ),
        lab_results=make_records(
            "result_id patient_id result_date test_month smear_result",
            (8, 1, "2023-02-01", 3, "+"),
        ),
        ml_predictions=make_records(
            "prediction_id patient_id prediction_date dropout_probability top_risk_factor",
            (9, 1, "2024-01-01", 0.3, "age"),
            (1, 1, "2024-02-01", 0.8, "distance"),
            (2, 2, "2024-02-01", 0.5, None),
            (3, 3, "2024-02-01", 0.2, "distance"),
            (4, 4, "2024-02-01", 0.1, "distance"),
            (5, 5, "2024-02-01", 0.4, "age"),
        ),
        record_requests=make_records(
            "request_id patient_id request_kind",
            *(
                (1, 2, "profile"),
                (2, 2, "profile"),
                (3, 3, "profile"),
                (4, 6, "profile"),
            ),
            *((5, 1, "erase"), (6, 99, "profile")),
        ),
        dashboard_filters=make_records(
            "filter_id regions age_min age_max start_years",
            (1, ["North", "North", None], None, 20, None),
            (2, None, 30, 40, [2023, 2024]),
            (3, [], None, None, None),
        ),
        cost_scenarios=make_records(
            "scenario_id cost_fn cost_fp cost_tp",
            (1, None, None, None),
            (2, 10, 100, 0),
        ),
    )


@pytest.fixture
def expect(spark, registry):
    """Return a helper that asserts a query's selected columns match the expected rows after an optional `where` filter."""

    def assert_query_rows(query, columns, *expected_rows, where="true"):
        actual = collect_records(
            query(spark, registry).filter(where).select(columns.split())
        )
        normalized = [
            {name: float(v) if isinstance(v, Decimal) else v for name, v in row.items()}
            for row in actual
        ]
        assert_same_rows(normalized, make_records(columns, *expected_rows))

    return assert_query_rows


def test_reports_patient_constraint_violations(expect):
    expect(
        quality.patient_constraint_check,
        "column_name rule n_violations first_id",
        ("registration_date", "required", 1, 4),
        ("age", "required", 1, 3),
        ("region", "required", 1, 4),
        ("age", "range", 1, 4),
        ("region", "length", 1, 6),
        ("sex", "listed", 1, 4),
        ("education_level", "listed", 1, 1),
        where="n_violations > 0 OR first_id IS NOT NULL",
    )


def test_reports_care_constraint_violations(expect):
    expect(
        quality.care_constraint_check,
        "table_name column_name rule n_violations first_id",
        ("treatments", "start_date", "required", 1, 5),
        ("treatments", "regimen", "required", 1, 7),
        ("treatments", "regimen", "listed", 1, 4),
        ("visits", "patient_id", "required", 1, 5),
        ("visits", "attendance", "required", 2, 4),
        ("visits", "visit_month", "range", 2, 4),
        ("visits", "adherence_score", "range", 2, 2),
        ("lab_results", "test_month", "listed", 1, 8),
        where="n_violations > 0",
    )


def test_duplicate_keys_orphan_rows_and_table_profile(expect):
    expect(
        quality.duplicate_keys,
        "table_name key_value n_rows",
        ("visits", 2, 2),
        ("visits", 4, 2),
    )
    expect(
        quality.orphan_rows,
        "table_name row_id patient_id n_copies",
        ("treatments", 7, 99, 1),
        ("visits", 4, 98, 2),
    )
    expect(
        quality.table_profile,
        "table_name n_rows n_columns n_integer n_decimal n_text n_boolean n_date n_timestamp",
        ("patients", 6, 18, 3, 1, 10, 2, 1, 1),
        ("treatments", 7, 11, 3, 0, 5, 0, 2, 1),
        ("visits", 7, 11, 4, 1, 2, 2, 1, 1),
        ("lab_results", 1, 10, 5, 0, 3, 0, 1, 1),
    )


def test_exemplar_cases_patient_profile_and_logged_risk_drivers(expect):
    expected_cases = ("true_positive", 1, 0.8), ("true_negative", 5, 0.1)
    expect(
        worklists.exemplar_cases, "case_name treatment_id risk_score", *expected_cases
    )
    expect(
        worklists.patient_profile,
        "patient_id age distance_km risk_score recommendation",
        *(
            (2, 40, 10.0, 0.5, "intervene"),
            (3, None, None, 0.2, "monitor"),
            (6, 0, 1.0, None, "monitor"),
        ),
    )
    expect(
        worklists.logged_risk_drivers,
        "risk_tier top_risk_factor n_patients share_pct avg_probability rank",
        ("HIGH", "distance", 1, 100.0, 0.8, 1),
        ("LOW", "distance", 2, 200 / 3, 0.15, 1),
        ("LOW", "age", 1, 100 / 3, 0.4, 2),
    )


def test_outcome_audit_matches_evidence_to_active_treatment(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        treatments=make_records(
            "treatment_id patient_id start_date outcome",
            *(
                (1, 1, "2023-01-01", "Cured"),
                (2, 1, "2024-01-01", "Treatment Failed"),
                (3, 1, "2024-01-01", "Cured"),
            ),
            *((4, 2, "2023-01-01", "Cured"), (5, 2, None, "Cured")),
        ),
        visits=make_records(
            "patient_id visit_date visit_month attendance",
            *(
                (1, "2023-01-01", 1, False),
                (1, "2023-12-31", 2, False),
                (1, "2024-02-01", 3, False),
            ),
            *((2, "2022-12-31", 1, False), (2, "2023-02-01", 2, False)),
            *((2, "2023-03-01", 3, False), (2, "2023-03-09", 3, True)),
        ),
        lab_results=make_records(
            "result_id patient_id result_date test_month smear_result culture_result",
            *(
                (1, 1, "2024-06-01", 5, "Negative", "Positive"),
                (2, 1, "2024-06-01", 5, None, "Negative"),
            ),
            *(
                (3, 2, "2023-03-01", 2, "+++", None),
                (4, 2, "2023-06-01", 6, "Negative", "Pending"),
            ),
            (5, 2, "2023-08-01", 8, None, "Contaminated"),
        ),
    )
    assert collect_by_key(
        evidence.outcome_evidence_audit(spark, input_dir),
        "treatment_id",
        *evidence.FLAGS,
        "finding",
    ) == {
        1: (True, False, False, "possible_dropout"),
        2: (False, False, False, "unconfirmed_failure"),
        3: (False, True, True, "possible_failure"),
        4: (False, False, True, None),
        5: (False, False, False, "unconfirmed_cure"),
    }
