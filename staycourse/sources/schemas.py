"""Schemas of the input tables. The first column of each table is its primary key."""

from collections.abc import Mapping

SCHEMAS = {
    "patients": {
        "patient_id": "bigint",
        "registration_date": "date",
        "age": "int",
        "sex": "string",
        "region": "string",
        "district": "string",
        "education_level": "string",
        "employment_status": "string",
        "hiv_status": "string",
        "diabetes": "boolean",
        "alcohol_use": "string",
        "smoking": "string",
        "distance_km": "decimal(6,2)",
        "household_contacts": "int",
        "previous_tb": "boolean",
        "tb_type": "string",
        "drug_resistance": "string",
        "created_at": "timestamp_ntz",
    },
    "treatments": {
        "treatment_id": "bigint",
        "patient_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "regimen": "string",
        "treatment_center": "string",
        "supporter": "string",
        "dot_method": "string",
        "outcome": "string",
        "dropout_month": "int",
        "created_at": "timestamp_ntz",
    },
    "visits": {
        "visit_id": "bigint",
        "patient_id": "bigint",
        "visit_date": "date",
        "visit_month": "int",
        "attendance": "boolean",
        "reason_absence": "string",
        "weight_kg": "decimal(5,2)",
        "adherence_score": "int",
        "side_effects": "string",
        "social_worker_visit": "boolean",
        "created_at": "timestamp_ntz",
    },
    "lab_results": {
        "result_id": "bigint",
        "patient_id": "bigint",
        "result_date": "date",
        "test_month": "int",
        "smear_result": "string",
        "culture_result": "string",
        "xray_result": "string",
        "cd4_count": "int",
        "viral_load": "int",
        "created_at": "timestamp_ntz",
    },
    "ml_predictions": {
        "prediction_id": "bigint",
        "patient_id": "bigint",
        "prediction_date": "date",
        "dropout_probability": "decimal(6,4)",
        "top_risk_factor": "string",
        "created_at": "timestamp_ntz",
    },
    "treatment_updates": {
        "update_id": "bigint",
        "treatment_id": "bigint",
        "patient_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "regimen": "string",
        "treatment_center": "string",
        "supporter": "string",
        "dot_method": "string",
        "outcome": "string",
        "dropout_month": "int",
        "recorded_at": "timestamp_ntz",
    },
    "enrollment_forms": {
        "form_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "age": "int",
        "sex": "string",
        "region": "string",
        "education_level": "string",
        "employment_status": "string",
        "hiv_status": "string",
        "diabetes": "boolean",
        "alcohol_use": "string",
        "smoking": "string",
        "distance_km": "decimal(6,2)",
        "household_contacts": "int",
        "previous_tb": "boolean",
        "tb_type": "string",
        "drug_resistance": "string",
        "regimen": "string",
        "supporter": "string",
        "dot_method": "string",
        "visits_attended": "int",
        "visits_scheduled": "int",
    },
    "patient_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "record_requests": {
        "request_id": "bigint",
        "patient_id": "bigint",
        "request_kind": "string",
        "requested_at": "timestamp_ntz",
    },
    "dashboard_filters": {
        "filter_id": "bigint",
        "filter_name": "string",
        "regions": "array<string>",
        "age_min": "int",
        "age_max": "int",
        "hiv_statuses": "array<string>",
        "start_years": "array<int>",
    },
    "cost_scenarios": {
        "scenario_id": "bigint",
        "setting_name": "string",
        "cost_fn": "int",
        "cost_fp": "int",
        "cost_tp": "int",
    },
}

CARE_TABLES = ("treatments", "visits", "lab_results")
REGISTRY_TABLES = ("patients", *CARE_TABLES)
PATIENT_LINKED_TABLES = (*CARE_TABLES, "ml_predictions")

# Default SQL expressions for columns missing from the source. Explicit nulls are preserved.
COLUMN_DEFAULTS = {
    "diabetes": "false",
    "previous_tb": "false",
    "social_worker_visit": "false",
    "household_contacts": "0",
    "prediction_date": "current_date()",
    "created_at": "localtimestamp()",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_primary_key(table: str) -> str:
    return next(iter(SCHEMAS[table]))


def content_columns(table: str) -> dict[str, str]:
    """Return the table's columns and types, excluding the audit timestamp."""
    return {
        name: data_type
        for name, data_type in SCHEMAS[table].items()
        if name != "created_at"
    }


def default_value(column: str, data_type: str) -> str:
    return f"CAST({COLUMN_DEFAULTS.get(column, 'NULL')} AS {data_type})"
