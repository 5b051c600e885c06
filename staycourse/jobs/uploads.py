"""Parse patient CSV files uploaded by clinics, using each file's header to map its columns."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.functions import text
from staycourse.functions.sql import array, assign, case_when, literal, aliased_columns
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.sources.schemas import content_columns, default_value
from staycourse.sources.tables import TableFolder, write_tables
from staycourse.sources.workspace import new_work_folder, staged

PATIENT_COLUMNS = content_columns("patients")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line, field count, and 1-based position of each patient column (0 if absent)."""
    headers = assign(
        lines.filter("line_no = 1"), names=text.split_csv_line("line_text")
    )
    positions = f"transform({array(map(literal, PATIENT_COLUMNS))}, name -> int(array_position(names, name)))"
    return headers.select(
        "file_name",
        *aliased_columns(
            header="line_text", n_fields="array_size(names)", places=positions
        ),
    )


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Return each non-empty, non-header line with its `status` and, if that is 'ok', its typed patient columns.

    'malformed' means a missing header, invalid quoting or the wrong number of fields. 'bad_value' means a
    field that fails to parse or a missing patient id. Headers are joined onto the lines without
    repartitioning by file, so one very large file doesn't end up in a single task.
    """
    with_header = join_by_key(
        lines.filter("line_no <> 1 AND line_text <> ''"),
        "file_name",
        DimensionTable(_parse_headers(lines)),
    )
    with_fields = assign(
        with_header.filter("NOT (line_text <=> header)"),
        fields=text.split_csv_line("line_text"),
    )
    defaults = array(
        f"string({default_value(name, dtype)})"
        for name, dtype in PATIENT_COLUMNS.items()
    )
    field_value = "nullif(nullif(get(fields, place - 1), ''), 'NaN')"
    ordered_fields = f"zip_with(places, {defaults}, (place, fallback) -> IF(place = 0, fallback, {field_value}))"
    raw_values = {
        name: f"texts[{position}]" for position, name in enumerate(PATIENT_COLUMNS)
    }
    cast_values = {
        name: text.strict_cast(raw_values[name], dtype)
        for name, dtype in PATIENT_COLUMNS.items()
    }
    typed = assign(assign(with_fields, texts=ordered_fields), **cast_values)
    cast_failures = (
        f"{raw_values[name]} IS NOT NULL AND {name} IS NULL"
        for name, dtype in PATIENT_COLUMNS.items()
        if dtype != "string"
    )
    error_cases = {
        "(array_size(fields) = n_fields) IS NOT TRUE": "malformed",
        " OR ".join(["patient_id IS NULL", *cast_failures]): "bad_value",
    }
    return assign(typed, status=case_when(error_cases, "ok")).select(
        *("file_name", "line_no", "line_text", "status"),
        *aliased_columns(
            **{name: f"IF(status = 'ok', {name}, NULL)" for name in PATIENT_COLUMNS}
        ),
    )


def patient_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded patient files into typed rows, and quarantine the lines that don't parse."""
    parsed = staged(parse_uploads(TableFolder(spark, data_dir)["patient_csv_lines"]))
    outputs = {
        "uploaded_patients": parsed.filter("status = 'ok'").drop("line_text", "status"),
        "quarantine/uploaded_lines": parsed.filter("status <> 'ok'").drop(
            *PATIENT_COLUMNS
        ),
    }
    write_tables(outputs, out_dir or new_work_folder(spark, "uploads"))
    return parsed.drop("line_text")
