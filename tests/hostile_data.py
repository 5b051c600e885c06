"""Generate synthetic adversarial test data by corrupting a copy of the sample tables."""

import random
from decimal import Decimal
from pathlib import Path

from staycourse.sources.schemas import SCHEMAS, get_primary_key
from tests.support import arrow_table, append_input_file, read_stored_rows

HOT_PATIENT_ID = 1
NON_NULLABLE_COLUMNS = {
    "dropout_probability",
    "prediction_date",
    "recorded_at",
    "treatment_id",
    "line_no",
    "line_text",
}
TABLES_ALLOWING_DUPLICATES = (
    "visits",
    "lab_results",
    "treatment_updates",
    "enrollment_forms",
)
SKEWED_TABLES = ("treatments", "visits", "ml_predictions", "treatment_updates")

EDGE_CASE_VALUES = {
    "string": [
        *("", " ", "None", "Unknown", "NaN", "north", "Nörth "),
        *("*", "=North", "it's", 'a "b",\\', "😀", "～", "x" * 101),
    ],
    "int": [-(2**31), -1, 0, 1, 25, 26, 120, 121, 999, 2**31 - 1],
    "decimal(5,2)": [Decimal("-999.99"), Decimal("0.00"), Decimal("999.99")],
    "decimal(6,2)": [
        Decimal(text)
        for text in ("-9999.99", "-0.01", "0.00", "20.00", "20.50", "21.50", "9999.99")
    ],
    "decimal(6,4)": [
        Decimal(text) for text in ("0", "0.1", "0.2", "0.3", "0.5", "0.7", "0.85", "1")
    ],
}


def write_adversarial_copy(source_dir: str, folder: Path) -> str:
    """Copy the sample tables, injecting nulls, edge-case values, duplicates and key skew.

    In skewed tables, about a third of the rows belong to one patient. Rows are shuffled across files.
    """
    rng = random.Random(7)
    for name, columns in SCHEMAS.items():
        rows = read_stored_rows(source_dir, name)
        if name in TABLES_ALLOWING_DUPLICATES:
            # Rows with the same ID must stay identical, so deduplicate now and add duplicates after corruption.
            rows = list({row[get_primary_key(name)]: row for row in rows}.values())
        for row in rows if name != "patient_csv_lines" else []:
            for column, data_type in columns.items():
                draw = rng.random()
                if column == get_primary_key(name):
                    continue
                if draw < 0.06 and column not in NON_NULLABLE_COLUMNS:
                    row[column] = None
                elif draw < 0.12 and data_type in EDGE_CASE_VALUES:
                    row[column] = rng.choice(EDGE_CASE_VALUES[data_type])
                elif draw > 2 / 3 and column == "patient_id" and name in SKEWED_TABLES:
                    row[column] = HOT_PATIENT_ID
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        for part in range(3):
            append_input_file(folder, name, arrow_table(name, rows[part::3]))
    return str(folder)
