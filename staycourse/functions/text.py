"""SQL expressions for parsing and formatting strings."""

from staycourse.functions.sql import literal

# One RFC 4180 CSV field. Possessive quantifiers keep matching linear on very long lines.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
CSV_LINE = f"{CSV_FIELD}(?:,{CSV_FIELD})*+"

BOOLEAN_PATTERN = r"(?i)true|false"
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
# Allow a trailing .0: spreadsheets and DataFrames export integers as 3.0 when the column has missing values.
INTEGER_PATTERN = r"-?\d+(?:\.0)?"


def regex_fullmatch(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    return f"{text} RLIKE " + literal(rf"\A(?:{pattern})\z")


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted fields; null if the quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(f',({CSV_FIELD})')}, 1)"
    )
    unquoted_field = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {regex_fullmatch(line, CSV_LINE)} THEN transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted_field}, field))
    END"""


def strict_cast(text: str, data_type: str) -> str:
    """Cast a string to `data_type`, returning null for invalid values.

    This is stricter than a plain cast, which would trim whitespace, truncate decimals and parse 'y' as true.
    """
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        integer_part = f"substring_index({text}, '.', 1)"
        return f"IF({regex_fullmatch(text, INTEGER_PATTERN)}, try_cast({integer_part} AS {data_type}), NULL)"
    if data_type.startswith("decimal"):
        precision, scale = map(
            int, data_type.removeprefix("decimal").strip("()").split(",")
        )
        pattern = rf"-?\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?"
    else:
        pattern = {"boolean": BOOLEAN_PATTERN, "date": DATE_PATTERN}.get(
            data_type, ".+"
        )
    return (
        f"IF({regex_fullmatch(text, pattern)}, try_cast({text} AS {data_type}), NULL)"
    )


def truncate_text(text: str, width: int) -> str:
    return f"IF(length({text}) > {width}, concat(left({text}, {width}), '...'), {text})"


def format_patient_id(patient_id: str) -> str:
    """Format a patient id for display on health worker lists. Long ids are never truncated."""
    return f"format_string('PAT_%04d', {patient_id})"
