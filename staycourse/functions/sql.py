"""Helpers for building Spark SQL expression strings."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Format a Python constant as a SQL literal. Floats become doubles, and `Decimal`s stay exact."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a small list or dict to a single constant-folded literal, bypassing the SQL parser."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_in(column: str, values: Iterable[object]) -> str:
    return f"{column} IN ({', '.join(map(literal, values))})"


def flag(condition: str) -> str:
    """Build an indicator expression: 1 if the condition is true, 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_when(cases: Mapping[str, object], default: object = None) -> str:
    """Build a CASE expression that returns the literal for the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END" if cases else literal(default)


def lookup(column: str, table: Mapping[object, object], default: object = None) -> str:
    """Map a column through a lookup table; nulls and unmapped values get the default."""
    return case_when(
        {f"{column} = {literal(key)}": value for key, value in table.items()}, default
    )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def named_struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def explode_structs(structs: Iterable[str]) -> Column:
    """Build a generator column that explodes each input row into one row per struct."""
    return F.expr(f"inline({array(structs)})")


def over(
    partition_by: Iterable[str] = (), order: Iterable[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause for a window function."""
    clauses = {
        "PARTITION BY": ", ".join(partition_by),
        "ORDER BY": ", ".join(order),
        "ROWS": frame,
    }
    return (
        "OVER ("
        + " ".join(f"{keyword} {text}" for keyword, text in clauses.items() if text)
        + ")"
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`. An expression may reference earlier aliases."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def select_list(**expressions: str) -> str:
    """Build a SELECT list, the SQL string equivalent of `aliased_columns`."""
    return ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )


def assign(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
