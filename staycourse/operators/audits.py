"""Generic column validation rules and data quality checks."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from staycourse.functions.arithmetic import rounded_percent
from staycourse.functions.sql import (
    explode_structs,
    assign,
    literal,
    aliased_columns,
    is_in,
    named_struct,
)

# Spark types grouped by family for table profiling.
TYPE_FAMILIES = {
    "integer": ("byte", "short", "integer", "long"),
    "decimal": ("decimal", "float", "double"),
    "text": ("string",),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp": ("timestamp", "timestamp_ntz"),
}


class Rule(NamedTuple):
    """A validation rule for one column. `broken` is a SQL predicate that is true for violating rows."""

    column: str
    kind: str
    broken: str


def required(*columns: str) -> list[Rule]:
    """Build a not-null rule for each column. All other rule kinds allow nulls."""
    return [Rule(column, "required", f"{column} IS NULL") for column in columns]


def in_range(column: str, low: int, high: int) -> Rule:
    return Rule(column, "range", f"{column} NOT BETWEEN {low} AND {high}")


def max_length(column: str, code_points: int) -> Rule:
    return Rule(column, "length", f"length({column}) > {code_points}")


def listed(column: str, *allowed_values: object) -> Rule:
    return Rule(column, "listed", f"NOT ({is_in(column, allowed_values)})")


def violated_rules_expr(rules: Sequence[Rule]) -> str:
    """Build a SQL expression listing the rules a row violates, e.g. 'age: range', or null if there are none."""
    violation_exprs = (
        f"IF({rule.broken}, {literal(f'{rule.column}: {rule.kind}')}, NULL)"
        for rule in rules
    )
    return f"nullif(concat_ws('; ', {', '.join(violation_exprs)}), '')"


def rule_violations(df: DataFrame, key_col: str, rules: Sequence[Rule]) -> DataFrame:
    """Return the violation count and minimum violating key for each rule in a single scan."""
    agg_exprs = {
        f"rule_{index}": named_struct(
            column_name=literal(rule.column),
            rule=literal(rule.kind),
            n_violations=f"count_if({rule.broken})",
            first_id=f"min(IF({rule.broken}, {key_col}, NULL))",
        )
        for index, rule in enumerate(rules)
    }
    return df.agg(*aliased_columns(**agg_exprs)).select(explode_structs(agg_exprs))


def find_invalid_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return null or duplicate key values with their row counts."""
    counts_df = df.groupBy(*aliased_columns(key_value=key_col)).agg(
        *aliased_columns(n_rows="count(*)")
    )
    return counts_df.filter("n_rows > 1 OR key_value IS NULL")


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and percentage (to one decimal place) in a single scan."""
    counts_df = df.agg(
        *aliased_columns(
            _rows="count(*)", **{name: f"count({name})" for name in columns}
        )
    )
    null_counts = explode_structs(
        named_struct(column_name=literal(name), n_missing=f"_rows - {name}")
        for name in columns
    )
    null_pct = rounded_percent("n_missing", "_rows", 1, half_even=True)
    return assign(counts_df.select("_rows", null_counts), missing_pct=null_pct).drop(
        "_rows"
    )


def summarize_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, column count and number of columns per type family."""
    type_counts = Counter(field.dataType.typeName() for field in df.schema)
    family_counts = {
        f"n_{family}": str(sum(type_counts[name] for name in names))
        for family, names in TYPE_FAMILIES.items()
    }
    return df.agg(
        *aliased_columns(
            n_rows="count(*)", n_columns=str(len(df.columns)), **family_counts
        )
    )
