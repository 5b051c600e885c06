"""Exact quantiles from value counts, and approximate quantiles from a sketch.

A value counts table has one row per group and distinct `value`, with its count in `n_rows`. Counts are
partially aggregated before the shuffle, so frequent values reduce the cost instead of causing skew.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from staycourse.functions.sql import (
    array,
    explode_structs,
    assign,
    literal,
    aliased_columns,
    named_struct,
)
from staycourse.operators.running import running_totals

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}

# Interpolated values are rounded to this many decimal places, so that the midpoint of 0.1 and 0.2 is 0.15.
INTERPOLATION_PLACES = 13

# Tolerance for floating-point error at the outlier fences, relative to the magnitude of the quartiles.
FENCE_TOLERANCE = 1e-12


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Count the values of several numeric columns, including nulls, per `variable` in a single pass."""
    unpivoted_values = explode_structs(
        named_struct(variable=literal(name), value=f"double({name})")
        for name in columns
    )
    long_df = df.select(*by, *aliased_columns(_weight=weight), unpivoted_values)
    return long_df.groupBy("variable", *by, "value").agg(
        *aliased_columns(n_rows="sum(_weight)")
    )


def quantile(q: Decimal) -> str:
    """Build a SQL aggregate over cumulative value counts for the value at zero-based position q * (n - 1)."""
    position = f"{q} * (n_rows_total - 1)"
    lower = f"min(IF(n_rows_through > floor({position}), value, NULL))"
    upper = f"min(IF(n_rows_through > ceil({position}), value, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * max(double({position} % 1))"
    return (
        f"IF({lower} = {upper}, {lower}, round({interpolated}, {INTERPOLATION_PLACES}))"
    )


def exact_quantiles(
    counts_df: DataFrame, group_cols: Sequence[str], **quantiles: Decimal
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, ignoring nulls and omitting all-null groups."""
    cumulative_df = running_totals(
        counts_df.filter("value IS NOT NULL"), group_cols, ["value"], ["n_rows"]
    )
    return cumulative_df.groupBy(*group_cols).agg(
        *aliased_columns(**{name: quantile(q) for name, q in quantiles.items()})
    )


def compute_medians(counts_df: DataFrame) -> dict[str, float]:
    """Return the exact median of each variable that has non-null values."""
    return dict(
        exact_quantiles(counts_df, ["variable"], median=QUARTILES["median"]).collect()
    )


def fill_with_medians(
    df: DataFrame, medians: dict[str, float], columns: Sequence[str]
) -> DataFrame:
    """Cast the columns to double and impute nulls with each column's median, if available."""
    return assign(
        df,
        **{
            name: f"coalesce(double({name}), {literal(medians.get(name))})"
            for name in columns
        },
    )


def box_summary(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per group, using 1.5 * IQR fences."""
    fence_offset = (
        f"1.5D * (q3 - q1) + {literal(FENCE_TOLERANCE)} * (abs(q1) + abs(q3))"
    )
    with_quartiles_df = counts_df.filter("value IS NOT NULL").join(
        exact_quantiles(counts_df, group_cols, **QUARTILES), list(group_cols)
    )
    flagged_df = assign(
        with_quartiles_df,
        inside=f"value BETWEEN q1 - ({fence_offset}) AND q3 + ({fence_offset})",
    )
    return flagged_df.groupBy(*group_cols).agg(
        *aliased_columns(
            n_values="sum(n_rows)",
            **{name: f"max({name})" for name in QUARTILES},
            whisker_low="min(IF(inside, value, NULL))",
            whisker_high="max(IF(inside, value, NULL))",
            n_outliers="sum(IF(inside, 0, n_rows))",
        )
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[Decimal], accuracy: int
) -> DataFrame:
    """Estimate quantiles in a single scan, one row per column and quantile. Rank error is at most n / `accuracy`."""
    probabilities = array(literal(float(q)) for q in quantiles)
    estimates_df = df.agg(
        *aliased_columns(**{f"{name}_n": f"count({name})" for name in columns}),
        *aliased_columns(
            **{
                f"{name}_at": f"percentile_approx(double({name}), {probabilities}, {accuracy})"
                for name in columns
            }
        ),
    )
    return estimates_df.select(
        explode_structs(
            named_struct(
                variable=literal(name),
                quantile=f"CAST({q} AS decimal(3,2))",
                n_values=f"{name}_n",
                estimate=f"{name}_at[{index}]",
            )
            for name in columns
            for index, q in enumerate(quantiles)
        )
    )
