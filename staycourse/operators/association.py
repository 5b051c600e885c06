"""Measures of association: the Mann-Whitney test and Pearson correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from staycourse.functions.distributions import two_sided_normal_tail
from staycourse.functions.sql import array, case_when, literal, aliased_columns
from staycourse.operators.running import running_totals

SIGNIFICANCE_MARKS = {0.001: "***", 0.01: "**", 0.05: "*"}


def rank_sum_test(
    counts_df: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Run a two-sided Mann-Whitney test of label 0 against label 1, using value counts per label.

    Uses the normal approximation with tie and continuity corrections. `u` is computed from running
    totals over the distinct values, which avoids pairwise comparisons. Null values are ignored.
    """
    label_counts_df = counts_df.groupBy(*group_cols, "value").agg(
        *aliased_columns(
            **{
                f"in_{label}": f"sum(IF({label_col} = {label} AND value IS NOT NULL, n_rows, 0))"
                for label in (0, 1)
            }
        )
    )
    sums_df = (
        running_totals(label_counts_df, group_cols, ["value"], ["in_1"])
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                n0="sum(in_0)",
                n1="sum(in_1)",
                u="sum(in_0 * (in_1_through - in_1 / 2))",
                ties="sum(pow(in_0 + in_1, 3) - (in_0 + in_1))",
                n_distinct="count(value)",
            )
        )
    )
    variance = "double(n0) * n1 / 12 * (n0 + n1 + 1 - try_divide(ties, double(n0 + n1) * (n0 + n1 - 1)))"
    return sums_df.select(
        *group_cols,
        "n0",
        "n1",
        "u",
        *aliased_columns(
            z=f"IF(n_distinct > 1, try_divide(abs(u - double(n0) * n1 / 2) - 0.5D, sqrt({variance})), NULL)",
            p_value=two_sided_normal_tail("z"),
            significance=case_when(
                {
                    f"p_value < {alpha}": mark
                    for alpha, mark in SIGNIFICANCE_MARKS.items()
                },
                "ns",
            ),
        ),
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], centres: Mapping[str, float]
) -> DataFrame:
    """Compute Pearson's `r` for every ordered pair of columns, using rows where both are non-null.

    A single scan sums products per null pattern; each pair then aggregates the patterns where both are non-null.
    `centres` holds typical values to subtract from columns that lie far from 0, for numerical stability.
    """
    indices = range(len(columns))
    centred_df = df.select(
        *aliased_columns(
            **{
                f"x{i}": f"double({name}) - {literal(centres.get(name, 0.0))}"
                for i, name in enumerate(columns)
            }
        ),
        *aliased_columns(counted="1L"),
    )
    # A zero-weight placeholder row ensures that empty input still produces the full matrix.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        *aliased_columns(counted="0L")
    )
    null_mask = " + ".join(f"IF(x{i} IS NULL, {2**i}L, 0L)" for i in indices)
    sums_df = (
        centred_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*aliased_columns(pattern=null_mask))
        .agg(
            *aliased_columns(
                n="sum(counted)",
                sums=array(f"sum(x{i})" for i in indices),
                lows=array(f"min(x{i})" for i in indices),
                highs=array(f"max(x{i})" for i in indices),
                products=array(
                    f"sum(x{i} * x{j})"
                    for i, j in combinations_with_replacement(indices, 2)
                ),
            )
        )
    )

    def aggregate_pair(agg_func: str, value: str) -> str:
        return f"{agg_func}(IF(sums[a] + sums[b] IS NULL, NULL, {value}))"

    def co_moment_expr(i: str, j: str) -> str:
        index = f"int({i} * ({2 * len(columns) - 1} - {i}) / 2) + {j}"
        correction = f"try_divide({aggregate_pair('sum', f'sums[{i}]')} * {aggregate_pair('sum', f'sums[{j}]')}, {aggregate_pair('sum', 'n')})"
        return f"{aggregate_pair('sum', f'products[{index}]')} - {correction}"

    column_names = array(map(literal, columns))
    pairs_df = sums_df.selectExpr("*", f"posexplode({column_names}) AS (a, variable_a)")
    pairs_df = pairs_df.selectExpr(
        "*", f"posexplode({column_names}) AS (b, variable_b)"
    )
    moments_df = pairs_df.groupBy("variable_a", "variable_b").agg(
        *aliased_columns(
            n_pairs=f"coalesce({aggregate_pair('sum', 'n')}, 0)",
            varies=" AND ".join(
                f"{aggregate_pair('min', f'lows[{i}]')} < {aggregate_pair('max', f'highs[{i}]')}"
                for i in "ab"
            ),
            aa=co_moment_expr("a", "a"),
            bb=co_moment_expr("b", "b"),
            ab=co_moment_expr("least(a, b)", "greatest(a, b)"),
        )
    )
    r = "IF(varies AND aa * bb > 0, greatest(-1D, least(1D, ab / sqrt(aa * bb))), NULL)"
    return moments_df.select(
        "variable_a", "variable_b", "n_pairs", *aliased_columns(r=r)
    )
