"""Running totals over a global sort order, used for ranks, quantiles and ROC curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import assign, aliased_columns, over
from staycourse.sources.workspace import checkpointed

UNBOUNDED_PRECEDING = "UNBOUNDED PRECEDING"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add `<col>_through` (inclusive running total) and `<col>_total` per group for each of `sum_cols`.

    `order_by` must be unique within a group, so aggregate ties first. Multi-partition input is
    range-partitioned so that a single group can be distributed across the cluster.
    """
    df = checkpointed(df)
    sort_exprs = [f"{name} DESC" if descending else name for name in order_by]
    if df.rdd.getNumPartitions() <= 1:
        return assign(
            df,
            **{
                f"{name}_through": f"sum({name}) {over(group_cols, sort_exprs, UNBOUNDED_PRECEDING)}"
                for name in sum_cols
            },
            **{f"{name}_total": f"sum({name}) {over(group_cols)}" for name in sum_cols},
        )
    partitioned_df = df.repartitionByRange(
        *group_cols, *(F.desc(name) if descending else name for name in order_by)
    )
    # Range boundaries come from random sampling, so checkpoint the slices before they are read twice.
    sliced_df = checkpointed(assign(partitioned_df, _range="spark_partition_id()"))
    return running_totals_by_slice(
        sliced_df, group_cols, "_range", sort_exprs, sum_cols
    ).drop("_range")


def running_totals_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_col: str,
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    few_slices: bool = False,
) -> DataFrame:
    """Compute `running_totals` for input whose `slice_col` is non-decreasing when sorted by `order_by`.

    Each slice is summed independently, then offset by the total of the preceding slices. Set
    `few_slices` if there are known to be few enough groups and slices to broadcast their totals.
    """
    keys = [*group_cols, slice_col]
    slice_totals_df = df.groupBy(*keys).agg(
        *aliased_columns(**{name: f"sum({name})" for name in sum_cols})
    )
    offsets_df = slice_totals_df.select(
        *aliased_columns(**{f"_of_{key}": key for key in keys}),
        *aliased_columns(
            **{
                f"_before_{name}": f"sum({name}) {over(group_cols, [slice_col], UNBOUNDED_PRECEDING)} - {name}"
                for name in sum_cols
            }
        ),
        *aliased_columns(
            **{f"{name}_total": f"sum({name}) {over(group_cols)}" for name in sum_cols}
        ),
    )
    local_totals_df = assign(
        df,
        **{
            f"_within_{name}": f"sum({name}) {over(keys, order_by, UNBOUNDED_PRECEDING)}"
            for name in sum_cols
        },
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _of_{key}" for key in keys))
    return local_totals_df.join(
        F.broadcast(offsets_df) if few_slices else offsets_df, join_condition
    ).select(
        *df.columns,
        *aliased_columns(
            **{
                f"{name}_through": f"_before_{name} + _within_{name}"
                for name in sum_cols
            }
        ),
        *(f"{name}_total" for name in sum_cols),
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group, ascending by the `order_by` expressions. Scales to groups of any size."""
    sort_keys = {
        f"_order_{index}": expression for index, expression in enumerate(order_by)
    }
    cumulative_df = running_totals(
        assign(df, _one="1L", **sort_keys), group_cols, list(sort_keys), ["_one"]
    )
    return cumulative_df.select(
        *df.columns, *aliased_columns(**{output_col: "int(_one_through)"})
    )
