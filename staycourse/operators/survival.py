"""Kaplan-Meier curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycourse.functions.sql import (
    explode_structs,
    assign,
    aliased_columns,
    over,
    named_struct,
)


def kaplan_meier(exits_df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Estimate one survival curve per stratum: step 0 at survival 1, then one step per month with events.

    `exits_df` holds, per integer `month`, the number of subjects leaving the risk set (`n_rows`) and
    how many of them had the event (`n_events`). The rest are censored and count as at risk in that
    month. Window functions run over one row per month, regardless of the number of subjects.
    """
    monthly_df = exits_df.groupBy(*strata, "month").agg(
        *aliased_columns(n_rows="sum(n_rows)", n_events="sum(n_events)")
    )
    curve_df = assign(
        monthly_df,
        n_at_risk=f"sum(n_rows) {over(strata, ['month DESC'])}",
        step=f"int(count_if(n_events > 0) {over(strata, ['month'])})",
        is_first=f"row_number() {over(strata, ['month'])} = 1",
    ).withColumn(
        "survival",
        F.product(F.expr("1 - n_events / n_at_risk")).over(
            Window.partitionBy(*strata).orderBy("month")
        ),
    )
    initial_step = named_struct(
        step="0",
        month="0",
        n_at_risk="n_at_risk",
        n_events="0L",
        survival="1D",
        shown="is_first",
    )
    event_step = named_struct(
        **{
            name: name
            for name in ("step", "month", "n_at_risk", "n_events", "survival")
        },
        shown="n_events > 0",
    )
    return (
        curve_df.select(*strata, explode_structs([initial_step, event_step]))
        .filter("shown")
        .drop("shown")
    )
