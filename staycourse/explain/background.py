"""Binned background distribution of each feature, from which the explainer draws its samples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import ENCODED_FEATURES, MODEL_FEATURES
from staycourse.functions.sql import (
    assign,
    typed_literal,
    flag,
    literal,
    aliased_columns,
    is_in,
)
from staycourse.modeling.dataset import feature_matrix
from staycourse.operators.quantiles import QUARTILES, exact_quantiles
from staycourse.sources.workspace import checkpointed


@dataclass(frozen=True)
class Background:
    """Bin edges and bin statistics for every feature.

    `cuts` maps each feature, in vector order, to its distinct quartiles, or to None for a categorical
    feature, which has one bin per code. `bins` describes each non-empty bin; `n_rows` is the total row count.
    """

    cuts: dict[str, list[float] | None]
    n_rows: int
    bins: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, feature_order: Sequence[str] = MODEL_FEATURES
    ) -> "Background":
        """Compute value counts of the `features` array column in one pass, then derive the bins from them."""
        values_df = df.selectExpr("posexplode(features) AS (position, value)")
        counts_df = values_df.groupBy("position", "value").agg(
            *aliased_columns(n_rows="count(*)")
        )
        counts_df = checkpointed(
            counts_df.withColumn(
                "feature",
                typed_literal(feature_order, "array<string>")[counts_df.position],
            )
        )
        numeric_counts_df = counts_df.filter(
            f"NOT {is_in('feature', ENCODED_FEATURES)}"
        )
        quartiles = exact_quantiles(
            numeric_counts_df, ["feature"], **QUARTILES
        ).collect()
        quartile_edges = {name: sorted(set(values)) for name, *values in quartiles}
        bin_edges = {
            name: None if name in ENCODED_FEATURES else quartile_edges.get(name, [])
            for name in feature_order
        }
        n_rows = (
            counts_df.filter("position = 0")
            .selectExpr("coalesce(sum(n_rows), 0)")
            .first()[0]
        )
        return cls(bin_edges, n_rows, _describe_bins(counts_df, bin_edges, n_rows))

    def bin_of(self, feature: str, value: str) -> str:
        """Build a SQL expression for a value's bin index. A value equal to a bin edge falls in the lower bin."""
        bin_edges = self.cuts[feature]
        if bin_edges is None:
            return f"int({value})"
        return (
            " + ".join(flag(f"{value} > {literal(edge)}") for edge in bin_edges) or "0"
        )

    def conditions(self) -> dict[str, list[str]]:
        """Return the bin labels, such as 'age <= 27.00', for each feature that has bin edges."""
        bin_labels = {}
        for feature, bin_edges in self.cuts.items():
            if bin_edges:
                edge_labels = [_format_bin_edge(edge) for edge in bin_edges]
                inner_labels = [
                    f"{low} < {feature} <= {high}"
                    for low, high in zip(edge_labels, edge_labels[1:])
                ]
                bin_labels[feature] = [
                    f"{feature} <= {edge_labels[0]}",
                    *inner_labels,
                    f"{feature} > {edge_labels[-1]}",
                ]
        return bin_labels


def _format_bin_edge(edge: float) -> str:
    """Format a bin edge with two decimals, or up to eight if needed to keep the printed condition accurate."""
    integer_part, fractional_part = f"{edge:.8f}".split(".")
    return f"{integer_part}.{fractional_part.rstrip('0'):0<2}"


def _describe_bins(
    counts_df: DataFrame, bin_edges: dict[str, list[float] | None], n_total: int
) -> DataFrame:
    def weighted_mean_expr(value: str) -> str:
        """Build a count-weighted mean. Decimal sums are order-independent, so samples don't depend on file layout."""
        return f"double(sum(CAST({value} * n_rows / {n_total}L AS decimal(38,18)))) * {n_total}L / sum(n_rows)"

    binned_df = assign(
        counts_df.withColumn(
            "cuts",
            typed_literal(bin_edges, "map<string,array<double>>")[counts_df.feature],
        ),
        bin="IF(cuts IS NULL, int(value), size(filter(cuts, cut -> cut < value)))",
    )
    # Shift values by one of the bin's edges to keep the variance numerically stable.
    binned_df = assign(
        binned_df,
        opens="get(cuts, bin - 1)",
        closes="get(cuts, bin)",
        shifted="value - coalesce(opens, closes)",
    )
    bins_df = binned_df.groupBy("feature", "bin", "opens", "closes").agg(
        *aliased_columns(
            n="sum(n_rows)",
            lowest="min(value)",
            highest="max(value)",
            average=weighted_mean_expr("value"),
            variance=f"{weighted_mean_expr('shifted * shifted')} - pow({weighted_mean_expr('shifted')}, 2)",
        )
    )
    stat_exprs = {
        "mean": "IF(lowest = highest, lowest, average)",
        "std": "IF(lowest = highest, 0D, sqrt(greatest(variance, 0D)))",
        "lower_bound": "coalesce(opens, lowest)",
        "upper_bound": "coalesce(closes, highest)",
    }
    return bins_df.select(
        "feature",
        "bin",
        *aliased_columns(
            kind="IF(variance IS NULL, 'categorical', 'binned')",
            n_rows="n",
            frequency=f"try_divide(n, {n_total}L)",
        ),
        *aliased_columns(
            **{
                name: f"IF(kind = 'binned', {expr}, NULL)"
                for name, expr in stat_exprs.items()
            }
        ),
    )


def explainer_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binned distribution of each model feature over the cohort."""
    return Background.fit(feature_matrix(spark, data_dir)).bins
