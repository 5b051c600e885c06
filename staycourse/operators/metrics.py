"""Binary classification metrics for a score against a 0/1 label.

Most functions take score counts: one row per group and distinct `score`, with its counts of
`positives` and `negatives`. Scores are not binned, so the results are exact.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from staycourse.functions.arithmetic import ratio_or_zero
from staycourse.functions.distributions import chi_square_tail
from staycourse.functions.sql import (
    explode_structs,
    assign,
    literal,
    aliased_columns,
    named_struct,
)
from staycourse.operators.running import running_totals

DECISION_THRESHOLD = Decimal("0.5")
N_DECILES = 10

# Added to the denominators in `threshold_metrics` so that an empty class yields 0.
EPSILON = 1e-9


def score_counts(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    scored_df = df.filter(f"{score_col} IS NOT NULL")
    return scored_df.groupBy(*group_cols, *aliased_columns(score=score_col)).agg(
        *aliased_columns(
            positives=f"count_if({label_col} = 1)",
            negatives=f"count_if({label_col} = 0)",
        )
    )


def regroup_score_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Re-aggregate score counts by `group_cols`."""
    return counts_df.groupBy(*group_cols, "score").agg(
        *aliased_columns(positives="sum(positives)", negatives="sum(negatives)")
    )


def _cumulative_tp_fp(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    cumulative_df = running_totals(
        counts_df, group_cols, ["score"], ["positives", "negatives"], descending=True
    )
    return cumulative_df.withColumnsRenamed(
        {"positives_through": "tp", "negatives_through": "fp"}
    )


def roc_curve(counts_df: DataFrame) -> DataFrame:
    """Compute the ROC curve: the origin plus one point per distinct score, numbered by descending score."""
    cumulative_df = running_totals(
        assign(counts_df, point="1L"),
        [],
        ["score"],
        ["point", "positives", "negatives"],
        True,
    )
    points_df = cumulative_df.select(
        *aliased_columns(
            point_no="point_through",
            threshold="score",
            tp="positives_through",
            fp="negatives_through",
            tpr="try_divide(tp, positives_total)",
            fpr="try_divide(fp, negatives_total)",
        )
    )
    origin_df = cumulative_df.agg(
        *aliased_columns(point_no="0L", tp="0L", fp="0L"),
        *aliased_columns(
            tpr="try_divide(0, sum(positives))", fpr="try_divide(0, sum(negatives))"
        ),
    )
    return points_df.unionByName(origin_df, allowMissingColumns=True)


def precision_recall_curve(counts_df: DataFrame) -> DataFrame:
    """Compute precision and recall at each distinct score. `prevalence` is the precision of a random classifier."""
    return _cumulative_tp_fp(counts_df).select(
        *aliased_columns(
            threshold="score",
            n_flagged="tp + fp",
            tp="tp",
            precision="tp / (tp + fp)",
            recall="try_divide(tp, positives_total)",
            prevalence="positives_total / (positives_total + negatives_total)",
        )
    )


def ranking_metrics(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, ROC AUC (ties count as 0.5) and step-wise average precision per group."""
    sums_df = (
        _cumulative_tp_fp(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                n_positives="sum(positives)",
                n_negatives="sum(negatives)",
                ordered_pairs="sum(negatives * (tp - positives / 2))",
                precisions="sum(positives * (tp / (tp + fp)))",
            )
        )
    )
    return assign(
        sums_df,
        roc_auc="try_divide(ordered_pairs, double(n_positives) * n_negatives)",
        average_precision="try_divide(precisions, n_positives)",
    ).drop("ordered_pairs", "precisions")


def _confusion_cells(predicted_positive: str) -> dict[str, str]:
    tp, fp = (
        f"coalesce(sum(IF({predicted_positive}, {count_col}, 0)), 0)"
        for count_col in ("positives", "negatives")
    )
    positives, negatives = (
        f"coalesce(sum({count_col}), 0)" for count_col in ("positives", "negatives")
    )
    return {
        "tp": tp,
        "fp": fp,
        "fn": f"{positives} - {tp}",
        "tn": f"{negatives} - {fp}",
    }


def class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Build SQL expressions for one class's precision, recall and F1. Undefined metrics evaluate to 0."""
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `tp`, `fp`, `fn` and `tn`, treating scores above 0.5 as positive predictions."""
    return counts_df.groupBy(*group_cols).agg(
        *aliased_columns(**_confusion_cells(f"score > {DECISION_THRESHOLD}"))
    )


def class_report(
    counts_df: DataFrame, negative_name: str, positive_name: str
) -> DataFrame:
    """Build a classification report with one row per class, plus macro and support-weighted averages."""
    negative_metrics = class_metrics("tn", "fn", "fp")
    positive_metrics = class_metrics("tp", "fp", "fn")
    total_support = "tp + fp + fn + tn"
    macro_avg = {
        name: f"({negative_metrics[name]} + {positive_metrics[name]}) / 2"
        for name in positive_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            f"{negative_metrics[name]} * (tn + fp) + {positive_metrics[name]} * (fn + tp)",
            total_support,
        )
        for name in positive_metrics
    }

    def build_row(
        name: str,
        predicted_negative: str,
        predicted_positive: str,
        metrics: dict[str, str],
    ) -> str:
        return named_struct(
            row_name=literal(name),
            support=f"{predicted_negative} + {predicted_positive}",
            **{
                f"predicted_{negative_name.lower()}": predicted_negative,
                f"predicted_{positive_name.lower()}": predicted_positive,
            },
            **metrics,
            accuracy=ratio_or_zero("tp + tn", total_support),
        )

    report_rows = [
        build_row(negative_name, "tn", "fp", negative_metrics),
        build_row(positive_name, "fn", "tp", positive_metrics),
        build_row("macro avg", "tn + fn", "fp + tp", macro_avg),
        build_row("weighted avg", "tn + fn", "fp + tp", weighted_avg),
    ]
    return confusion_matrix(counts_df).select(explode_structs(report_rows))


def threshold_metrics(counts_df: DataFrame, thresholds: Sequence[Decimal]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each threshold (inclusive) in a single pass."""
    agg_exprs = {
        f"at_{index}": named_struct(
            threshold=f"CAST({t} AS decimal(3,2))", **_confusion_cells(f"score >= {t}")
        )
        for index, t in enumerate(thresholds)
    }
    return (
        counts_df.agg(*aliased_columns(**agg_exprs))
        .select(explode_structs(agg_exprs))
        .select(
            "*",
            *aliased_columns(
                n_flagged="tp + fp",
                precision=f"tp / (tp + fp + {literal(EPSILON)})",
                recall=f"tp / (tp + fn + {literal(EPSILON)})",
                f1=f"2 * precision * recall / (precision + recall + {literal(EPSILON)})",
            ),
        )
    )


def calibration_table(counts_df: DataFrame) -> DataFrame:
    """Compute observed and expected positives per score decile, the Hosmer-Lemeshow test and the Brier score.

    Deciles are assigned by the fraction of strictly lower scores, so tied scores share a decile.
    """
    cumulative_df = running_totals(
        assign(counts_df, n="positives + negatives"), [], ["score"], ["n"]
    )
    deciles_df = cumulative_df.groupBy(
        *aliased_columns(decile=f"int(1 + {N_DECILES} * (n_through - n) DIV n_total)")
    ).agg(
        *aliased_columns(
            n_rows="sum(n)",
            observed="sum(positives)",
            expected="double(sum(score * n))",
            squared_error="sum(positives * pow(1 - score, 2) + negatives * pow(score, 2))",
        )
    )
    variance = "expected * (1 - expected / n_rows)"
    hl_terms_df = assign(
        deciles_df,
        hl_term=f"IF({variance} > 0, pow(observed - expected, 2) / ({variance}), NULL)",
    )
    calibration_df = assign(
        hl_terms_df,
        hl_statistic="coalesce(sum(hl_term) OVER (), 0D)",
        degrees_of_freedom="count(hl_term) OVER () - 2",
        brier_score="sum(squared_error) OVER () / sum(n_rows) OVER ()",
    )
    p_value = aliased_columns(
        p_value=chi_square_tail("hl_statistic", "degrees_of_freedom", N_DECILES - 2)
    )
    return calibration_df.select(
        "decile",
        "n_rows",
        "observed",
        "expected",
        "hl_term",
        "hl_statistic",
        *p_value,
        "brier_score",
    )
