"""Each patient's latest risk score from the prediction log."""

from pyspark.sql import DataFrame

from staycourse.domain import SCORE
from staycourse.operators.joins import DimensionTable
from staycourse.operators.rows import get_latest_per_key
from staycourse.plans.cohort import cohort
from staycourse.sources.tables import Tables

LOG_ORDER = ("prediction_date", "prediction_id")


def latest_scores(predictions_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each patient's latest dropout probability as `risk_score`, with `extra_cols` from that prediction."""
    valid_df = predictions_df.filter("patient_id IS NOT NULL")
    scores_df = valid_df.selectExpr(
        "patient_id", *LOG_ORDER, f"dropout_probability AS {SCORE}", *extra_cols
    )
    return get_latest_per_key(scores_df, ["patient_id"], LOG_ORDER).drop(*LOG_ORDER)


def scored_cohort(tables: Tables, keep_unscored: bool = False) -> DataFrame:
    """Join the cohort to each patient's latest logged score."""
    return cohort(
        tables,
        DimensionTable(
            latest_scores(tables["ml_predictions"]),
            "left" if keep_unscored else "inner",
        ),
    )
