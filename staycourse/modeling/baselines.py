"""Untuned baseline models: random forest, gradient boosting and logistic regression."""

import math
from dataclasses import replace
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from staycourse.concurrency import map_concurrently
from staycourse.domain import LABEL, PLANNING_THRESHOLD, SCORE
from staycourse.explain.background import Background
from staycourse.functions.sql import assign, flag, aliased_columns
from staycourse.modeling.dataset import select_enrollment_features
from staycourse.modeling.encoder import FeatureEncoder, with_feature_array
from staycourse.modeling.learners import (
    Forest,
    EstimatorFactory,
    boosted_trees,
    fit_classifier,
    scaled_logistic,
    repartition_for_scoring,
    get_ensemble_weights,
    with_scores,
)
from staycourse.modeling.risk_model import RiskModel, load_threshold
from staycourse.modeling.training import MAX_TRAINING_ROWS, Experiment
from staycourse.operators.metrics import DECISION_THRESHOLD
from staycourse.operators.rows import top_rows
from staycourse.plans.cohort import cohort
from staycourse.sources.tables import TableFolder, Tables, create_small_table
from staycourse.sources.workspace import new_work_folder, releasing_stages, staged

N_TOP_FEATURES = 20
TERM_COLUMNS = {
    "term": "string",
    "mean": "double",
    "std": "double",
    "coefficient": "double",
    "odds_ratio": "double",
}


def train(
    experiment: Experiment,
    learner: EstimatorFactory = Forest(),
    explainable: bool = False,
) -> RiskModel:
    """Fit a model on all training rows. If `explainable`, concurrently summarise them as background data."""
    train_df = experiment.training_rows
    feature_order = experiment.feature_order
    steps = [
        lambda: experiment.fit(learner),
        lambda: Background.fit(train_df, feature_order) if explainable else None,
    ]
    classifier, background = map_concurrently(
        train_df.sparkSession, lambda step: step(), steps
    )
    held_out_ids = experiment.held_out.select("treatment_id")
    return RiskModel(
        classifier,
        experiment.encoder,
        feature_order,
        background=background,
        held_out_ids=held_out_ids,
    )


def load_or_train_and_save_forest(
    spark: SparkSession,
    tables: Tables,
    model_dir: str | None,
    explainable: bool = False,
) -> RiskModel:
    """Load the model from `model_dir`. If it is None, train and save a baseline forest first."""
    if model_dir is None:
        model_dir = new_work_folder(spark, "model")
        with releasing_stages(spark):
            train(Experiment.from_cohort(cohort(tables)), explainable=explainable).save(
                model_dir
            )
    return RiskModel.load(spark, model_dir)


def load_or_train_forest(
    spark: SparkSession,
    tables: Tables,
    model_dir: str | None,
    explainable: bool = False,
) -> RiskModel:
    """Load the model from `model_dir`. If it is None, train a baseline forest without saving it."""
    if model_dir is None:
        return train(Experiment.from_cohort(cohort(tables)), explainable=explainable)
    return RiskModel.load(spark, model_dir)


def predict_treatments(classifier: PipelineModel, experiment: Experiment) -> DataFrame:
    """Return the split, score and predicted class of every treatment."""
    return with_scores(classifier, experiment.rows).select(
        "treatment_id",
        "patient_id",
        LABEL,
        "split",
        SCORE,
        *aliased_columns(prediction=flag(f"{SCORE} > {DECISION_THRESHOLD}")),
    )


def rank_feature_importances(
    spark: SparkSession, model: RiskModel, k: int = N_TOP_FEATURES
) -> DataFrame:
    """Return a tree model's top `k` features by impurity-based importance."""
    importances = sum(
        weight * member.featureImportances.toArray()
        for member, weight in get_ensemble_weights(model.classifier)
    ).tolist()
    importances_df = create_small_table(
        spark,
        list(zip(model.feature_order, importances)),
        {"feature": "string", "importance": "double"},
    )
    return top_rows(importances_df, k, "importance", ["feature"])


def train_logistic_on_cohort(treatments: DataFrame) -> RiskModel | None:
    """Fit a logistic model on the whole cohort to estimate odds ratios. Return None unless both classes are present."""
    features_df = staged(select_enrollment_features(treatments))
    class_counts = dict(features_df.groupBy(LABEL).count().collect())
    if len(class_counts) < 2:
        return None
    encoder = FeatureEncoder.fit(features_df)
    train_df = with_feature_array(encoder.encode(features_df)).select(LABEL, "features")
    return RiskModel(
        fit_classifier(scaled_logistic, train_df, sum(class_counts.values())), encoder
    )


def compute_odds_ratios(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return a logistic model's terms, with each feature's odds ratio per population standard deviation."""
    scaler, correction, regression = model.classifier.stages
    population_stds = scaler.std.toArray() / correction.getScalingVec().toArray()
    coefficients = regression.coefficients.toArray()
    terms = list(zip(model.feature_order, scaler.mean, population_stds, coefficients))
    terms.append(("intercept", None, None, regression.intercept))
    return create_small_table(
        spark, [(*term, math.exp(term[-1])) for term in terms], TERM_COLUMNS
    )


def baseline_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int | None = None,
    min_leaf: int = 1,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the class-weighted baseline forest on enrollment features and score the whole cohort.

    If `out_dir` is set, the forest is saved there, and the path can be used as any other query's `model_dir`.
    """
    experiment = Experiment.from_cohort(
        cohort(TableFolder(spark, data_dir)), max_training_rows
    )
    model = train(
        experiment,
        Forest(max_depth=max_depth, min_leaf=min_leaf),
        explainable=bool(out_dir),
    )
    if out_dir:
        model.save(out_dir)
    return predict_treatments(model.classifier, experiment)


def gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train and save gradient-boosted trees for comparison with the forest, and score the whole cohort."""
    experiment = Experiment.from_cohort(
        cohort(TableFolder(spark, data_dir)), max_training_rows
    )
    model = train(experiment, boosted_trees)
    model.save(out_dir or new_work_folder(spark, "model"))
    return predict_treatments(model.classifier, experiment)


def logistic_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the scaled logistic baseline, and report each feature's odds ratio."""
    model = train_logistic_on_cohort(cohort(TableFolder(spark, data_dir)))
    if model is None:
        return create_small_table(spark, [], TERM_COLUMNS)
    model.save(out_dir or new_work_folder(spark, "model"))
    return compute_odds_ratios(spark, model)


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the saved forest's 20 most important enrollment features."""
    return rank_feature_importances(
        spark, load_or_train_forest(spark, TableFolder(spark, data_dir), model_dir)
    )


def compare_saved_and_loaded_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: Decimal = PLANNING_THRESHOLD,
) -> DataFrame:
    """Compare the baseline forest's cohort scores before and after a save/load round trip.

    The fitted model's scores are materialized before reloading, so only one forest is needed at a time.
    """
    out_dir = out_dir or new_work_folder(spark, "model")
    treatments = cohort(TableFolder(spark, data_dir))
    experiment = Experiment.from_cohort(treatments)
    fitted_model = replace(train(experiment), threshold=threshold)
    fitted_model.save(out_dir)
    scoring_df = repartition_for_scoring(experiment.rows)
    before_df = staged(
        with_scores(fitted_model.classifier, scoring_df).select(
            "treatment_id", *aliased_columns(score_before=SCORE)
        )
    )
    del fitted_model
    loaded_model = RiskModel.load(spark, out_dir)
    after_df = loaded_model.score(treatments, "treatment_id").withColumnRenamed(
        SCORE, "score_after"
    )
    return assign(
        before_df.join(after_df, "treatment_id"),
        n_features=str(len(loaded_model.feature_order)),
        threshold=f"CAST({loaded_model.threshold} AS decimal(3,2))",
        fallback_threshold=f"CAST({load_threshold(spark, new_work_folder(spark, 'model'))} AS decimal(3,2))",
    )
