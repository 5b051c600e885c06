import inspect
import random
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from staycourse.domain import LABEL, MODEL_FEATURES, TIER_ACTIONS
from staycourse.modeling import baselines, dataset
from staycourse.modeling.learners import (
    VECTOR_COL,
    WEIGHT_COL,
    Forest,
    scaled_logistic,
    with_scores,
)
from staycourse.modeling.risk_model import RiskModel
from staycourse.modeling.training import Experiment
from staycourse.plans.cohort import cohort
from staycourse.sources.tables import TableFolder
from tests.support import (
    arrow_table,
    collect_by_key,
    append_input_file,
    expected_table,
    write_input_tables,
    reference_roc_auc,
    read_stored_rows,
)

SMALL_FOREST = Forest(n_trees=10, max_depth=3, min_leaf=2)
SCORED = ("dropout_probability", "risk_tier", "action")


def build_experiment(spark, folder):
    return Experiment.from_cohort(cohort(TableFolder(spark, folder)))


def assert_learns_dropout(scores: pd.DataFrame):
    test_scores = scores[scores.split == "test"]
    assert scores.treatment_id.is_unique and scores.risk_score.between(0, 1).all()
    assert (scores.prediction == (scores.risk_score > 0.5)).all()
    assert test_scores.dropout_label.value_counts().equals(
        (scores.dropout_label.value_counts() / 5).round().astype(int)
    )
    assert (
        0.6 < reference_roc_auc(test_scores.dropout_label, test_scores.risk_score) < 0.9
    )


def test_class_weights_balance_training_set(spark, small_dir):
    split_pdf = dataset.stratified_split(spark, small_dir).toPandas()
    train_pdf = split_pdf[split_pdf.split == "train"]
    assert list(train_pdf.groupby("dropout_label").class_weight.sum()) == pytest.approx(
        [len(train_pdf) / 2] * 2
    )


def test_forest_is_invariant_to_data_layout_and_future_events(
    spark, medium_dir, experiment, model, tmp_path
):
    treatments = [
        row | {"end_date": None, "dropout_month": 1}
        for row in read_stored_rows(medium_dir, "treatments")
    ]
    random.Random(1).shuffle(treatments)
    folder = write_input_tables(
        tmp_path,
        patients=read_stored_rows(medium_dir, "patients")[::-1],
        treatments=treatments[:999],
    )
    append_input_file(folder, "treatments", arrow_table("treatments", treatments[999:]))

    scores = baselines.baseline_forest(spark, folder).toPandas()

    assert_learns_dropout(scores)
    original_scores = collect_by_key(
        baselines.predict_treatments(model.classifier, experiment),
        "treatment_id",
        "risk_score",
    )
    assert dict(zip(scores.treatment_id, scores.risk_score)) == original_scores


def test_held_out_rows_do_not_leak_into_training(spark, small_dir):
    cohort_df = cohort(TableFolder(spark, small_dir))
    original = Experiment.from_cohort(cohort_df)
    is_held_out = cohort_df.treatment_id.isin(
        list(collect_by_key(original.held_out, "treatment_id", "split"))
    )
    perturbed_test_df = cohort_df.where(is_held_out).withColumns(
        {"age": cohort_df.age + 500, "sex": cohort_df.outcome}
    )
    perturbed = Experiment.from_cohort(
        cohort_df.where(~is_held_out).unionByName(perturbed_test_df)
    )
    expected_df, actual_df = (
        with_scores(experiment.fit(SMALL_FOREST), original.rows)
        for experiment in (original, perturbed)
    )
    assert collect_by_key(expected_df, "treatment_id", "risk_score") == collect_by_key(
        actual_df, "treatment_id", "risk_score"
    )


@pytest.mark.parametrize("learner", [SMALL_FOREST, scaled_logistic])
def test_scoring_works_in_session_with_observation(spark, small_dir, learner):
    experiment = build_experiment(spark, small_dir)
    observation = Observation()
    scored_df = with_scores(experiment.fit(learner), experiment.rows).observe(
        observation, F.count("risk_score").alias("n")
    )
    assert (
        len(scored_df.collect())
        == observation.get["n"]
        == experiment.n_train + experiment.n_test
    )


def test_gradient_boosting_learns_dropout_and_saves_model(spark, medium_dir, tmp_path):
    assert_learns_dropout(
        baselines.gradient_boosting(spark, medium_dir, str(tmp_path)).toPandas()
    )
    assert RiskModel.load(spark, str(tmp_path)).feature_order == MODEL_FEATURES


def test_logistic_coefficients_match_newtons_method(spark, small_dir):
    matrix = expected_table("feature_matrix", small_dir)
    features = np.array(matrix["features"].to_pylist())
    labels = matrix["dropout_label"].to_numpy()
    scaled = (features - features.mean(axis=0)) / np.where(
        features.std(axis=0), features.std(axis=0), 1
    )
    design = np.column_stack([scaled, np.ones(len(features))])
    penalty = np.diag([1.0] * len(MODEL_FEATURES) + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ coefficients
        )

    terms = baselines.logistic_baseline(spark, small_dir).toPandas()
    terms = terms.set_index("term").loc[[*MODEL_FEATURES, "intercept"]]

    np.testing.assert_allclose(terms.coefficient, coefficients, atol=5e-4)
    np.testing.assert_allclose(terms.odds_ratio, np.exp(terms.coefficient))
    np.testing.assert_allclose(terms["mean"], [*features.mean(axis=0), np.nan])
    np.testing.assert_allclose(terms["std"], [*features.std(axis=0), np.nan])


def test_constant_features_have_odds_ratio_of_one(spark, tmp_path):
    treatments = [
        {
            "treatment_id": i,
            "patient_id": 1,
            "outcome": "Cured" if i % 4 else "Defaulted",
        }
        for i in range(12)
    ]
    folder = write_input_tables(
        tmp_path,
        patients=[{"patient_id": 1, "age": 33, "distance_km": 0.1}],
        treatments=treatments,
    )
    odds_ratios = collect_by_key(
        baselines.logistic_baseline(spark, folder), "term", "odds_ratio"
    )
    assert odds_ratios == pytest.approx(
        dict.fromkeys(MODEL_FEATURES, 1) | {"intercept": 1 / 3}
    )


def test_distance_is_among_top_feature_importances(spark, medium_dir, model_dir):
    ranked = (
        baselines.feature_importance(spark, medium_dir, model_dir)
        .orderBy("rank")
        .toPandas()
    )
    assert list(ranked["rank"]) == list(range(1, 21)) and set(ranked.feature) < set(
        MODEL_FEATURES
    )
    assert (
        ranked.importance.is_monotonic_decreasing
        and 20 / 29 < ranked.importance.sum() <= 1
    )
    assert {"accessibility_score", "distance_km"} & set(ranked.feature[:3])


def test_loaded_model_scores_match_fitted_model(spark, small_dir):
    scores = baselines.compare_saved_and_loaded_scores(spark, small_dir).toPandas()
    assert len(scores) == len(expected_table("closed_cohort", small_dir))
    assert (
        scores.score_before.equals(scores.score_after)
        and scores.score_before.nunique() > 1
    )
    assert set(zip(scores.n_features, scores.threshold, scores.fallback_threshold)) == {
        (29, Decimal("0.2"), Decimal("0.5"))
    }


def test_baseline_averages_200_fully_grown_trees(model, experiment):
    trees = [tree for subforest in model.classifier.stages for tree in subforest.trees]
    assert (
        len(trees) == 200 > model.classifier.stages[0].getNumTrees
        and min(tree.depth for tree in trees) > 12
    )
    row = with_scores(model.classifier, experiment.held_out).first()
    predictions = [tree.predict(Vectors.dense(row.features)) for tree in trees]
    assert row.risk_score == pytest.approx(np.mean(predictions))


def gini_stump(n_rows: int) -> Pipeline:
    params = {
        "numTrees": 1,
        "maxDepth": 1,
        "featureSubsetStrategy": "all",
        "bootstrap": False,
    }
    return Pipeline(
        stages=[
            RandomForestClassifier(
                featuresCol=VECTOR_COL, labelCol=LABEL, weightCol=WEIGHT_COL, **params
            )
        ]
    )


def test_stump_split_and_scores_match_gini_classifier(experiment):
    stumps = (
        Forest(n_trees=1, max_depth=1, max_features="all", bootstrap=False),
        gini_stump,
    )
    scored_dfs = (
        with_scores(experiment.fit(stump), experiment.held_out) for stump in stumps
    )
    forest_scores, gini_scores = (
        collect_by_key(df, "treatment_id", "risk_score") for df in scored_dfs
    )
    assert (
        forest_scores == pytest.approx(gini_scores)
        and len(set(forest_scores.values())) == 2
    )


def test_each_leaf_predicts_its_weighted_dropout_rate(experiment):
    tree = experiment.fit(
        Forest(n_trees=1, max_depth=3, min_leaf=50, max_features="all", bootstrap=False)
    )
    scores = with_scores(tree, experiment.training_rows).toPandas()
    counts = scores.groupby(["risk_score", LABEL]).size().unstack(fill_value=0)
    weighted_counts = counts / counts.sum()
    assert len(counts) == 2**3
    np.testing.assert_allclose(
        counts.index, weighted_counts[1] / weighted_counts.sum(axis=1), atol=1e-6
    )


def test_max_training_rows_limits_training_but_not_scoring(
    spark, medium_dir, experiment, tmp_path
):
    assert 400 < replace(experiment, max_training_rows=500).class_sizes().total() < 600
    scored_df = baselines.baseline_forest(
        spark, medium_dir, str(tmp_path), max_depth=3, min_leaf=7, max_training_rows=500
    )
    assert_learns_dropout(scored_df.toPandas())
    (saved_forest,) = RiskModel.load(spark, str(tmp_path)).classifier.stages
    assert (
        saved_forest.getMaxDepth(),
        saved_forest.getMinInstancesPerNode(),
        scored_df.count(),
    ) == (3, 7, experiment.rows.count())
