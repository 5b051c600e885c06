"""Tests for the memory and scoring optimizations needed by forests with millions of nodes."""

import gc
import threading
import time
import weakref
from dataclasses import replace
from itertools import count, groupby

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from staycourse.modeling import baselines, learners, training
from staycourse.modeling.learners import Forest
from staycourse.modeling.risk_model import RiskModel
from staycourse.modeling.training import Experiment
from staycourse.plans.cohort import cohort
from staycourse.sources.tables import TableFolder

SMALL_FOREST = Forest(n_trees=3, max_depth=4)


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return Experiment.from_cohort(cohort(TableFolder(spark, small_dir)))


@pytest.fixture(scope="module")
def small_model(small):
    return baselines.train(small, SMALL_FOREST, explainable=True)


@pytest.fixture
def three_groves(small, small_model, monkeypatch):
    monkeypatch.setattr(learners, "GROVE_SIZE", 1)
    return replace(small_model, classifier=small.fit(SMALL_FOREST))


def track_concurrency(monkeypatch, target, method_name):
    """Patch a method and return a list recording the active call count, including the new call, on each entry."""
    original_method = getattr(target, method_name)
    active_threads = set()
    concurrency = []

    def wrapper(*args):
        active_threads.add(threading.get_ident())
        concurrency.append(len(active_threads))
        try:
            return original_method(*args)
        finally:
            active_threads.remove(threading.get_ident())

    monkeypatch.setattr(target, method_name, wrapper)
    return concurrency


def scoring_tasks(spark, monkeypatch):
    """Record the partition ID of each vote in one accumulator per scoring call. Assumes a single sub-forest."""
    original_vote, accumulators = learners._vote, []

    def tracked_vote(model):
        partition_ids = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
        accumulators.append(partition_ids)
        return F.udf(
            lambda score: partition_ids.add((TaskContext.get().partitionId(),))
            or score,
            "double",
        )(original_vote(model))

    monkeypatch.setattr(learners, "_vote", tracked_vote)
    return accumulators


def test_subforests_are_saved_and_loaded_sequentially(
    spark, small, small_model, tmp_path, monkeypatch
):
    monkeypatch.setattr(learners, "GROVE_SIZE", 1)
    fitted = replace(small_model, classifier=small.fit(SMALL_FOREST))
    save_concurrency, load_concurrency = (
        track_concurrency(monkeypatch, PipelineModel, name) for name in ("save", "load")
    )
    fitted.save(str(tmp_path))
    loaded = RiskModel.load(spark, str(tmp_path))
    assert save_concurrency == load_concurrency == [1, 1, 1]
    assert [subforest.uid for subforest in loaded.classifier.stages] == [
        subforest.uid for subforest in fitted.classifier.stages
    ]


def test_single_partition_input_is_repartitioned_for_scoring(
    spark, small_dir, small_model
):
    scored_df = small_model.score(
        cohort(TableFolder(spark, small_dir)).coalesce(1), "treatment_id"
    )
    assert scored_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism


def test_round_trip_releases_fitted_forest_before_loading(
    spark, small_dir, monkeypatch
):
    train = baselines.train
    load = RiskModel.load
    live_subforests = weakref.WeakSet()
    live_counts = []

    def train_small_forest(experiment):
        model = train(experiment, SMALL_FOREST)
        live_subforests.update(model.classifier.stages)
        return model

    monkeypatch.setattr(baselines, "train", train_small_forest)
    monkeypatch.setattr(
        RiskModel,
        "load",
        lambda *args: live_counts.append(len(live_subforests)) or load(*args),
    )
    assert (
        baselines.compare_saved_and_loaded_scores(spark, small_dir)
        .filter("score_before <> score_after")
        .isEmpty()
    )
    assert live_counts == [0]


def test_folds_are_fitted_sequentially_when_forest_fills_memory(small, monkeypatch):
    fitted = small.fit(SMALL_FOREST)
    monkeypatch.setattr(
        training, "fit_classifier", lambda learner, df, n_rows: df.count() and fitted
    )
    fit_concurrency = track_concurrency(monkeypatch, Experiment, "fit")
    assert small.cross_validate({"huge": Forest(n_trees=30_000)}).count() == 5
    assert fit_concurrency == [1] * 5


@pytest.mark.parametrize(
    "forests",
    [
        [Forest(n_trees=30_000, max_depth=3)],
        [Forest(n_trees=30_000, min_leaf=20)],
        [Forest(n_trees=30_000), Forest(n_trees=70_000)],
    ],
    ids=["shallow", "large leaves", "beside a larger one"],
)
def test_folds_are_fitted_concurrently_when_memory_allows(small, monkeypatch, forests):
    fitted = small.fit(SMALL_FOREST)
    second_fit_started = threading.Event()
    fit_counter = count()
    wait_results = []

    def fake_fit(learner, df, n_rows):
        if learner == forests[0]:
            if next(fit_counter):
                second_fit_started.set()
            wait_results.append(second_fit_started.wait(10))
        return fitted

    monkeypatch.setattr(training, "fit_classifier", fake_fit)
    fit_concurrency = track_concurrency(monkeypatch, Experiment, "fit")
    assert small.cross_validate(dict(enumerate(forests))).count() == 5 * len(forests)
    assert wait_results == [True] * 5
    assert max(fit_concurrency[:5]) < 5 and set(fit_concurrency[5:]) <= {1}


def test_folds_are_encoded_once_across_learners(spark, small):
    encode_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda features: encode_count.add(1) or features, "array<double>"
    )
    instrumented = replace(
        small, rows=small.rows.withColumn("features", counting_udf("features"))
    )
    instrumented.class_sizes()
    fit_encode_count = encode_count.value
    assert (
        instrumented.cross_validate(dict.fromkeys(range(3), SMALL_FOREST)).count() == 15
    )
    assert encode_count.value - fit_encode_count == small.n_train


def test_large_forest_folds_do_not_block_lightweight_learners(small, monkeypatch):
    fitted = small.fit(SMALL_FOREST)
    lightweight_fit_started = threading.Event()
    wait_results = []

    def fake_fit(learner, df, n_rows):
        if isinstance(learner, Forest):
            wait_results.append(lightweight_fit_started.wait(5))
        else:
            lightweight_fit_started.set()
        return fitted

    monkeypatch.setattr(training, "fit_classifier", fake_fit)
    assert (
        small.cross_validate(
            {"huge": Forest(n_trees=30_000), "light": learners.scaled_logistic}
        ).count()
        == 10
    )
    assert wait_results == [True] * 5
