"""MLlib estimators for the dropout models: random forest, gradient boosting and logistic regression."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import ElementwiseProduct, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.concurrency import map_concurrently
from staycourse.domain import LABEL, MODEL_FEATURES, SCORE, SEED

VECTOR_COL = "feature_vector"
WEIGHT_COL = "class_weight"
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
MAX_TREE_DEPTH = 30

# MLlib plans all pending node splits of a forest on one thread, so a large forest is trained as concurrent
# subforests, each on the full dataset. This is the target size of a subforest, in trees times rows.
GROVE_SIZE = 400_000
MAX_SUBFORESTS = 8

# Approximate training memory for one tree: per node, and per row for its bootstrap count and cached node id.
NODE_BYTES = 400
ROW_BYTES = 20

# Pure nodes aren't split, so the average leaf exceeds the minimum leaf size by about this many rows.
SPARE_LEAF_ROWS = 5

# Several scoring tasks per core keep all cores busy until nearly the end of the stage.
SCORING_TASKS_PER_CORE = 3

# Builds an estimator for a given number of training rows.
EstimatorFactory = Callable[[int], Estimator]

SubforestModel = RandomForestRegressionModel | RandomForestClassificationModel
EnsembleMember = RandomForestRegressionModel | ProbabilisticClassificationModel


class _ForestModel(RandomForestRegressionModel):
    """A forest model that creates the Python wrappers for its trees lazily.

    PySpark looks for a model's parameters in every attribute that isn't a plain property. That wraps
    each tree, and the thousands of calls into the JVM can take longer than the fit.
    """

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _ProbabilityForest(RandomForestRegressor):
    """A regression forest that estimates probabilities from a 0/1 label (Malley et al., 2012).

    The variance of a binary label is half its Gini impurity, so the splits match a classifier's,
    and a leaf's mean is its weighted dropout rate. Unlike MLlib's forest classifier, the model
    is broadcast once per executor instead of being serialised with every task, and sibling leaves are
    not merged just because they predict the same class.
    """

    def _create_model(self, java_model: object) -> RandomForestRegressionModel:
        return _ForestModel(java_model)


class _ParallelEstimators(Pipeline):
    """A pipeline that fits independent estimators concurrently."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return PipelineModel(
            map_concurrently(
                dataset.sparkSession, lambda stage: stage.fit(dataset), self.getStages()
            )
        )


@dataclass(frozen=True)
class Forest:
    """Estimator factory for a class-balanced random forest. The defaults give the baseline, with fully grown trees.

    A `max_depth` of None uses MLlib's maximum depth. Category codes are treated as ordinal values.
    """

    n_trees: int = 200
    max_depth: int | None = None
    min_leaf: int = 1
    max_features: str = "sqrt"
    bootstrap: bool = True

    def __call__(self, n_rows: int) -> Estimator:
        n_subforests = min(
            math.ceil(self.n_trees * n_rows / GROVE_SIZE), MAX_SUBFORESTS, self.n_trees
        )
        return _ParallelEstimators(
            stages=[self._grove(number, n_subforests) for number in range(n_subforests)]
        )

    def footprint(self, n_rows: int) -> int:
        """Estimate training memory in bytes. Depth and leaf size limits keep it far below that of fully grown trees."""
        n_leaves = min(
            2 ** (self.max_depth or MAX_TREE_DEPTH),
            n_rows / (self.min_leaf + SPARE_LEAF_ROWS),
        )
        return math.ceil(
            self.n_trees * (2 * n_leaves * NODE_BYTES + n_rows * ROW_BYTES)
        )

    def _grove(self, number: int, n_subforests: int) -> Estimator:
        return _ProbabilityForest(
            featuresCol=VECTOR_COL,
            labelCol=LABEL,
            weightCol=WEIGHT_COL,
            predictionCol=f"_probability_{number}",
            numTrees=len(range(number, self.n_trees, n_subforests)),
            maxDepth=self.max_depth or MAX_TREE_DEPTH,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.max_features,
            bootstrap=self.bootstrap,
            cacheNodeIds=True,
            seed=SEED + number,
        )


def boosted_trees(n_rows: int) -> Estimator:
    """Build a class-balanced gradient boosting pipeline. Shallow trees suit a noisy label and need few passes."""
    classifier = GBTClassifier(
        featuresCol=VECTOR_COL,
        labelCol=LABEL,
        weightCol=WEIGHT_COL,
        maxIter=20,
        maxDepth=2,
        stepSize=0.3,
        seed=SEED,
    )
    return Pipeline(stages=[classifier])


def scaled_logistic(n_rows: int) -> Estimator:
    """Build an unweighted logistic regression pipeline on standardised features.

    It minimises the summed log-loss plus half the squared L2 norm of the coefficients. MLlib averages the loss
    and scales by the sample standard deviation, so `n_rows` is used to correct both.
    """
    std_correction_factor = math.sqrt(n_rows / max(n_rows - 1, 1))
    scaler = StandardScaler(inputCol=VECTOR_COL, outputCol="_centred", withMean=True)
    correction = ElementwiseProduct(
        inputCol="_centred",
        outputCol="_scaled",
        scalingVec=Vectors.dense([std_correction_factor] * len(MODEL_FEATURES)),
    )
    regression = LogisticRegression(
        featuresCol="_scaled",
        labelCol=LABEL,
        regParam=1 / n_rows,
        standardization=False,
        tol=1e-7,
        maxIter=1000,
    )
    return Pipeline(stages=[scaler, correction, regression])


def _with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn(VECTOR_COL, array_to_vector(F.col("features")))


def fit_classifier(
    estimator_factory: EstimatorFactory, rows: DataFrame, n_rows: int
) -> PipelineModel:
    """Fit a classifier on rows containing the label and the `features` array.

    MLlib's training summaries are dropped. They reference the session and would be sent with the model to
    every scoring task, which fails to serialise once the session has used an `Observation`.
    """
    model = estimator_factory(n_rows).fit(
        _with_vector(rows).withMetadata(LABEL, BINARY_LABEL_METADATA)
    )
    for stage in model.stages:
        if isinstance(stage, HasTrainingSummary):
            stage._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return model


def get_ensemble_weights(model: PipelineModel) -> list[tuple[EnsembleMember, float]]:
    """Return each ensemble member with its weight in the score. Subforests are weighted by tree count."""
    members = [stage for stage in model.stages if isinstance(stage, EnsembleMember)]
    sizes = [
        member.getNumTrees if isinstance(member, SubforestModel) else 1
        for member in members
    ]
    return [(member, size / sum(sizes)) for member, size in zip(members, sizes)]


def _vote(voter: EnsembleMember) -> Column:
    if isinstance(voter, RandomForestRegressionModel):
        return F.col(voter.getPredictionCol())
    return vector_to_array(F.col(voter.getProbabilityCol()))[1]


def repartition_for_scoring(rows: DataFrame) -> DataFrame:
    """Repartition evenly across all cores. Spark sizes tasks by bytes, but scoring costs far more than reading."""
    return rows.repartition(
        SCORING_TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )


def _score(model: PipelineModel) -> Column:
    weighted_scores = (
        weight * _vote(member) for member, weight in get_ensemble_weights(model)
    )
    return F.least(sum(weighted_scores), F.lit(1.0)).alias(SCORE)


def with_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the predicted dropout probability as `risk_score`. The input must contain the `features` array."""
    return model.transform(_with_vector(rows)).select(*rows.columns, _score(model))


def with_scores_in_passes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the same scores as `with_scores`, for batches with far more rows per partition than nodes per tree.

    A large forest doesn't fit in the CPU cache, so scoring a row against all trees in turn causes a cache miss
    at most nodes. Instead, each task scores its whole partition one subforest at a time. No shuffle is needed.
    """
    scored_df = _with_vector(rows)
    for stage in model.stages:
        scored_df = stage.transform(_buffer_partitions(scored_df))
    return scored_df.select(*rows.columns, _score(model))


def _buffer_partitions(rows: DataFrame) -> DataFrame:
    """Buffer each partition fully before emitting its rows in their original order. Spills if memory is low."""
    indexed_df = rows.withColumn("_arrival", F.monotonically_increasing_id())
    return indexed_df.sortWithinPartitions("_arrival").drop("_arrival")
