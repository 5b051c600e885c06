"""Model training and cross-validation."""

import gc
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycourse.concurrency import map_concurrently
from staycourse.domain import LABEL, MODEL_FEATURES, SCORE, SEED
from staycourse.functions.sql import array, assign, lookup, aliased_columns
from staycourse.modeling.dataset import select_enrollment_features, with_split
from staycourse.modeling.encoder import FeatureEncoder, with_feature_array
from staycourse.modeling.learners import (
    WEIGHT_COL,
    Forest,
    EstimatorFactory,
    fit_classifier,
    with_scores_in_passes,
)
from staycourse.operators import metrics
from staycourse.operators.splits import N_FOLDS, balanced_weights
from staycourse.sources.workspace import (
    checkpointed,
    new_staging_folder,
    releasing_stages,
    staged,
)

# Default cap on labelled rows per fit. Fully grown trees have about one node per three rows, and the
# model must fit on one machine. Scoring always covers every row.
MAX_TRAINING_ROWS = 50_000

# Partitioning depends only on the row count. Partitions are large because each one emits statistics for
# every active tree node. Parallelism comes from training sub-forests and folds concurrently.
PARTITION_ROWS = 50_000

# The combined memory of concurrent forest fits is capped at that of the largest forest or the largest baseline,
# whichever is greater. Any cluster that can train each forest can therefore cross-validate them all.
MAX_CONCURRENT_FITS = 8
BASELINE_MEMORY_BYTES = Forest().footprint(MAX_TRAINING_ROWS)

# Below this row count, a separate scoring task isn't worth the overhead.
SCORING_TASK_ROWS = 1_000

# Weights are rounded to multiples of this step so their sums are exact regardless of task completion order.
WEIGHT_STEP = 2**-20


@dataclass(frozen=True)
class Experiment:
    """Encoded treatments with a fixed train/test split that is reused across fits.

    `rows` has `treatment_id`, `patient_id`, the label, `split`, `fold` and the `features` array. A training
    set larger than `max_training_rows` is downsampled to about that size by hashing the treatment ID.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    feature_order: tuple[str, ...] = MODEL_FEATURES
    max_training_rows: int = MAX_TRAINING_ROWS

    @classmethod
    def from_cohort(
        cls, treatments: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
    ) -> "Experiment":
        """Split raw cohort rows and fit the encoder's medians and category codes on the training set only."""
        split_df = staged(with_split(select_enrollment_features(treatments)))
        encoder = FeatureEncoder.fit(split_df.filter("split = 'train'"))
        return cls(
            _select_model_columns(encoder.encode(split_df), MODEL_FEATURES),
            encoder,
            MODEL_FEATURES,
            max_training_rows,
        )

    @classmethod
    def from_encoded(
        cls,
        encoded_df: DataFrame,
        encoder: FeatureEncoder,
        feature_order: tuple[str, ...],
        max_training_rows: int,
    ) -> "Experiment":
        """Split rows that `encoder` has already imputed and encoded."""
        split_df = staged(
            with_split(
                encoded_df.selectExpr(
                    "treatment_id", "patient_id", LABEL, *feature_order
                )
            )
        )
        return cls(
            _select_model_columns(split_df, feature_order),
            encoder,
            feature_order,
            max_training_rows,
        )

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @cached_property
    def fitted_rows(self) -> DataFrame:
        """The training sample used for fitting, with deterministic partitioning and row order.

        MLlib seeds its row sampling by partition and position. Fixing both makes the model reproducible
        on any cluster, even when a task is retried after an executor is lost.
        """
        sample_filter = f"pmod(xxhash64(treatment_id, {SEED}, 'fit'), {max(self.n_train, 1)}) < {self.max_training_rows}"
        n_partitions = math.ceil(
            min(self.n_train, self.max_training_rows) / PARTITION_ROWS
        )
        sample_df = self.training_rows.filter(sample_filter).repartition(
            max(n_partitions, 1), "treatment_id"
        )
        return checkpointed(
            sample_df.sortWithinPartitions("treatment_id").select(
                LABEL, "fold", "features"
            )
        )

    @property
    def n_train(self) -> int:
        return self._split_sizes["train"]

    @property
    def n_test(self) -> int:
        return self._split_sizes["test"]

    def class_sizes(self, exclude_fold: int | None = None) -> Counter:
        """Count the rows per label in the training sample, optionally excluding one fold."""
        class_counts = Counter()
        for fold, label, n in self._cell_sizes:
            if fold != exclude_fold:
                class_counts[label] += n
        return class_counts

    @cached_property
    def _split_sizes(self) -> Counter:
        return Counter(dict(self.rows.groupBy("split").count().collect()))

    @cached_property
    def _cell_sizes(self) -> list[tuple[int, int, int]]:
        return self.fitted_rows.groupBy("fold", LABEL).count().collect()

    def fit(
        self, learner: EstimatorFactory, exclude_fold: int | None = None
    ) -> PipelineModel:
        """Fit on the training sample with balanced class weights, optionally excluding one fold."""
        class_counts = self.class_sizes(exclude_fold)
        if not class_counts:
            raise ValueError("There are no closed treatments to learn from")
        weights = {
            label: round(weight / WEIGHT_STEP) * WEIGHT_STEP
            for label, weight in balanced_weights(class_counts).items()
        }
        train_df = (
            self.fitted_rows
            if exclude_fold is None
            else self.fitted_rows.filter(f"fold <> {exclude_fold}")
        )
        return fit_classifier(
            learner,
            assign(train_df, **{WEIGHT_COL: lookup(LABEL, weights)}),
            class_counts.total(),
        )

    def fit_each(self, learners: Iterable[EstimatorFactory]) -> list[PipelineModel]:
        """Release unused JVM models, then fit the learners concurrently on the full training sample."""
        gc.collect()
        return map_concurrently(self.fitted_rows.sparkSession, self.fit, learners)

    def _fits_at_once(
        self, learners: Mapping[str | int, EstimatorFactory]
    ) -> dict[str | int, int]:
        """Return each learner's maximum number of concurrent fits, based on its memory footprint."""
        n_rows = max(self.class_sizes().total(), 1)
        footprints = {
            name: learner.footprint(n_rows) if isinstance(learner, Forest) else 1
            for name, learner in learners.items()
        }
        memory_budget = max([BASELINE_MEMORY_BYTES, *footprints.values()])
        return {
            name: min(MAX_CONCURRENT_FITS, memory_budget // footprint)
            for name, footprint in footprints.items()
        }

    def _stored_fold(self, fold: int) -> DataFrame:
        """Repartition and materialize all of a fold's encoded rows for reuse by every model that scores them."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_files = min(math.ceil(self.n_train / N_FOLDS / SCORING_TASK_ROWS), n_cores)
        return staged(
            self.rows.filter(f"fold = {fold}")
            .select(LABEL, "fold", "features")
            .repartition(max(n_files, 1))
        )

    def cross_validate(
        self, learners: Mapping[str | int, EstimatorFactory]
    ) -> DataFrame:
        """Compute ROC AUC, average precision, precision, recall and F1 per `learner` and `fold`.

        Fits share one cached training sample and run concurrently as memory allows. Each model is released
        once its fold's score counts are written. Metrics that are undefined for a fold are null or absent.

        Non-forest learners need little memory, so they run in a separate queue, in parallel with the forests.
        """
        spark = self.rows.sparkSession
        staging_folder = new_staging_folder(spark)
        concurrency_limits = self._fits_at_once(learners)

        def score_fold(task: tuple[int, tuple[str | int, int]]) -> StructType:
            task_id, (name, fold) = task
            validation_df = staged_folds[fold].withColumn("learner", F.lit(name))
            if self.class_sizes(fold):
                if concurrency_limits[name] < MAX_CONCURRENT_FITS:
                    # Large forests are memory-bound, so let the JVM free earlier models first.
                    gc.collect()
                scored_df = with_scores_in_passes(
                    self.fit(learners[name], fold), validation_df
                )
            else:
                scored_df = assign(validation_df, **{SCORE: "double(NULL)"})
            fold_counts_df = metrics.score_counts(
                scored_df, LABEL, SCORE, ["learner", "fold"]
            )
            fold_counts_df.write.parquet(f"{staging_folder}/{task_id}")
            return fold_counts_df.schema

        def score_batches(batches: Mapping[int, list]) -> StructType:
            for max_workers, tasks in batches.items():
                schema, *_ = map_concurrently(spark, score_fold, tasks, max_workers)
            return schema

        forest_batches = defaultdict(list)
        other_batches = defaultdict(list)
        for task_id, (name, fold) in enumerate(product(learners, range(N_FOLDS))):
            queue = (
                forest_batches if isinstance(learners[name], Forest) else other_batches
            )
            queue[concurrency_limits[name]].append((task_id, (name, fold)))
        self.fitted_rows.persist()
        try:
            with releasing_stages(spark):
                staged_folds = map_concurrently(
                    spark, self._stored_fold, range(N_FOLDS)
                )
                schema, *_ = map_concurrently(
                    spark, score_batches, filter(None, (forest_batches, other_batches))
                )
        finally:
            self.fitted_rows.unpersist()
        counts_df = spark.read.schema(schema).parquet(
            staging_folder, recursiveFileLookup=True
        )
        class_metrics_df = metrics.confusion_matrix(
            counts_df, ["learner", "fold"]
        ).select(
            "learner",
            "fold",
            *aliased_columns(**metrics.class_metrics("tp", "fp", "fn")),
        )
        return metrics.ranking_metrics(counts_df, ["learner", "fold"]).join(
            class_metrics_df, ["learner", "fold"]
        )


def _select_model_columns(
    encoded_df: DataFrame, feature_order: tuple[str, ...]
) -> DataFrame:
    features_df = with_feature_array(encoded_df, feature_order)
    return features_df.select(
        "treatment_id", "patient_id", LABEL, "split", "fold", "features"
    )


def collect_fold_metrics(metric: str) -> str:
    """Build a SQL aggregate that collects each fold's metric into an array, using 0 where undefined."""
    return array(
        f"coalesce(max(IF(fold = {fold}, {metric}, NULL)), 0D)"
        for fold in range(N_FOLDS)
    )


def array_mean(values: str) -> str:
    return f"aggregate({values}, 0D, (total, value) -> total + value) / size({values})"
