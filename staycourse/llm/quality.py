"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) over document statistics."""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import list_array_to_matrix, logistic, matrix_to_list_array
from staycourse.llm.document_statistics import STATISTIC_NAMES, document_statistics
from staycourse.llm.labels import get_valid_labels
from staycourse.llm.runtime import (
    make_batch_udf,
    clean_text,
    select_id_and_text,
    map_batches,
)
from staycourse.llm.storage import map_arrays, write_arrays_exclusive
from staycourse.sources.workspace import staged

MIN_VARIANCE = 1e-4
MODEL_FILE = "quality.arrays"


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. `whitener` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Return `log(prior * density)`, up to a constant shared by all classes."""
        squared_mahalanobis = (((rows - self.mean) @ self.whitener.T) ** 2).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        pooling: float = 0.6,
        shrinkage: float = 0.05,
    ) -> "QualityModel":
        """Fit on rows of `compute_document_statistics(docs)` marked good (1) or poor (0) in `labels(doc_id, label)`.

        Each class's covariance is shrunk towards the pooled covariance by `pooling`, then towards its own
        diagonal by `shrinkage`. Priors use add-one smoothing. A class without examples reuses the other's mean
        and covariance, so scores depend only on the priors. With no examples at all, every score is 0.5.
        """
        labelled = statistics.join(get_valid_labels(labels), "doc_id").select(
            "label", "statistics"
        )
        moment_sums = (
            map_batches(labelled, _compute_class_moments, "cell long, amount double")
            .groupBy("cell")
            .agg(F.sum("amount"))
        )
        moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
        for flat_index, total in moment_sums.collect():
            moments.flat[flat_index] = total

        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        means = sums / np.maximum(counts, 1)[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        pooled_cov = scatters.sum(axis=0) / max(counts.sum() - 2, 1)

        def fit_gaussian(label: int) -> Gaussian:
            source_label = label if counts[label] else 1 - label
            cov = (1 - pooling) * scatters[source_label] / max(
                counts[source_label] - 1, 1
            ) + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * cov + np.diag(
                shrinkage * cov.diagonal() + MIN_VARIANCE
            )
            return Gaussian.of(
                means[source_label],
                shrunk_cov,
                (counts[label] + 1) / (counts.sum() + 2),
            )

        return cls(fit_gaussian(0), fit_gaussian(1))

    def save(self, folder: str) -> None:
        """Save the model so later corpora can be scored consistently. `folder` must not already contain a model."""
        arrays = {
            name: np.stack([value, getattr(self.good, name)])
            for name, value in vars(self.poor).items()
        }
        write_arrays_exclusive(
            f"{folder}/{MODEL_FILE}", arrays | {"statistics": np.array(STATISTIC_NAMES)}
        )

    @classmethod
    def load(cls, folder: str) -> "QualityModel":
        """Load a saved model. Raise `ValueError` if its features differ from the current `STATISTIC_NAMES`."""
        arrays = map_arrays(f"{folder}/{MODEL_FILE}")
        if list(arrays["statistics"]) != list(STATISTIC_NAMES):
            raise ValueError(f"The model in {folder} was fitted on other statistics")
        return cls(
            *(
                Gaussian(*(arrays[field.name][label] for field in fields(Gaussian)))
                for label in (0, 1)
            )
        )

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a document is good, based only on its full text. Null is treated as empty."""
        score_udf = make_batch_udf(
            lambda texts: pa.array(self.probability(document_statistics(texts))),
            "double",
        )
        return score_udf(clean_text(text_column))

    def score_measured(self, statistics: Column) -> Column:
        """Compute `score` from statistics precomputed by `compute_document_statistics`."""
        return make_batch_udf(
            lambda rows: pa.array(self.probability(list_array_to_matrix(rows))),
            "double",
        )(statistics)

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return logistic(
            self.good.log_density(statistics) - self.poor.log_density(statistics)
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a `statistics` array for each document's full text, in `STATISTIC_NAMES` order.

    The result is materialised, so texts are read only once and no downstream task needs a second Python worker.
    """
    statistics_udf = make_batch_udf(
        lambda texts: matrix_to_list_array(document_statistics(texts)), "array<double>"
    )
    return staged(
        select_id_and_text(docs).select(
            "doc_id", statistics_udf(F.col("text")).alias("statistics")
        )
    )


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on `labels(doc_id, label)` and return `doc_id` and `score` for every row. Texts are read once.

    Null text is treated as empty. Duplicate rows and rows with a null id are all scored, and other
    columns are ignored.
    """
    statistics = compute_document_statistics(docs)
    model = QualityModel.fit(statistics, labels)
    return statistics.select(
        "doc_id", model.score_measured(F.col("statistics")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose own text scores at least `min_score`. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score() >= min_score)


def _compute_class_moments(batch: pa.RecordBatch) -> dict:
    """Compute each class's count, sums and sums of products, returned as the indices and values of one flat array."""
    design_matrix = np.column_stack(
        [np.ones(len(batch)), list_array_to_matrix(batch["statistics"])]
    )
    rows_by_class = (
        design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
    )
    moments = np.ravel([class_rows.T @ class_rows for class_rows in rows_by_class])
    return {"cell": np.arange(len(moments)), "amount": moments}
