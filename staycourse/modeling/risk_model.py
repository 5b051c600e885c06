"""A fitted risk model with its scoring artifacts and persistence logic."""

import gc
import json
from dataclasses import dataclass
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import DEFAULT_THRESHOLD, MODEL_FEATURES
from staycourse.explain.background import Background
from staycourse.modeling.encoder import FeatureEncoder, with_feature_array
from staycourse.modeling.learners import repartition_for_scoring, with_scores
from staycourse.sources import files
from staycourse.sources.tables import read_table, table_path, write_tables
from staycourse.sources.versions import list_committed_versions, new_version


class ModelNotFoundError(LookupError):
    """Raised when the folder contains no committed model version."""


@dataclass(frozen=True)
class RiskModel:
    """A classifier with its encoder, feature order and alert threshold.

    `held_out_ids` identifies the treatments held out from training. An explainable model also has a
    `background` that summarises its training data.
    """

    classifier: PipelineModel
    encoder: FeatureEncoder
    feature_order: tuple[str, ...] = MODEL_FEATURES
    threshold: Decimal = DEFAULT_THRESHOLD
    background: Background | None = None
    held_out_ids: DataFrame | None = None

    def with_features(self, enrollment_df: DataFrame) -> DataFrame:
        """Add the `features` array to enrollment data without refitting the encoder."""
        return with_feature_array(
            self.encoder.encode(enrollment_df), self.feature_order
        )

    def score(self, enrollment_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score batch or streaming enrollment data, returning `passthrough_cols` and `risk_score`."""
        features_df = repartition_for_scoring(
            self.with_features(enrollment_df).select(*passthrough_cols, "features")
        )
        return with_scores(self.classifier, features_df).drop("features")

    def with_split(self, treatments: DataFrame) -> DataFrame:
        """Add a `split` column: 'test' for treatments in this model's holdout set, otherwise 'train'."""
        held_out_df = (self.held_out_ids or treatments.limit(0)).selectExpr(
            "treatment_id", "'test' AS split"
        )
        return treatments.join(held_out_df, "treatment_id", "left").fillna(
            {"split": "train"}
        )

    def save(self, folder: str) -> None:
        """Save the model as a new version in `folder`. Readers see the previous version until it is committed.

        Stages are saved individually because MLlib holds several copies of a stage in memory during reads and writes.
        """
        spark = self.encoder.code_book.sparkSession
        settings = {
            "feature_order": self.feature_order,
            "medians": self.encoder.medians,
            "threshold": str(self.threshold),
            "background": self.background
            and {"cuts": self.background.cuts, "n_rows": self.background.n_rows},
        }
        tables = {"code_book": self.encoder.code_book}
        if self.background:
            tables["background"] = self.background.bins
        if self.held_out_ids:
            tables["held_out_ids"] = self.held_out_ids
        with new_version(spark, folder) as path:
            for stage_index, stage in enumerate(self.classifier.stages):
                PipelineModel([stage]).save(f"{path}/stages/{stage_index:03d}")
            write_tables(tables, path)
            files.write_text(
                spark, f"{path}/settings.json", json.dumps(settings, indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """Load the latest model using only the files in `folder`. Supports per-stage and single-pipeline layouts."""
        path = _latest_version_path(spark, folder)
        if path is None:
            raise ModelNotFoundError(
                f"No model is available in {folder}. Train one first."
            )
        settings = _read_settings(spark, path)
        background = settings["background"]
        has_held_out = files.exists(spark, table_path(path, "held_out_ids"))
        stage_paths = [
            f"{path}/stages/{name}"
            for name in files.list_folder(spark, f"{path}/stages")
        ]
        # The JVM cannot free an unused model until Python has garbage-collected every reference to it.
        gc.collect()
        pipelines = [
            PipelineModel.load(stage_path)
            for stage_path in stage_paths or [f"{path}/classifier"]
        ]
        return cls(
            classifier=PipelineModel(
                [stage for pipeline in pipelines for stage in pipeline.stages]
            ),
            encoder=FeatureEncoder(
                settings["medians"], read_table(spark, path, "code_book")
            ),
            feature_order=tuple(settings["feature_order"]),
            threshold=Decimal(settings["threshold"]),
            background=(
                Background(**background, bins=read_table(spark, path, "background"))
                if background
                else None
            ),
            held_out_ids=(
                read_table(spark, path, "held_out_ids") if has_held_out else None
            ),
        )


def load_threshold(spark: SparkSession, folder: str) -> Decimal:
    """Return the latest model's alert threshold, or the default if `folder` contains no model."""
    path = _latest_version_path(spark, folder)
    return (
        Decimal(_read_settings(spark, path)["threshold"]) if path else DEFAULT_THRESHOLD
    )


def _latest_version_path(spark: SparkSession, folder: str) -> str | None:
    versions = list_committed_versions(spark, folder)
    return versions[-1].path if versions else None


def _read_settings(spark: SparkSession, path: str) -> dict:
    return json.loads(files.read_text(spark, f"{path}/settings.json"))
