"""Hand labels and held-out folds for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`. Depends only on `doc_id`, so it is reproducible across runs and tools."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls, other values and documents with conflicting labels."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")
