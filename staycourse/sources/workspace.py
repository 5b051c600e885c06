"""Stage and checkpoint intermediate results in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staycourse.sources import files

_owned_staging_folders: ContextVar[list[str] | None] = ContextVar(
    "own_stages", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Where that is unset, a hidden one in Spark's warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(
            configured_dir
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_staycourse"
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/staycourse-{purpose}-{uuid.uuid4().hex}"


def new_staging_folder(spark: SparkSession) -> str:
    """Return a new staging path, registered for cleanup by any enclosing `releasing_stages` block."""
    path = new_work_folder(spark, "stage")
    if (staging_folders := _owned_staging_folders.get()) is not None:
        staging_folders.append(path)
    return path


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the block's staging folders on exit, so that copies of patient data don't accumulate.

    Anything needed afterwards must be saved within the block. Spark cleans up checkpoints itself when
    `spark.cleaner.referenceTracking.cleanCheckpoints` is enabled, as it is by `build_session`.
    """
    staging_folders: list[str] = []
    token = _owned_staging_folders.set(staging_folders)
    try:
        yield
    finally:
        _owned_staging_folders.reset(token)
        for path in staging_folders:
            files.remove_owned_path(spark, path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, preserving its partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, for wide tables whose readers benefit from column pruning."""
    path = new_staging_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
