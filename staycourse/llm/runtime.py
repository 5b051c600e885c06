"""Utilities for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

import ctypes
import io
import math
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycourse.llm.arrays import run_offsets
from staycourse.llm.storage import new_file
from staycourse.sources.workspace import new_work_folder

# Intermediate arrays take tens of times as much memory as the input text.
BATCH_BYTES = 2**20
BYTES_PER_ROW = 64

# Spark's default Arrow batches reach 64 MB for text, and both the JVM and Python retain the buffers long after use.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 2**20

Columns = Mapping[str, object]

_prepared_contexts = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            pending = [("staycourse", files("staycourse"))]
            for name, entry in pending:
                if entry.is_dir():
                    pending.extend(
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    )
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        zip_path = f"{new_work_folder(spark, 'code')}.zip"
        with new_file(zip_path) as output:
            output.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _prepared_contexts.add(spark.sparkContext)


def clean_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and cleaned `text`, to avoid name collisions with columns that operators add."""
    return docs.select(F.col("doc_id").cast("long"), clean_text())


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_num_partitions(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the partition count for a target `partition_size`, with the default parallelism as a minimum."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def deterministic_uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), 2**53) / 2**53


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample approximately `max_rows` rows, and never more, by hashing a unique key.

    Rows are filtered before the sort, so each task emits only its portion of the sample.
    """
    sample_key = deterministic_uniform(key)
    return (
        df.where(sample_key < max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def split_batches(batches: Iterable, max_bytes: int = BATCH_BYTES) -> Iterator:
    """Split record batches or arrays into even slices of about `max_bytes`. Oversized rows are not split."""
    for batch in batches:
        row_bytes = np.full(len(batch), BYTES_PER_ROW)
        for column in batch.columns if isinstance(batch, pa.RecordBatch) else [batch]:
            if pa.types.is_list(column.type):
                row_bytes += 4 * column.value_lengths().fill_null(0).to_numpy()
            elif column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        n_slices = max(round(row_bytes.sum() / max_bytes), 1)
        boundaries = run_offsets(
            (np.cumsum(row_bytes) - 1) * n_slices // max(row_bytes.sum(), 1)
        )
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so reused workers don't accumulate the peak allocations of earlier stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_arrow_table(
    columns: Columns, schema: pa.Schema, n_input_bytes: int
) -> pa.Table:
    if n_input_bytes > BATCH_BYTES:
        _release_unused_memory()
    return pa.table(columns, schema=schema)


def _resolve_schemas(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to values."""
    prepare_session(df.sparkSession)
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(columns, arrow_schema) for columns in transform(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(transform_partition, spark_schema)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `transform` to each size-bounded, non-empty batch. It may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(transform, split_batches(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, transform: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `transform` to each group. It may return any number of rows. The caller must bound the group size."""
    prepare_session(df.sparkSession)
    spark_schema, arrow_schema = _resolve_schemas(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(transform(group), arrow_schema, group.nbytes),
        spark_schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    transform: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `transform` to each pair of groups. See `map_groups`."""
    prepare_session(left.sparkSession)
    spark_schema, arrow_schema = _resolve_schemas(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: _to_arrow_table(transform(lhs, rhs), arrow_schema, lhs.nbytes),
        spark_schema,
    )


def make_batch_udf(
    transform: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over size-bounded, non-empty batches. Each nested call uses a separate Python worker."""
    prepare_session(SparkSession.active())

    def transform_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(transform, split_batches(arrays, max_bytes))
        _release_unused_memory()

    return F.arrow_udf(transform_batches, return_type)


def collect_first_and_clean_shuffles(agg_df: DataFrame) -> Row:
    """Collect a single-row aggregate and delete its shuffle files without waiting for garbage collection."""
    rdd = agg_df.rdd
    (row,) = rdd.collect()
    rdd.cleanShuffleDependencies(blocking=True)
    return row
