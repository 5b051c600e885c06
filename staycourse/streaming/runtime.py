"""Read input tables as streams and start checkpointed streaming queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staycourse.sources import files
from staycourse.sources.schemas import SCHEMAS, to_ddl
from staycourse.sources.tables import table_path

# Duplicates can arrive arbitrarily late, so deduplication state never expires. Keep it on disk rather than
# on the heap, and checkpoint only each batch's changes. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files more than a week older than the newest one, which could skip backfills.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an interval such as '1 minute', the query processes available data and stops."""

    every: str | None = None
    files_per_batch: int = 1000


def read_table_stream(
    spark: SparkSession, folder: str, name: str, trigger: Pace
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    path = table_path(folder, name)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(to_ddl(SCHEMAS[name])).parquet(path)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    A streaming `dropDuplicates` shuffles all rows with the same key to one task. Deduplicating within
    each Arrow batch first limits skew when a hot key makes up much of the stream.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger: Pace,
    n_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a query from its checkpoint, leaving the session configuration unchanged.

    A new query uses `n_partitions` state store partitions, unless the session sets its own shuffle partitions.
    """
    settings = STATE_SETTINGS | (
        {"spark.sql.shuffle.partitions": str(n_partitions)} if n_partitions else {}
    )
    trigger_kwargs = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        return (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
