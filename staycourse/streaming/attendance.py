"""Streaming attendance metrics. Each visit is counted once, even if it is duplicated or arrives late."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.domain import LOW_ATTENDANCE_PCT
from staycourse.functions.arithmetic import percent, rounded_percent
from staycourse.functions.clinical import HAS_SERIOUS_SIDE_EFFECTS, coalesce_unknown
from staycourse.functions.sql import assign, aliased_columns
from staycourse.sources.tables import TableFolder
from staycourse.sources.versions import VersionedTable
from staycourse.sources.workspace import new_work_folder
from staycourse.streaming.runtime import (
    Pace,
    deduplicate_stream,
    start,
    read_table_stream,
)

MONTHLY_COUNTS = {
    "n_visits": "count(*)",
    "n_attended": "count_if(attendance)",
    "n_severe_side_effects": f"count_if({HAS_SERIOUS_SIDE_EFFECTS})",
}


def running_visit_metrics(visits: DataFrame) -> DataFrame:
    """Return a streaming aggregate of attendance, adherence and the low-attendance alert per patient."""
    projected = visits.select(
        "visit_id", "patient_id", "visit_date", "attendance", "adherence_score"
    )
    deduplicated = deduplicate_stream(
        projected.filter("patient_id IS NOT NULL"), "visit_id"
    )
    return deduplicated.groupBy("patient_id").agg(
        *aliased_columns(
            n_visits="count(*)",
            n_attended="count_if(attendance)",
            n_missed="count_if(NOT attendance)",
            attendance_rate_pct=rounded_percent("n_attended", "n_visits", 2),
            low_attendance=f"attendance_rate_pct < {LOW_ATTENDANCE_PCT}",
            avg_adherence="avg(adherence_score)",
            last_visit_date="max(visit_date)",
        )
    )


def update_monthly_counts(
    previous_totals: DataFrame | None, new_visits: DataFrame, patients: DataFrame
) -> DataFrame:
    """Add new visits to the monthly totals, pre-aggregating by patient and month before the join."""
    grouped = new_visits.groupBy(
        "patient_id", *aliased_columns(month_start="trunc(visit_date, 'month')")
    )
    counts = grouped.agg(*aliased_columns(**MONTHLY_COUNTS)).join(
        patients, "patient_id"
    )
    counts = counts.select(
        *aliased_columns(region=coalesce_unknown("region")),
        "month_start",
        *MONTHLY_COUNTS,
    )
    if previous_totals is not None:
        counts = counts.unionByName(previous_totals.drop("attendance_pct"))
    totals = counts.groupBy("region", "month_start").agg(
        *aliased_columns(**{name: f"sum({name})" for name in MONTHLY_COUNTS})
    )
    return assign(totals, attendance_pct=percent("n_attended", "n_visits"))


def stream_visit_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Maintain per-patient attendance, adherence and alerts. Each micro-batch upserts only changed patients."""
    table = VersionedTable(
        spark,
        f"{out_dir or new_work_folder(spark, 'stream')}/visit_metrics",
        "patient_id",
    )
    metrics = running_visit_metrics(
        read_table_stream(spark, data_dir, "visits", trigger)
    )
    writer = metrics.writeStream.outputMode("update").foreachBatch(table.upsert)
    start(spark, writer, f"{table.folder}/_checkpoint", trigger).awaitTermination()
    return table.read() or spark.createDataFrame([], metrics.schema)


def stream_monthly_attendance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Maintain attendance and serious side effect counts by region and month. Late visits update past months."""
    table = VersionedTable(
        spark, f"{out_dir or new_work_folder(spark, 'stream')}/monthly_attendance"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return update_monthly_counts(
            table.read(before=batch_id), batch, TableFolder(spark, data_dir)["patients"]
        )

    visits = read_table_stream(spark, data_dir, "visits", trigger).filter(
        "patient_id IS NOT NULL AND visit_date IS NOT NULL"
    )
    projected = visits.select(
        "visit_id", "patient_id", "visit_date", "attendance", "side_effects"
    )
    deduplicated = deduplicate_stream(projected, "visit_id")
    writer = deduplicated.writeStream.foreachBatch(
        lambda batch, batch_id: table.replace(merge_batch(batch, batch_id), batch_id)
    )
    start(spark, writer, f"{table.folder}/_checkpoint", trigger).awaitTermination()
    return table.read() or merge_batch(
        spark.createDataFrame([], deduplicated.schema), 0
    )
