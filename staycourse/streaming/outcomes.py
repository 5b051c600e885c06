"""Incrementally update regional outcome rates as outcomes are reported, corrected or reopened.

A ledger stores each treatment's current contribution. An update retracts that contribution and adds the
new one, so a micro-batch adjusts the totals without a full recompute. The ledger is sorted by treatment
ID, and each micro-batch reads only the affected ID ranges.
"""

from pyspark.sql import DataFrame, SparkSession

from staycourse.functions.arithmetic import percent
from staycourse.functions.clinical import (
    IS_CLOSED,
    IS_DROPOUT,
    IS_SUCCESS,
    coalesce_unknown,
)
from staycourse.functions.sql import assign, aliased_columns
from staycourse.jobs.treatment_merge import (
    UPDATE_ORDER_COLUMNS,
    with_null_update_metadata,
    get_latest_updates,
)
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.operators.rows import build_id_range_filter, union_all
from staycourse.sources.tables import TableFolder
from staycourse.sources.versions import VersionedTable
from staycourse.sources.workspace import new_work_folder
from staycourse.streaming.runtime import Pace, start, read_table_stream

COUNTS = {"n_closed": IS_CLOSED, "n_dropouts": IS_DROPOUT, "n_success": IS_SUCCESS}


def build_ledger_entries(versions: DataFrame, patients: DataFrame) -> DataFrame:
    """Enrich treatment versions with the patient's `region`, or null if they don't count toward the rates."""
    regions = DimensionTable(
        patients.select(
            "patient_id", *aliased_columns(region=coalesce_unknown("region"))
        )
    )
    enriched = join_by_key(
        versions.select("treatment_id", "patient_id", "outcome", *UPDATE_ORDER_COLUMNS),
        "patient_id",
        regions,
    )
    return enriched.select(
        "treatment_id",
        *UPDATE_ORDER_COLUMNS,
        "outcome",
        *aliased_columns(region=f"IF({IS_CLOSED}, region, NULL)"),
    )


def _count_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.filter("region IS NOT NULL").select(
        "region",
        *aliased_columns(
            **{
                name: f"IF({condition}, {sign}L, 0L)"
                for name, condition in COUNTS.items()
            }
        ),
    )


def _compute_rates(*contributions: DataFrame) -> DataFrame:
    totals = (
        union_all(contributions)
        .groupBy("region")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in COUNTS}))
    )
    return assign(
        totals.filter("n_closed > 0"),
        dropout_pct=percent("n_dropouts", "n_closed"),
        success_pct=percent("n_success", "n_closed"),
    )


def apply_updates(
    ledger: VersionedTable,
    rates: VersionedTable,
    updates: DataFrame,
    patients: DataFrame,
    version: int,
) -> None:
    """Write a new version of both tables. Only earlier versions are read, so replays are idempotent."""
    entries = build_ledger_entries(
        updates, patients.filter(build_id_range_filter(updates, "patient_id"))
    )
    changes = get_latest_updates(
        ledger.read(before=version).filter(
            build_id_range_filter(updates, "treatment_id")
        ),
        entries,
    ).persist()
    try:
        ledger.upsert(changes.drop("previous"), version)
        previous_totals = rates.read(before=version).select("region", *COUNTS)
        additions = _count_deltas(changes, 1)
        retractions = _count_deltas(changes.select("previous.*"), -1)
        rates.replace(_compute_rates(previous_totals, additions, retractions), version)
    finally:
        changes.unpersist()


def stream_outcome_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Maintain regional dropout and success rates, bootstrapping from the treatments table."""
    out_dir = out_dir or new_work_folder(spark, "stream")
    ledger = VersionedTable(
        spark, f"{out_dir}/outcome_ledger", "treatment_id", ordered=True
    )
    rates = VersionedTable(spark, f"{out_dir}/outcome_rates")
    if rates.read() is None:
        tables = TableFolder(spark, data_dir)
        ledger.replace(
            build_ledger_entries(
                with_null_update_metadata(tables["treatments"]), tables["patients"]
            ),
            0,
        )
        rates.replace(_compute_rates(_count_deltas(ledger.read(), 1)), 0)

    def apply_batch(updates: DataFrame, batch_id: int) -> None:
        apply_updates(
            ledger,
            rates,
            updates,
            TableFolder(spark, data_dir)["patients"],
            batch_id + 1,
        )

    writer = read_table_stream(
        spark, data_dir, "treatment_updates", trigger
    ).writeStream.foreachBatch(apply_batch)
    start(spark, writer, f"{rates.folder}/_checkpoint", trigger).awaitTermination()
    return rates.read()
