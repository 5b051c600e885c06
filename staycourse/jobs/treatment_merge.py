"""Upsert late-arriving outcomes, corrections and new courses into the treatments table."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.functions.sql import assign
from staycourse.operators.rows import get_latest_per_key
from staycourse.sources.schemas import content_columns
from staycourse.sources.tables import TableFolder
from staycourse.sources.versions import VersionedTable
from staycourse.sources.workspace import new_work_folder

UPDATE_ORDER_COLUMNS = ("recorded_at", "update_id")


def with_null_update_metadata(treatments_df: DataFrame) -> DataFrame:
    """Add null `recorded_at` and `update_id` columns to the original rows, so any update supersedes them."""
    return assign(
        treatments_df.drop("created_at"),
        recorded_at="CAST(NULL AS timestamp_ntz)",
        update_id="bigint(NULL)",
    )


def get_latest_updates(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each treatment's latest update if it is newer than the target row, which is attached as `previous`.

    Target rows retain `recorded_at` and `update_id`, so duplicates, arrival order and batching don't affect the merge.
    """
    latest_df = get_latest_per_key(updates_df, ["treatment_id"], UPDATE_ORDER_COLUMNS)
    matched_df = target_df.join(latest_df, "treatment_id", "left_semi").selectExpr(
        "treatment_id", "struct(*) AS previous"
    )
    is_newer = "(recorded_at, update_id) > (previous.recorded_at, previous.update_id)"
    return latest_df.join(matched_df, "treatment_id", "left").filter(
        f"previous.update_id IS NULL OR {is_newer}"
    )


def merge_updates(table: VersionedTable, updates_df: DataFrame) -> None:
    """Upsert a batch of updates as a single table version containing only the changed rows."""
    target_df = table.read()
    change_kind_expr = "IF(previous IS NULL OR previous.change_kind = 'inserted', 'inserted', 'updated')"
    table.upsert(
        assign(
            get_latest_updates(target_df, updates_df), change_kind=change_kind_expr
        ).selectExpr(*target_df.columns)
    )


def treatment_outcome_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert treatment updates into the versioned treatments table, and return the merged table.

    The first run initializes the table from the original rows. An interrupted merge leaves it unchanged.
    """
    tables = TableFolder(spark, data_dir)
    table = VersionedTable(
        spark,
        f"{out_dir or new_work_folder(spark, 'merge')}/treatments",
        "treatment_id",
    )
    if table.read() is None:
        table.replace(
            assign(
                with_null_update_metadata(tables["treatments"]), change_kind="'kept'"
            )
        )
    merge_updates(table, tables["treatment_updates"])
    return table.read().selectExpr(
        *content_columns("treatments"), "update_id", "change_kind"
    )
