"""Process patient erasure requests with a cascading delete across all linked tables."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.functions.sql import aliased_columns
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.plans.quality import union_table_reports
from staycourse.plans.worklists import requested_patients
from staycourse.sources import files
from staycourse.sources.schemas import PATIENT_LINKED_TABLES
from staycourse.sources.tables import TableFolder, write_tables
from staycourse.sources.workspace import new_work_folder, staged

ERASURE_TABLES = ("patients", *PATIENT_LINKED_TABLES)


def _build_audit_counts(
    before_df: DataFrame, after_df: DataFrame, erased_ids_df: DataFrame
) -> DataFrame:
    """Return the audit counts for one table. Each is computed independently so they can be reconciled."""
    deleted_df = join_by_key(
        before_df.select("patient_id"),
        "patient_id",
        DimensionTable(erased_ids_df, "left_semi"),
    )
    counts_df = (
        before_df.agg(*aliased_columns(n_before="count(*)"))
        .unionByName(
            deleted_df.agg(
                *aliased_columns(
                    n_deleted="count(*)", n_patients="count(DISTINCT patient_id)"
                )
            ),
            True,
        )
        .unionByName(after_df.agg(*aliased_columns(n_after="count(*)")), True)
    )
    return counts_df.agg(
        *aliased_columns(
            **{
                name: f"max({name})"
                for name in ("n_before", "n_deleted", "n_after", "n_patients")
            }
        )
    )


def patient_cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five patient-linked tables, excluding registered patients who requested erasure.

    The input is never modified, so rerunning the job completes an interrupted erasure.
    """
    out_dir = out_dir or new_work_folder(spark, "erasure")
    files.require_distinct_folders(spark, data_dir, out_dir)
    tables = TableFolder(spark, data_dir)
    requested_ids_df = requested_patients(tables["record_requests"], "erase")
    erased_ids_df = staged(
        tables["patients"]
        .select("patient_id")
        .join(requested_ids_df, "patient_id", "left_semi")
    )
    retained_tables = {
        name: join_by_key(
            tables[name], "patient_id", DimensionTable(erased_ids_df, "left_anti")
        )
        for name in ERASURE_TABLES
    }
    written_tables = write_tables(
        {
            name: df.selectExpr(*tables[name].columns)
            for name, df in retained_tables.items()
        },
        out_dir,
    )
    return union_table_reports(
        ERASURE_TABLES,
        lambda name: _build_audit_counts(
            tables[name], written_tables[name], erased_ids_df
        ),
    )
