"""Export and reload tables as CSV, for tools that can't read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.concurrency import map_concurrently
from staycourse.plans.cohort import closed_treatments
from staycourse.sources import files
from staycourse.sources.csv_files import describe_csv, read_csv, write_csv
from staycourse.sources.schemas import REGISTRY_TABLES, content_columns
from staycourse.sources.tables import TableFolder, Tables
from staycourse.sources.workspace import new_work_folder


def export_registry(
    spark: SparkSession, tables: Tables, out_dir: str
) -> dict[str, DataFrame]:
    """Write the four registry tables as CSV, and read each back with its declared schema."""

    def export_table(name: str) -> DataFrame:
        columns = content_columns(name)
        return read_csv(
            spark, write_csv(tables[name].selectExpr(*columns), out_dir, name), columns
        )

    return dict(
        zip(REGISTRY_TABLES, map_concurrently(spark, export_table, REGISTRY_TABLES))
    )


def registry_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the four raw tables as CSV and return the reloaded visits. Only empty strings become null."""
    out_dir = out_dir or new_work_folder(spark, "export")
    files.require_distinct_folders(spark, data_dir, out_dir)
    return export_registry(spark, TableFolder(spark, data_dir), out_dir)["visits"]


def processed_csv_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cohort as CSV, and report the column types found by schema inference."""
    cohort_df = closed_treatments(TableFolder(spark, data_dir))
    return describe_csv(
        spark,
        write_csv(cohort_df, out_dir or new_work_folder(spark, "export"), "cohort"),
    )
