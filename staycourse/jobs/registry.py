"""Load raw tables into the registry and quarantine rows that fail validation."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from staycourse.concurrency import map_concurrently
from staycourse.functions.sql import (
    explode_structs,
    assign,
    case_when,
    literal,
    lookup,
    aliased_columns,
    over,
    named_struct,
)
from staycourse.operators.audits import violated_rules_expr
from staycourse.operators.joins import DimensionTable, find_hot_keys, join_by_key
from staycourse.operators.rows import repeat_rows, union_all
from staycourse.plans.quality import RULES
from staycourse.sources import files
from staycourse.sources.schemas import CARE_TABLES, SCHEMAS, to_ddl, get_primary_key
from staycourse.sources.tables import (
    TableFolder,
    read_table,
    table_path,
    with_defaults,
    write_tables,
)
from staycourse.sources.workspace import new_work_folder

STATUSES = ("repeat", "invalid", "orphan", "loaded")
IS_REJECTED = "status <> 'loaded'"
REJECTION_REASONS = {
    "repeat": "another row has this id",
    "orphan": "the patient is not loaded",
}


def classify_rows(
    df: DataFrame, table: str, loaded_patients_df: DataFrame | None
) -> DataFrame:
    """Add `status` and `reason` columns. Per primary key, all rows but the first in value order are duplicates.

    If there are hot keys, identical rows are pre-aggregated into one with an `n_copies` count before the shuffle by key.

    Loaded patients are joined with a sort-merge join. Spark underestimates the size of the id column of a
    well-compressed table, and would otherwise collect millions of ids on the driver for a broadcast.
    """
    if loaded_patients_df is None:
        linked_df = assign(df, has_patient="true")
    else:
        patient_ids_df = loaded_patients_df.selectExpr(
            "patient_id", "true AS has_patient"
        ).hint("merge")
        linked_df = join_by_key(df, "patient_id", DimensionTable(patient_ids_df))
    if find_hot_keys(df, get_primary_key(table)):
        counted_df = linked_df.groupBy(linked_df.columns).agg(
            *aliased_columns(n_copies="count(*)")
        )
    else:
        counted_df = assign(linked_df, n_copies="1L")
    row_number_expr = f"row_number() {over([get_primary_key(table)], df.columns)}"
    validated_df = assign(
        counted_df, place=row_number_expr, broken=violated_rules_expr(RULES[table])
    )
    rejection_cases = {
        "place > 1": "repeat",
        "broken IS NOT NULL": "invalid",
        "has_patient IS NULL": "orphan",
    }
    status_expr = case_when(rejection_cases, "loaded")
    reason_expr = f"coalesce({lookup('status', REJECTION_REASONS)}, broken)"
    return validated_df.select(
        *df.columns,
        "n_copies",
        *aliased_columns(status=status_expr, reason=reason_expr),
    )


def load_table(
    df: DataFrame, table: str, out_dir: str, loaded_patients_df: DataFrame | None = None
) -> DataFrame:
    """Write `<table>` and `quarantine/<table>`, and return their row counts by status.

    All rows are written once to a staging directory partitioned by status. The files of the loaded rows
    are then moved into the table, so only the few rejected rows are rewritten.
    """
    spark = df.sparkSession
    classified_df = classify_rows(with_defaults(df, table), table, loaded_patients_df)
    duplicates_df = assign(
        classified_df.filter("n_copies > 1"),
        n_copies="n_copies - 1",
        status="'repeat'",
        reason=literal(REJECTION_REASONS["repeat"]),
    )
    all_rows_df = classified_df.drop("n_copies").unionByName(
        repeat_rows(duplicates_df, "n_copies")
    )
    staging_dir = f"{out_dir}/_draft-{uuid.uuid4().hex}"
    try:
        all_rows_df.write.partitionBy("status", "reason").parquet(staging_dir)
        staged_df = spark.read.schema(all_rows_df.schema).parquet(staging_dir)
        outputs = {
            table: staged_df.drop("status", "reason").limit(0),
            f"quarantine/{table}": staged_df.filter(IS_REJECTED),
        }
        _, quarantined_df = write_tables(outputs, out_dir).values()
        for reason_partition in files.list_folder(
            spark, f"{staging_dir}/status=loaded"
        ):
            files.move_folder_contents(
                spark,
                f"{staging_dir}/status=loaded/{reason_partition}",
                table_path(out_dir, table),
            )
    finally:
        files.remove_owned_path(spark, staging_dir)

    loaded_df = spark.read.schema(to_ddl(SCHEMAS[table])).parquet(
        table_path(out_dir, table)
    )
    statuses_df = loaded_df.selectExpr("'loaded' AS status").unionByName(
        quarantined_df.select("status")
    )
    counts_df = statuses_df.agg(
        *aliased_columns(
            **{f"n_{status}": f"count_if(status = '{status}')" for status in STATUSES}
        )
    )
    return counts_df.select(
        explode_structs(
            named_struct(
                table_name=literal(table), status=literal(status), n_rows=f"n_{status}"
            )
            for status in STATUSES
        )
    )


def registry_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the four raw tables into the registry, enforcing its constraints, and return row counts by status.

    Patients are loaded first because care records must reference a loaded patient. Each run fully overwrites
    the tables, so reruns create no duplicates. `out_dir` can then be used as any query's `data_dir`.
    """
    out_dir = out_dir or new_work_folder(spark, "registry")
    files.require_distinct_folders(spark, data_dir, out_dir)
    raw_tables = TableFolder(spark, data_dir)
    patient_counts_df = load_table(
        raw_tables.as_stored("patients"), "patients", out_dir
    )
    patients_df = read_table(spark, out_dir, "patients")
    care_counts_dfs = map_concurrently(
        spark,
        lambda name: load_table(raw_tables.as_stored(name), name, out_dir, patients_df),
        CARE_TABLES,
    )
    return union_all([patient_counts_df, *care_counts_dfs])
