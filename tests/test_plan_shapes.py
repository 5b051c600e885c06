"""Regression tests for the physical plan properties that queries need to scale."""

import re

import pytest

from staycourse.jobs.registry import classify_rows
from staycourse.operators.rows import build_id_range_filter
from staycourse.plans import cohort, quality, visits
from staycourse.sources.tables import TableFolder
from staycourse.sources.versions import VersionedTable
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    write_input_tables,
    session_settings,
    make_records,
)


@pytest.fixture
def plan_of(spark, small_dir):
    with session_settings(spark, LARGE_DATA_CONF):
        yield lambda query: get_executed_plan(query(spark, small_dir))


def test_master_table_shuffles_each_input_once(plan_of):
    plan = plan_of(cohort.master_table)
    assert (
        plan.count("FileScan")
        == plan.count("Exchange hashpartitioning(patient_id")
        == plan.count("Exchange")
        == 4
    )


def test_constraint_checks_scan_each_table_once(plan_of):
    assert plan_of(quality.care_constraint_check).count("FileScan") == 3


def test_registry_does_not_broadcast_all_patient_ids(spark, small_dir):
    tables = TableFolder(spark, small_dir)
    plan = get_executed_plan(
        classify_rows(tables["visits"], "visits", tables["patients"])
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("query", [cohort.patient_analytics])
def test_plan_has_no_nested_loop_joins_windows_or_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|Window", plan_of(query)
    )


def test_patient_with_many_retests_does_not_cause_partition_skew(spark, tmp_path):
    labs = make_records(
        "result_id patient_id test_month",
        *((i, 1, (0, 2, 5)[i % 3]) for i in range(450))
    )
    treatments = make_records(
        "treatment_id patient_id outcome", *((i, i, "Cured") for i in range(1, 101))
    )
    folder = write_input_tables(
        tmp_path, patients=treatments, treatments=treatments, lab_results=labs
    )
    partition_counts_df = (
        cohort.patient_analytics(spark, folder)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 150**3 + 99
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_id_range_filter_is_pushed_down_to_every_versioned_table_scan(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id", ordered=True)
    for batch_df in (spark.range(1000), spark.range(5, 9)):
        table.upsert(batch_df.selectExpr("id", "1 AS value"))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            table.read().filter(build_id_range_filter(spark.range(7, 8), "id"))
        )
    assert plan.count("GreaterThanOrEqual(id,7)") == plan.count("FileScan") > 1
