from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from staycourse.concurrency import map_concurrently
from staycourse.modeling.dataset import feature_matrix
from staycourse.sources import files, versions
from staycourse.sources.csv_files import describe_csv, read_csv, read_csv_inferred
from staycourse.sources.tables import TableFolder, create_small_table, write_table
from staycourse.sources.versions import VersionedTable, list_committed_versions
from staycourse.sources.workspace import (
    new_work_folder,
    releasing_stages,
    shared_folder,
    staged,
)
from tests.support import (
    arrow_table,
    collect_by_key,
    append_input_file,
    collect_records,
)


def test_csv_tables_conform_to_declared_schema(spark, tmp_path):
    content = (
        "age,patient_id,alcohol_use,previous_tb,note\n31.0,1,None,,x\nNaN,2,,True,y\n"
    )
    (tmp_path / "patients.csv").write_text(content)
    tables = TableFolder(spark, str(tmp_path))
    assert list(tables) == ["patients"]
    assert collect_by_key(
        tables["patients"],
        "patient_id",
        "age",
        "alcohol_use",
        "previous_tb",
        "diabetes",
        "region",
    ) == {
        1: (31, "None", None, False, None),
        2: (None, None, True, False, None),
    }


def test_read_csv_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "ages.csv").write_text("age\nforty\n")
    with pytest.raises(PySparkException, match="age is not a valid int: forty"):
        read_csv(spark, str(tmp_path / "ages.csv"), {"age": "int"}).collect()


def test_schema_inference_scans_all_rows(spark, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text(
        "n,P(x.y),on,flag,code,blank\n"
        + "1,2,2024-01-31,TRUE,7,\n" * 2000
        + ",2.5,,false,7d,\n"
    )
    assert collect_by_key(describe_csv(spark, str(path)), "column_name", "kind") == {
        "n": "integer",
        "P(x.y)": "number",
        "on": "date",
        "flag": "boolean",
        "code": "text",
        "blank": "empty",
    }
    assert tuple(read_csv_inferred(spark, str(path)).first()) == (
        1,
        2.0,
        date(2024, 1, 31),
        True,
        "7",
        None,
    )


def test_missing_csv_returns_empty_dataframe(spark, tmp_path):
    assert read_csv_inferred(spark, str(tmp_path / "absent.csv")).isEmpty()


def test_upserts_survive_failures_replays_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "CHANGES_BETWEEN_SNAPSHOTS", 2)
    monkeypatch.setattr(versions, "MARKERS_PER_PAGE", 4)
    table = VersionedTable(spark, str(tmp_path), "key")
    expected = {}
    assert table.read() is None
    for batch_id in range(5):
        changes = {0: batch_id, batch_id: batch_id}
        changes_df = create_small_table(
            spark, list(changes.items()), {"key": "int", "value": "int"}
        ).coalesce(1)
        table.upsert(changes_df, batch_id)
        if batch_id == 3:
            table.upsert(changes_df, batch_id)
            with pytest.raises(PySparkException, match="stopped"):
                table.upsert(
                    changes_df.selectExpr("key", "int(raise_error('stopped')) AS value")
                )
        expected |= changes
        assert collect_by_key(table.read(), "key", "value") == expected
    assert collect_records(table.read(before=1)) == [{"key": 0, "value": 0}]
    version_kinds = [
        version.kind for version in list_committed_versions(spark, str(tmp_path))
    ]
    assert version_kinds == ["snapshot", "changes", "changes", "snapshot", "changes"]


def test_write_table_overwrites_only_library_outputs(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "ours")
    assert write_table(spark.range(2), str(tmp_path), "ours").count() == 2
    (tmp_path / "theirs.parquet").write_text("someone else's file")
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), str(tmp_path), "theirs")
    assert (tmp_path / "theirs.parquet").read_text() == "someone else's file"


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first_path = new_work_folder(spark, "x")
    second_path = new_work_folder(spark, "x")
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_shared_folder_defaults_to_warehouse_without_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    )
    assert shared_folder(session) == "hdfs:///warehouse/_staycourse"


def test_releasing_stages_deletes_only_files_staged_in_its_scope(spark):
    outer_df = staged(spark.range(3))
    with releasing_stages(spark):
        (inner_df,) = map_concurrently(spark, staged, [spark.range(2)])
        assert files.exists(spark, inner_df.inputFiles()[0])
    assert not files.exists(spark, inner_df.inputFiles()[0]) and outer_df.count() == 3


def test_upserts_prune_old_versions_from_current_run_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "CHANGES_BETWEEN_SNAPSHOTS", 1)
    VersionedTable(spark, str(tmp_path), "id").upsert(spark.range(1), 0)
    table = VersionedTable(spark, str(tmp_path), "id")
    for batch_id in range(1, 12):
        table.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(int(path.name[:12]) for path in tmp_path.glob("0*")) == [
        0,
        8,
        9,
        10,
        11,
    ]
    assert (table.read().count(), table.read(before=9).count()) == (12, 9)


def test_csv_and_parquet_features_match_with_missing_columns(spark, tmp_path):
    treatments_table = arrow_table(
        "treatments", [{"treatment_id": 1, "patient_id": 1, "outcome": "Cured"}]
    )
    for fmt in ("csv", "parquet"):
        append_input_file(tmp_path / fmt, "treatments", treatments_table)
    (tmp_path / "csv" / "patients.csv").write_text("patient_id,age\n1,30\n")
    patients_table = arrow_table("patients", [{"patient_id": 1, "age": 30}])
    append_input_file(
        tmp_path / "parquet", "patients", patients_table.select(["patient_id", "age"])
    )

    from_csv, from_parquet = (
        collect_records(feature_matrix(spark, str(tmp_path / fmt)))
        for fmt in ("csv", "parquet")
    )

    assert from_csv == from_parquet
    patients_df = TableFolder(spark, str(tmp_path / "parquet"))["patients"]
    assert collect_by_key(
        patients_df, "patient_id", "household_contacts", "diabetes", "region"
    ) == {1: (0, False, None)}
