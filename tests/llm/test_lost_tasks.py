"""Test that operators that write files or exchange counts return the same rows when tasks are retried."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData, PandasCogroupedOps
from pyspark.sql.classic.dataframe import DataFrame

from staycourse.llm import queries
from tests.support import collect_records


def fail_first_attempts(monkeypatch: pytest.MonkeyPatch, marker_dir: Path) -> None:
    """Fail each task once, after it writes files but before it reports success, and record it in `marker_dir`."""

    def raise_on_first_attempt(result=None):
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("This loss is made up for the test")
        return result

    def wrap_partition_func(func):
        def wrapper(batches):
            yield from func(batches)
            raise_on_first_attempt()

        return wrapper

    def patch_method(cls, name, wrap):
        original = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda self, func, schema: original(self, wrap(func), schema)
        )

    patch_method(DataFrame, "mapInArrow", wrap_partition_func)
    patch_method(
        GroupedData,
        "applyInArrow",
        lambda func: lambda group: raise_on_first_attempt(func(group)),
    )
    patch_method(
        PandasCogroupedOps,
        "applyInArrow",
        lambda func: lambda left, right: raise_on_first_attempt(func(left, right)),
    )


@pytest.mark.parametrize(
    "query, key",
    [
        (queries.token_shard_roundtrip, "doc_id"),
        (queries.warc_roundtrip, "page_id"),
        (queries.bpe_roundtrip, "doc_id"),
        (queries.kneser_ney_scores, "doc_id"),
        (queries.weighted_minhash_classes, "doc_id"),
    ],
)
def test_task_retries_do_not_change_results(
    spark, small_dir, monkeypatch, tmp_path, query, key
):
    baseline = collect_records(query(spark, small_dir))
    fail_first_attempts(monkeypatch, tmp_path)
    retried = collect_records(query(spark, small_dir))

    assert baseline and any(tmp_path.iterdir())
    assert sorted(retried, key=lambda row: row[key]) == sorted(
        baseline, key=lambda row: row[key]
    )
