import runpy
import sys
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents
from tests.support import collect_by_key, collect_records, read_stored_rows


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, word_bpe, tmp_path
):
    token_ids = collect_by_key(
        corpus_pipeline.run(spark, medium_dir, str(tmp_path)), "doc_id", "token_ids"
    )

    filtered = [
        read_stored_rows(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stages = [
        {row["doc_id"]: row for row in table}
        for table in (read_stored_rows(medium_dir, "documents"), *filtered)
    ]
    assert all(
        len(after) < len(before) and after.items() <= before.items()
        for before, after in pairwise(stages)
    )
    _, non_toxic, high_quality, deduplicated, decontaminated = stages

    labels = read_stored_rows(medium_dir, "labels")
    for stage_output, column, drop_label, stage_input in (
        (non_toxic, "toxic", 1, stages[0]),
        (high_quality, "quality", 0, non_toxic),
    ):
        outcomes = [
            (row[column] == drop_label, row["doc_id"] not in stage_output)
            for row in labels
            if row["doc_id"] in stage_input
        ]
        assert sum(
            should_drop != was_dropped for should_drop, was_dropped in outcomes
        ) <= 0.03 * len(outcomes)
    assert (
        len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
        > 0.8 * len(high_quality)
    )
    benchmark_items = [row["text"] for row in read_stored_rows(medium_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, row in deduplicated.items()
        if any(item in row["text"] for item in benchmark_items)
    }
    assert decontaminated.keys() == deduplicated.keys() - contaminated_ids
    hf_tokenizer = Tokenizer.from_file(word_bpe)
    assert token_ids == {
        i: hf_tokenizer.encode(row["text"], add_special_tokens=False).ids
        for i, row in decontaminated.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, name, stage
):
    result_df = stage(spark, odd_docs, small_dir)
    if name == "bpe":
        assert result_df.count() == odd_docs.count()
    else:
        output_rows = collect_records(result_df)
        input_rows = collect_records(odd_docs)
        assert output_rows and all(row in input_rows for row in output_rows)
    empty_df = stage(spark, odd_docs.limit(0), small_dir)
    assert empty_df.isEmpty() and empty_df.columns == result_df.columns


def test_cli_saves_query_result(spark, tmp_path, monkeypatch):
    files_df = documents(spark, {1: "Released under the MIT License."}).selectExpr(
        "*", "'notes.txt' AS path"
    )
    files_df.write.parquet(f"{tmp_path}/files.parquet")
    monkeypatch.setattr(
        sys,
        "argv",
        ["staycourse.llm", "file_licenses", str(tmp_path), "--save-to", str(tmp_path)],
    )
    runpy.run_module("staycourse.llm", run_name="__main__")
    assert [row["license"] for row in read_stored_rows(tmp_path, "file_licenses")] == [
        "MIT"
    ]
