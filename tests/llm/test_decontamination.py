import math

import numpy as np
import pytest

from staycourse.llm import bm25
from staycourse.llm.bm25 import InvertedIndex, bm25_impacts
from staycourse.llm.decontamination import (
    ContaminationSettings,
    split_question_answer,
    contamination_report,
    drop_contaminated,
)
from staycourse.llm.queries import benchmark_contamination
from staycourse.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_by_key, collect_records, read_stored_rows

ITEM_COLUMNS = {"item_id": "bigint", "question": "string", "answer": "string"}


@pytest.mark.parametrize("block_size", [1, 4, 32])
@pytest.mark.parametrize("threshold", [0.05, 0.5, 1.2])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, block_size, threshold):
    monkeypatch.setattr(bm25, "POSTINGS_PER_BLOCK", block_size)
    rng = np.random.default_rng(block_size)
    impacts = rng.random((40, 300)) ** 6 * (
        rng.random((40, 300)) < np.linspace(0.05, 0.9, 40)[:, None]
    )
    query_term_mask = rng.random((60, 40)) < rng.random((60, 1)) / 3
    terms, items = np.nonzero(impacts)
    index = InvertedIndex.of(terms.astype(np.uint64), items, impacts[terms, items])

    queries, items, scores = index.search(
        *(np.tile(indices, 2) for indices in np.nonzero(query_term_mask)), threshold
    )

    expected_scores = query_term_mask @ impacts
    assert (
        sorted(zip(queries, items))
        == list(zip(*np.nonzero(expected_scores >= threshold)))
        != []
    )
    np.testing.assert_allclose(scores, expected_scores[queries, items])


def test_impacts_are_normalized_bm25_term_scores(spark):
    items = create_small_table(
        spark, [(1, [7, 7, 8]), (2, [8])], {"item": "bigint", "terms": "array<bigint>"}
    )
    saturation = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = math.log(2) * 2 / (2 + saturation)
    common = math.log(1.2) / (1 + saturation)
    actual = {
        (row["item"], row["term"]): row["impact"]
        for row in collect_records(bm25_impacts(items))
    }
    assert actual == pytest.approx(
        {(1, 7): rare / (rare + common), (1, 8): common / (rare + common), (2, 8): 1}
    )


@pytest.mark.parametrize(
    "max_index_words", [400, 10**6], ids=["several indexes", "one index"]
)
def test_detects_contamination_at_any_offset_without_false_positives(
    spark, max_index_words
):
    rows = [
        (item_id, generate_text(1000 + item_id, 30), generate_text(2000 + item_id, 8))
        for item_id in range(20)
    ]
    rows += [
        (50, "Which zorb is the blixest of all?", "The flumph."),
        (51, None, None),
        (52, "ba", None),
        rows[0],
    ]
    question, answer = rows[3][1:]
    contaminated = {
        offset: f"{generate_text(offset, offset)} {question} {answer} {generate_text(7, 90)}"
        for offset in range(0, 130, 7)
    }
    contaminated |= {
        200: f"{question.upper()}\nAnswer: {answer}".replace(" ", " | "),
        201: apply_random_edits(f"{question} {answer}", 3, 1),
        202: f"{generate_text(8)} {question}",
    }
    clean = {
        300: " ".join(reversed(f"{question} {answer}".split())),
        301: f"{generate_text(9)} {answer}",
        302: "Which zorb is the blixest of all? Nobody knows.",
        **{seed: generate_text(seed, 400) for seed in range(400, 440)},
    }
    docs = documents(
        spark,
        contaminated | clean | {500: "which zorb is the blixest of all (a) the flumph"},
    )
    items = create_small_table(spark, rows, ITEM_COLUMNS)
    report = contamination_report(
        docs, items, ContaminationSettings(max_index_words=max_index_words)
    )

    actual = collect_by_key(
        report,
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "question_overlap",
        "answer_overlap",
    )

    expected = (
        dict.fromkeys(contaminated, (True, 1, 3))
        | dict.fromkeys(clean, (False, 0, None))
        | {500: (True, 1, 50)}
    )
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == expected
    assert (actual[0][3:], actual[202][3:]) == ((1, 1), (1, 0))


def test_split_uses_last_sentence_as_answer(spark):
    items = documents(
        spark, {1: "One. Two?\nThree. ", 2: "Only this.", 3: None}
    ).withColumnRenamed("doc_id", "item_id")
    parts = collect_by_key(
        split_question_answer(items), "item_id", "question", "answer"
    )
    assert parts == {1: ("One. Two?\n", "Three. "), 2: ("", "Only this."), 3: ("", "")}


def test_keeps_edge_case_rows_and_drops_long_document_with_contaminated_suffix(
    spark, odd_docs
):
    items = create_small_table(
        spark, [(None, EDGE_CASE_TEXTS[2**63 - 1][-200:], None)], ITEM_COLUMNS
    )
    clean_docs = drop_contaminated(odd_docs, items)
    assert clean_docs.columns == odd_docs.columns
    assert [
        row["doc_id"] for row in collect_records(odd_docs.exceptAll(clean_docs))
    ] == [2**63 - 1]


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert (
        drop_contaminated(odd_docs, create_small_table(spark, [], ITEM_COLUMNS)).count()
        == odd_docs.count()
    )
    assert contamination_report(
        no_docs, create_small_table(spark, [(1, "a b", "c")], ITEM_COLUMNS)
    ).isEmpty()


def test_sample_contamination_flags_match_substring_search(spark, medium_dir):
    items = [
        row["text"].casefold() for row in read_stored_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_stored_rows(medium_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(
            benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(expected.values())
