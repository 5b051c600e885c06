"""Learn lexicons from labelled documents to cover languages and slang missing from static word lists."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import count_hashes_per_row, find
from staycourse.llm.runtime import map_batches
from staycourse.llm.toxicity_voters import LEARNED_STEMS, STEM_BYTES
from staycourse.llm.words import Words

MIN_DOCUMENTS = 2
MIN_PRECISION = 0.7
MAX_CANDIDATES = 50_000
CREDIT_ITERATIONS = 2
SURE_CREDIT, LIKELY_CREDIT = 1.0, 0.25

# Some labels are not explained by any term. This background weight competes with the terms for each text's credit.
UNEXPLAINED_CREDIT = 2.0

Candidates = list[tuple[np.ndarray, np.ndarray]]


def learn_lexicons(examples: DataFrame) -> dict[str, np.ndarray]:
    """Return the hashes of the words and stems that predict label 1 in `examples(text, label)`.

    Candidates are terms that occur almost exclusively with label 1, which also includes every rare word
    in a heavily duplicated text. To filter those out, each text distributes one unit of credit among its
    candidates in proportion to their previous credit, so only terms that explain many texts retain credit.
    """
    partial_counts = map_batches(
        examples, _count_terms, "kind long, term long, n_docs long, n_toxic long", 2**22
    )
    totals = partial_counts.groupBy("kind", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_toxic").alias("credit")
    )
    predictive_terms = totals.filter(
        f"credit >= greatest({MIN_DOCUMENTS}, {MIN_PRECISION} * n_docs)"
    )
    candidates = _collect_candidates(
        predictive_terms.orderBy(F.desc("credit"), "kind", "term").limit(MAX_CANDIDATES)
    )
    for _ in range(CREDIT_ITERATIONS):
        distribute = partial(_distribute_credit, candidates=candidates)
        batch_credits = map_batches(
            examples.filter("label = 1"),
            distribute,
            "kind long, term long, credit double",
            2**22,
        )
        candidates = _collect_candidates(
            batch_credits.groupBy("kind", "term").agg(F.sum("credit").alias("credit"))
        )
    (words, word_credit), (stems, stem_credit) = (
        (terms, credit.round(9)) for terms, credit in candidates
    )
    return {
        "sure_words": words[word_credit >= SURE_CREDIT],
        "likely_words": words[
            (word_credit >= LIKELY_CREDIT) & (word_credit < SURE_CREDIT)
        ],
        LEARNED_STEMS: stems[stem_credit >= SURE_CREDIT],
    }


def _collect_candidates(df: DataFrame) -> Candidates:
    """Collect sorted term hashes and their credits to the driver, separately for words and stems."""
    kinds, terms, credits = (
        column.to_numpy()
        for column in df.select("kind", "term", "credit").toArrow().columns
    )
    order = np.argsort(terms.view(np.uint64))
    return [
        (terms[indices].view(np.uint64), credits[indices])
        for indices in (order[kinds[order] == kind] for kind in (0, 1))
    ]


def _concat_by_kind(parts: list[dict]) -> dict:
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    return columns | {"kind": np.repeat([0, 1], [len(part["term"]) for part in parts])}


def _count_terms(batch: pa.RecordBatch) -> dict:
    words = Words.normalized(batch["text"])
    labels = batch["label"].to_numpy()
    parts = []
    for hashes in (words.hashes, words.stems(STEM_BYTES)):
        rows, terms, _ = count_hashes_per_row(words.rows, hashes)
        distinct, n_docs = np.unique(terms, return_counts=True)
        n_toxic = np.bincount(
            np.searchsorted(distinct, terms[labels[rows] == 1]), minlength=len(distinct)
        )
        parts.append(
            {"term": distinct.view(np.int64), "n_docs": n_docs, "n_toxic": n_toxic}
        )
    return _concat_by_kind(parts)


def _distribute_credit(batch: pa.RecordBatch, candidates: Candidates) -> dict:
    words, parts = Words.normalized(batch["text"]), []
    for hashes, (terms, credits) in zip(
        (words.hashes, words.stems(STEM_BYTES)), candidates
    ):
        term_indices = find(terms, hashes)
        rows = words.rows[term_indices >= 0]
        term_indices = term_indices[term_indices >= 0]
        doc_totals = np.bincount(rows, credits[term_indices]) + UNEXPLAINED_CREDIT
        new_credits = np.bincount(
            term_indices, credits[term_indices] / doc_totals[rows], len(terms)
        )
        parts.append(
            {
                "term": terms[new_credits > 0].view(np.int64),
                "credit": new_credits[new_credits > 0],
            }
        )
    return _concat_by_kind(parts)
