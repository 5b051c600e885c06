import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from staycourse.llm import near_duplicates
from staycourse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    reference_connected_components,
)
from tests.support import collect_by_key, collect_records


def brute_force_classes(texts):
    def count_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )

    def compute_weights(doc_shingles):
        idf = {
            s: 1 + math.log((1 + len(texts)) / (1 + doc_freq[s])) for s in doc_shingles
        }
        median_index = len(doc_shingles) // 2
        idf_cap = np.mean(
            sorted(idf.values())[
                median_index : max(len(doc_shingles) * 4 // 5, median_index + 1)
            ]
        )
        return Counter(
            {
                s: (1 + math.log(n)) * min(idf[s], idf_cap)
                for s, n in doc_shingles.items()
            }
        )

    weights = {
        doc_id: compute_weights(doc_shingles) for doc_id, doc_shingles in counts.items()
    }

    def is_similar(a, b):
        intersection = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        return (
            intersection
            and intersection / (weights[a].total() + weights[b].total() - intersection)
            >= 0.8
        )

    return reference_connected_components(
        texts, [pair for pair in combinations(texts, 2) if is_similar(*pair)]
    )


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TEXTS_PER_LANE", 8)
    texts = [generate_text(seed, 200) for seed in range(40)]
    texts += [
        apply_random_edits(texts[seed % 8], 1 + seed % 5, seed) for seed in range(60)
    ]
    texts += [texts[9]] * 30 + [
        texts[10].upper().replace(".", " ! "),
        "two words",
        "Two, words",
    ]
    texts += [
        f"{generate_text(77, 60)} {generate_text(seed, 60)}" for seed in range(100, 120)
    ]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 1, step))
    corpus = {doc_id * 7919 % 1009: text for doc_id, text in enumerate(texts)}

    expected = brute_force_classes(corpus)
    actual = collect_by_key(
        cluster_near_duplicates(documents(spark, corpus)), "doc_id", "class_id", "kept"
    )

    assert actual == {
        doc_id: (class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    }
    assert 60 < len(set(expected.values())) < 110


def test_large_cluster_requires_few_comparisons(spark, monkeypatch):
    base = generate_text(1, 400)
    verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    clusters_df = cluster_near_duplicates(
        documents(spark, {i: apply_random_edits(base, 1, i) for i in range(600)})
    )
    assert set(collect_by_key(clusters_df, "doc_id", "class_id").values()) == {0}
    assert sum(pair_counts) < 10 * 600


def comparison_counts(monkeypatch):
    """Patch exact verification and return a list that collects the pair count of each subsequent round."""
    verify = near_duplicates._verified
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count()) or verify(pairs, *args),
    )
    return pair_counts


def test_heavily_edited_copies_are_not_compared_with_entire_cluster(spark, monkeypatch):
    words = generate_text(1, 140).split()
    rng = random.Random(5)
    corpus = {}
    for doc_id in range(500):
        edits = {
            pos: f"edit{rng.randrange(6)}"
            for pos in rng.sample(range(len(words)), doc_id % 6)
        }
        corpus[doc_id] = " ".join(
            edits.get(pos, word) for pos, word in enumerate(words)
        )
    pair_counts = comparison_counts(monkeypatch)

    actual = collect_by_key(
        cluster_near_duplicates(documents(spark, corpus)), "doc_id", "class_id"
    )

    assert actual == brute_force_classes(corpus)
    assert len(set(actual.values())) > 50
    assert max(pair_counts) < 10 * len(corpus)


def test_finds_near_duplicates_regardless_of_cluster_size(spark):
    corpus, expected = {}, {}
    for first_id, n_exact, n_near in ((0, 1, 1), (1000, 400, 20), (2000, 1, 400)):
        base = generate_text(first_id, 120)
        for doc_id, text in enumerate(
            [base] * n_exact + [apply_random_edits(base, 2, i) for i in range(n_near)],
            first_id,
        ):
            corpus[doc_id], expected[doc_id] = text, first_id
    actual = collect_by_key(
        cluster_near_duplicates(documents(spark, corpus)), "doc_id", "class_id"
    )
    assert sum(actual[doc_id] != class_id for doc_id, class_id in expected.items()) == 0


def test_pages_sharing_only_boilerplate_are_not_candidates(spark, monkeypatch):
    unique_words = {
        i: " ".join(f"page{i}word{j}" for j in range(3 + i % 6)) for i in range(200)
    }
    unique_words |= {
        i: " ".join(f"page{i}word{j}" for j in range(47 + i % 2))
        for i in range(200, 300)
    }
    corpus = {
        i: f"{generate_text(1, 200)} {words}" for i, words in unique_words.items()
    }
    generate_pairs = near_duplicates._unsettled_pairs
    candidate_ids = set()

    def record_candidates(candidates_df):
        candidate_ids.update(row.id for row in candidates_df.select("id").collect())
        return generate_pairs(candidates_df)

    monkeypatch.setattr(near_duplicates, "_unsettled_pairs", record_candidates)
    actual = collect_by_key(
        cluster_near_duplicates(documents(spark, corpus)), "doc_id", "class_id"
    )

    assert (
        actual
        == brute_force_classes(corpus)
        == {i: 0 if i < 200 else i for i in corpus}
    )
    assert {actual[i] for i in candidate_ids} == {0}


def test_clusters_do_not_depend_on_centre_assignment(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_centres",
        lambda vectors: vectors.selectExpr("id a", "id b"),
    )
    corpus = {
        i: apply_random_edits(generate_text(i % 10, 180 + 7 * (i % 7)), i % 4, i)
        for i in range(80)
    }
    actual = collect_by_key(
        cluster_near_duplicates(documents(spark, corpus)), "doc_id", "class_id"
    )
    assert actual == brute_force_classes(corpus)
    assert 10 < len(set(actual.values())) < 70


def test_deduplicates_edge_case_rows_and_preserves_columns(spark, odd_docs):
    near_duplicate_df = odd_docs.filter(f"doc_id = {2**63 - 1}").selectExpr(
        "20L", "text || ' more'", *odd_docs.columns[2:]
    )
    deduplicated = collect_records(
        drop_near_duplicates(odd_docs.union(near_duplicate_df))
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        {None, 20, *EDGE_CASE_TEXTS} - {2, 2**63 - 1}
    )
    assert all(
        list(row) == odd_docs.columns and row["digest"] == "kept as it is"
        for row in deduplicated
    )


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
