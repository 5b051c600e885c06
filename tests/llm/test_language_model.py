import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from staycourse.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    modified_discounts,
)
from staycourse.llm.queries import kneser_ney_scores
from tests.llm.support import documents, generate_text
from tests.support import collect_by_key, collect_records, read_stored_rows

BEGIN, END = " begin", " end"


def reference_tokenize(text):
    return [
        *re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode()),
        END,
    ]


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, counts = order, Counter()
        for tokens in ([BEGIN, *reference_tokenize(text)] for text in texts):
            for end in range(2, len(tokens) + 1):
                counts.update(
                    tuple(tokens[end - size : end])
                    for size in range(1, min(order, end) + 1)
                )
        adjusted_counts = Counter(ngram[1:] for ngram in counts if len(ngram) > 1)
        adjusted_counts.update(
            {
                ngram: n
                for ngram, n in counts.items()
                if len(ngram) == order or ngram[0] == BEGIN
            }
        )
        self.followers = defaultdict(Counter)
        for ngram, count in adjusted_counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in adjusted_counts.items()
        )
        self.discounts = [
            (0, *modified_discounts(*(count_of_counts[n + 1, c] for c in (1, 2, 3, 4))))
            for n in range(order)
        ]

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[token]
            - discounts[min(counts[token], 3)]
            + discount_mass * lower_order_prob
        ) / counts.total()

    def score(self, text):
        tokens = [BEGIN, *reference_tokenize(text)]
        contexts = (
            tuple(tokens[max(0, pos - self.order + 1) : pos])
            for pos in range(1, len(tokens))
        )
        return sum(
            math.log10(self.probability(context, token))
            for context, token in zip(contexts, tokens[1:])
        )


def scores(model, docs):
    return docs.select("doc_id", model.scores().alias("scores")).select(
        "doc_id", "scores.*"
    )


def test_discounts_match_hand_computed_values():
    assert modified_discounts(100, 50, 30, 20) == pytest.approx((0.5, 1.1, 3 - 4 / 3))
    assert (
        modified_discounts(5, 0, 1, 1)
        == modified_discounts(100, 1, 90, 0)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_texts = [
        *(generate_text(seed, 100) for seed in range(40)),
        *[generate_text(1, 9)] * 7,
        None,
        "ba",
        "BA de",
        "Éa éa",
    ]
    queries = dict(
        enumerate(
            [
                *train_texts[38:42],
                *train_texts[-4:],
                generate_text(99, 60),
                "unseen ba de unseen",
            ]
        )
    )
    reference = ReferenceKneserNeyModel(train_texts, order)
    context = ("de", "ba", "de")[: order - 1]
    assert sum(
        reference.probability(context, token)
        for token in [*reference.followers[()], "?"]
    ) == pytest.approx(1)

    model = LanguageModel.fit(
        documents(spark, enumerate(train_texts)), order, str(tmp_path)
    )

    assert LanguageModel.load(spark, str(tmp_path)) == model
    actual = collect_by_key(scores(model, documents(spark, queries)), "doc_id", "score")
    assert actual == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in queries.items()}, rel=1e-9
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = LanguageModel.fit(odd_docs)
    actual = collect_records(scores(model, odd_docs))
    expected_lengths = Counter(
        (row["doc_id"], len(reference_tokenize(row["text"])))
        for row in collect_records(odd_docs)
    )
    assert (
        Counter((row["doc_id"], row["n_tokens"]) for row in actual) == expected_lengths
    )
    assert model.train_tokens == sum(row["n_known"] for row in actual)
    assert all(-math.inf < row["score"] < 0 and row["perplexity"] > 1 for row in actual)
    assert scores(model, no_docs).isEmpty()
    untrained_scores = collect_records(scores(LanguageModel.fit(no_docs), odd_docs))
    assert {
        (row["n_known"], row["score"], row["base_score"]) for row in untrained_scores
    } == {(0, 0, 0)}


def test_token_counts_and_held_out_gain_on_sample_tables(spark, medium_dir):
    tokens = {
        row["doc_id"]: reference_tokenize(row["text"])
        for row in read_stored_rows(medium_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    n_train = counts.total()
    actual = collect_records(kneser_ney_scores(spark, medium_dir))
    assert (
        len(actual) == len(tokens)
        and {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
    )
    for row in actual:
        train_freqs = [counts[token] for token in tokens[row["doc_id"]]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(train_freqs),
            sum(map(bool, train_freqs)),
            n_train,
        )
        smoothed_probs = [
            (count + 0.5) / (n_train + 0.5 * (len(counts) + 1)) for count in train_freqs
        ]
        assert row["base_score"] == pytest.approx(sum(map(math.log10, smoothed_probs)))
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
