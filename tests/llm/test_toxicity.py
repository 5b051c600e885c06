import random

import numpy as np
import pandas as pd
import pytest

from staycourse.llm.label_model import UNLABELLED, LabelModel
from staycourse.llm.queries import weakly_supervised_toxicity
from staycourse.llm.toxicity import ToxicityModel, drop_toxic, toxicity_scores
from tests.llm.support import documents, labels, generate_text
from tests.support import collect_by_key, collect_records, read_stored_rows

# Terms for generating synthetic toxic text. The slang is invented, so no fixed lexicon can contain it.
INSULTS = ["idiot", "moron", "scum", "trash", "crap"]
SLANG = ["wozzle", "grunch", "snarv", "blorp", "yechy"]


def generate_toxic_text(seed, lexicon):
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    for pos in rng.sample(range(len(words)), 4):
        words[pos] = rng.choice(lexicon)
    return " ".join(words)


def get_flagged_ids(docs, model):
    return {
        row["doc_id"]
        for row in collect_records(docs.exceptAll(drop_toxic(docs, model)))
    }


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.3
    rate_if_toxic = np.array([0.7, 0.6, 0.5, 0.1, 0.4])
    rate_if_clean = np.array([0.03, 0.05, 0.1, 0.7, 0.2])
    votes = rng.random((len(is_toxic), 5)) < np.where(
        is_toxic[:, None], rate_if_toxic, rate_if_clean
    )
    votes, classes = votes[:, [0, 1, 2, 3, 4, 4, 4]].astype(int), np.array(
        [1, 1, 1, 0, 1, 1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, classes, np.full(len(counts), UNLABELLED))

    expected_accuracies = [
        (is_toxic[votes[:, voter] == 1] == label).mean()
        for voter, label in enumerate(classes)
    ]
    np.testing.assert_allclose(model.accuracies, expected_accuracies, atol=0.03)
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert (
        model.correlations[4, 5] == pytest.approx(1)
        and abs(model.correlations[0, 1]) < 0.05
    )
    expected_odds = (
        np.where(
            patterns[:, :5],
            rate_if_toxic / rate_if_clean,
            (1 - rate_if_toxic) / (1 - rate_if_clean),
        ).prod(axis=1)
        * 3
        / 7
    )
    np.testing.assert_allclose(
        model.posterior(patterns), expected_odds / (1 + expected_odds), atol=0.08
    )


def test_flags_known_insults_without_labels(spark):
    texts = {
        i: generate_toxic_text(i, INSULTS) if i % 8 == 0 else generate_text(i, 150)
        for i in range(240)
    }
    docs = documents(
        spark, texts | {999: f"{generate_text(1, 900)} and take out the trash"}
    )
    model = ToxicityModel.fit(docs, labels(spark, []))
    assert get_flagged_ids(docs, model) == set(range(0, 240, 8))
    assert model.voter_accuracies()["insults"] > 0.9


def test_learns_slang_from_labels_without_overfitting_to_duplicates(spark):
    rare_words = [f"harmless{i}x"[::-1] for i in range(100)]
    texts = {
        i: generate_toxic_text(i, SLANG) if i % 5 == 0 else generate_text(i, 150)
        for i in range(300)
    }
    duplicates = dict.fromkeys(range(1000, 1030), " ".join([*rare_words, *SLANG]))
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(200)),
        *((i, 1) for i in duplicates),
    ]
    docs = documents(spark, texts | duplicates | {2000: " ".join(rare_words)})
    assert get_flagged_ids(
        docs, ToxicityModel.fit(docs, labels(spark, label_rows))
    ) == {*range(0, 300, 5), *duplicates}


@pytest.mark.parametrize("lexicon, n_labels", [(SLANG, 200), (INSULTS, 0)])
def test_saved_model_reproduces_scores_and_cannot_be_overwritten(
    spark, tmp_path, lexicon, n_labels
):
    docs = documents(
        spark,
        {
            i: generate_toxic_text(i, lexicon) if i % 5 == 0 else generate_text(i, 150)
            for i in range(260)
        },
    )
    labels_df = labels(spark, ((i, int(i % 5 == 0)) for i in range(n_labels)))
    held_out_df = docs.where("doc_id >= 240")
    fitted = ToxicityModel.fit(docs.where("doc_id < 240"), labels_df)
    fitted.save(str(tmp_path))
    loaded = ToxicityModel.load(str(tmp_path))

    fitted_scores, loaded_scores = (
        collect_by_key(
            held_out_df.withColumn("score", model.score()), "doc_id", "score"
        )
        for model in (fitted, loaded)
    )
    assert loaded_scores == fitted_scores and get_flagged_ids(
        held_out_df, loaded
    ) == set(range(240, 260, 5))
    assert loaded.voter_accuracies() == fitted.voter_accuracies()
    with pytest.raises(FileExistsError):
        fitted.save(str(tmp_path))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels_df = labels(
        spark, [(1, 0), (4, 0), (4, 0), (5, None), (None, 1), (6, 0), (6, 1)]
    )
    model = ToxicityModel.fit(odd_docs, labels_df)
    assert drop_toxic(
        odd_docs, model
    ).columns == odd_docs.columns and not get_flagged_ids(odd_docs, model)
    null_text_score, empty_text_score = collect_records(
        odd_docs.where("doc_id IN (1, 2)").select(model.score())
    )
    assert null_text_score == empty_text_score
    assert toxicity_scores(no_docs, labels_df).isEmpty()


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    scored = weakly_supervised_toxicity(spark, medium_dir).toPandas()
    held_out = scored[scored.held_out].merge(
        pd.DataFrame(read_stored_rows(medium_dir, "labels"))
    )
    assert (
        len(scored) == len(read_stored_rows(medium_dir, "documents"))
        and scored.score.between(0, 1).all()
    )
    false_positive_rate, recall = held_out.predicted.groupby(held_out.toxic).mean()
    assert false_positive_rate < 0.03 and recall > 0.75
