"""A toxicity classifier trained with weak supervision.

Lexicon and regex labeling functions (voters) are applied to every document. A label model estimates their
accuracies and correlations from the votes, and produces a probabilistic label for each document. A logistic
regression over lexicon counts and hashed words is then trained on those labels, and is the only model used
for inference.
"""

from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import (
    from_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    run_offsets,
    to_list_array,
)
from staycourse.llm.label_model import UNLABELLED, LabelModel
from staycourse.llm.labels import get_valid_labels
from staycourse.llm.lexicon_induction import learn_lexicons
from staycourse.llm.linear import Features, LinearClassifier
from staycourse.llm.runtime import (
    make_batch_udf,
    clean_text,
    hash_sample,
    select_id_and_text,
    map_batches,
    deterministic_uniform,
)
from staycourse.llm.storage import map_arrays, write_arrays_exclusive
from staycourse.llm.toxicity_voters import (
    SIGNALS,
    VOTERS,
    Counts,
    Lexicons,
    compute_votes,
)
from staycourse.llm.words import Words
from staycourse.sources.workspace import staged

N_DENSE = 2 * len(SIGNALS) + 2
BUCKET_BITS = 18
TYPICAL_WORD_COUNT = 300
MODEL_FILE = "toxicity.arrays"

# Match density (matches per word) saturates at FULL_DENSITY and is smoothed by adding PRIOR_WORDS to the word count.
FULL_DENSITY, PRIOR_WORDS = 0.02, 20

_VOTER_BITS = np.arange(len(VOTERS))
_INPUT_NAMES = [*SIGNALS, *(voter.name for voter in VOTERS)]


@dataclass(frozen=True)
class ToxicityModel:
    lexicons: Lexicons
    label_model: LabelModel
    classifier: LinearClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled_docs: int = 30_000,
        max_training_words: int = 6_000_000,
    ) -> "ToxicityModel":
        """Fit the model on `docs` and ground-truth `labels(doc_id, label)`, which may be empty.

        At most `max_labelled_docs` labels are used to learn lexicons and anchor the label model. Votes are
        aggregated over all documents. The classifier is trained on a sample of complete documents, with or
        without labels, of about `max_training_words` words in total. Both samples are hash-based. A model
        fitted on an empty corpus scores every text as 0.
        """
        texts = select_id_and_text(docs)
        sampled_labels = staged(
            hash_sample(get_valid_labels(labels), "doc_id", max_labelled_docs)
        )
        with_labels = texts.join(F.broadcast(sampled_labels), "doc_id", "left")
        lexicons = Lexicons.of(
            learn_lexicons(staged(with_labels.where("label IS NOT NULL")))
        )

        apply_voters = partial(_vote, lexicons=lexicons)
        votes = map_batches(
            with_labels.fillna({"label": UNLABELLED}),
            apply_voters,
            "votes long, label int, n_words long",
        )
        vote_counts = (
            votes.groupBy("votes", "label")
            .agg(F.count("*"), F.sum("n_words"))
            .toArrow()
        )
        vote_bitmasks, known_labels, n_docs, n_words = (
            column.to_numpy() for column in vote_counts.columns
        )
        voter_classes = np.array([voter.says_toxic for voter in VOTERS], int)
        label_model = LabelModel.fit(
            vote_bitmasks[:, None] >> _VOTER_BITS & 1,
            n_docs,
            voter_classes,
            known_labels,
        )

        sample_fraction = max_training_words / max(
            int(n_words.sum() + N_DENSE * n_docs.sum()), 1
        )
        with_sample_key = texts.withColumn(
            "draw", deterministic_uniform("doc_id", "text")
        )
        train_sample = (
            with_sample_key.where(F.col("draw") < sample_fraction)
            .dropDuplicates(["draw"])
            .select("text")
        )
        return cls(
            lexicons,
            label_model,
            _train_classifier(train_sample, lexicons, label_model),
        )

    def save(self, folder: str) -> None:
        """Save the model so that other corpora can be scored consistently. Fails if `folder` already has a model."""
        state = (
            vars(self.lexicons)
            | vars(self.label_model)
            | vars(self.classifier)
            | {"inputs": _INPUT_NAMES}
        )
        write_arrays_exclusive(
            f"{folder}/{MODEL_FILE}",
            {name: np.asarray(value) for name, value in state.items()},
        )

    @classmethod
    def load(cls, folder: str) -> "ToxicityModel":
        """Load a saved model, raising `ValueError` if its signals or voters differ from the current ones."""
        arrays = map_arrays(f"{folder}/{MODEL_FILE}")
        if list(arrays["inputs"]) != _INPUT_NAMES:
            raise ValueError(
                f"The model in {folder} was fitted on other signals or voters"
            )
        lexicons = Lexicons(
            pd.Index(arrays["words"]), arrays["flags"], pd.Index(arrays["stems"])
        )
        models = (
            model_cls(*(arrays[field.name] for field in fields(model_cls)))
            for model_cls in (LabelModel, LinearClassifier)
        )
        return cls(lexicons, *models)

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is toxic, using only `text_col`. Nulls score as empty strings."""
        return make_batch_udf(self._score, "double")(clean_text(text_col))

    def voter_accuracies(self) -> dict[str, float]:
        return {
            voter.name: float(accuracy)
            for voter, accuracy in zip(VOTERS, self.label_model.accuracies)
        }

    def _score(self, texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts)
        return pa.array(
            self.classifier.probability(
                _extract_features(words, self.lexicons.count(texts, words))
            )
        )


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model and return `doc_id` and `score` for every row, including duplicates and rows with a null id."""
    return docs.select("doc_id", ToxicityModel.fit(docs, labels).score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below `threshold`. Preserves all columns and requires no shuffle."""
    return docs.where(model.score() < threshold)


def _vote(batch: pa.RecordBatch, lexicons: Lexicons) -> dict:
    counts = lexicons.count(batch["text"], Words.normalized(batch["text"]))
    return {
        "votes": (compute_votes(counts) << _VOTER_BITS).sum(axis=1),
        "label": batch["label"],
        "n_words": counts["words"],
    }


def _extract_features(words: Words, counts: Counts) -> Features:
    """Build the features: intercept, log length, per-signal log count and density, and L2-normalized hashed words."""
    match_counts = np.column_stack([counts[name] for name in SIGNALS])
    n_words = words.counts[:, None]
    densities = np.minimum(match_counts / (n_words + PRIOR_WORDS) / FULL_DENSITY, 1)
    dense = np.hstack(
        [
            np.ones_like(n_words),
            np.log1p(n_words / TYPICAL_WORD_COUNT),
            np.log1p(match_counts),
            densities,
        ]
    )

    keys = np.sort(
        words.rows << BUCKET_BITS | (words.hashes >> (64 - BUCKET_BITS)).view(np.int64)
    )
    bounds = run_offsets(keys)
    buckets = keys[bounds[:-1]] & (2**BUCKET_BITS - 1)
    term_freqs = np.diff(bounds) / words.counts[words.rows[bounds[:-1]]]
    offsets = np.searchsorted(bounds, words.offsets)
    return Features(
        dense, buckets.astype(np.int32), np.sqrt(term_freqs, dtype=np.float32), offsets
    )


def _train_classifier(
    texts: DataFrame, lexicons: Lexicons, label_model: LabelModel
) -> LinearClassifier:
    def build_examples(batch: pa.RecordBatch) -> dict:
        words = Words.normalized(batch["text"])
        counts = lexicons.count(batch["text"], words)
        features = _extract_features(words, counts)
        return {
            "dense": matrix_to_list_array(features.dense),
            "columns": to_list_array(features.columns, features.offsets),
            "values": to_list_array(features.values, features.offsets),
            "posterior": label_model.posterior(compute_votes(counts)),
        }

    schema = (
        "dense array<double>, columns array<int>, values array<float>, posterior double"
    )
    examples = map_batches(texts, build_examples, schema).toArrow()
    if not len(examples):
        return LinearClassifier(
            np.append(-np.inf, np.zeros(N_DENSE - 1)), np.zeros(2**BUCKET_BITS)
        )
    dense, (columns, _) = list_array_to_matrix(examples["dense"]), from_list_array(
        examples["columns"]
    )
    features = Features(dense, columns, *from_list_array(examples["values"]))
    return LinearClassifier.fit(
        features, examples["posterior"].to_numpy(), 2**BUCKET_BITS
    )
