"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for scoring texts by perplexity.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. No training
n-grams are pruned. Orders are counted from highest to lowest, each with one scan and one shuffle of
hashes. Counts are pre-aggregated within each batch, so frequent n-grams do not cause skew.

Lower orders need continuation counts, i.e. counts of *distinct* longer n-grams. An n-gram seen c times
contributes 1/c per occurrence, where c is looked up in the already counted next higher order. All
statistics are therefore plain sums, and the words of an n-gram are never shuffled or stored.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from staycourse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    compress_array,
    compress_sorted_keys,
    row_sums,
    span_indices,
    decompress_array,
    unpack_sorted,
)
from staycourse.llm.hash_arrays import HashArrays
from staycourse.llm.runtime import (
    make_batch_udf,
    clean_text,
    map_batches,
    total_text_bytes,
)
from staycourse.llm.words import Words, rolling_ngram_hashes
from staycourse.sources import files
from staycourse.sources.workspace import new_work_folder

BEGIN = 0x243F6A8885A308D3
END = 0x13198A2E03707344
BLOCK_BYTES = 3 * 2**20
BYTES_PER_TOKEN = 6
TOKENS_PER_SHARD = 2_000_000
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Column indices of the n-gram statistics. ADJUSTED is the number of distinct preceding words, or COUNT
# where there can be none. The rest describe the n-gram as a context: the sum of its extensions' adjusted
# counts, and how many have an adjusted count of 1, 2 and 3+. The highest order has only the first two.
COUNT = 0
ADJUSTED = 1
CONTEXT_TOTAL = 2
FOLLOWERS = slice(3, 6)

SCORE_SCHEMA = "struct<n_tokens: long, n_known: long, base_score: double, score: double, perplexity: double>"


class _Tokens:
    """Token hashes for a batch, with each text wrapped in begin and end tokens."""

    def __init__(self, texts: pa.Array):
        words = Words.between_whitespace(texts, lower_ascii=True)
        self.offsets = lengths_to_offsets(words.counts + 2)
        self.hashes = np.full(self.offsets[-1], END, np.uint64)
        self.hashes[self.offsets[:-1]] = BEGIN
        self.hashes[span_indices(self.offsets[:-1] + 1, words.counts)] = words.hashes
        self.n_before = span_indices(np.zeros_like(words.counts), words.counts + 2)

    def ngrams(
        self, size: int, table: HashArrays
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram end positions, the distinct keys and the key index for each position."""
        ends = np.flatnonzero(self.n_before >= size - 1)
        keys = table.keys_of(rolling_ngram_hashes(self.hashes, size)[ends - (size - 1)])
        return ends, *np.unique(keys, return_inverse=True)


@dataclass(frozen=True)
class NgramOrder:
    """The n-gram table and summary statistics for one order.

    `spared` is the backoff mass that the `discounts` for counts of 1, 2 and 3+ subtract from `adjusted_total`.
    """

    size: int
    table: HashArrays
    width: int
    n_distinct: int
    n_occurrences: int
    discounts: tuple[float, float, float]
    adjusted_total: int
    spared: float

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return a statistics matrix and the row index of the n-gram ending at each position.

        Positions without a known n-gram point to a row of zeros.
        """
        ends, keys, key_indices = tokens.ngrams(self.size, self.table)
        statistics = np.zeros((len(keys) + 1, self.width))
        for matched, shard, entries in self.table.find(keys):
            statistics[matched] = shard["statistics"].take(
                shard["codes"][entries], axis=0
            )
        rows = np.full(len(tokens.hashes), len(keys))
        rows[ends] = key_indices
        return statistics, rows


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with `orders` ascending from 1. Holds only paths and metadata; the n-grams stay in their files."""

    orders: tuple[NgramOrder, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, folder: str | None = None
    ) -> "LanguageModel":
        """Fit on all of `docs.text` and write the model to a new `folder`, by default under the shared work folder.

        A null or empty text counts as one end token, and duplicate rows are counted each time. With
        no input rows, the vocabulary contains only the unknown token, which has probability 1.
        """
        spark = docs.sparkSession
        if order < 1:
            raise ValueError("order must be at least 1")
        folder = folder or new_work_folder(spark, "language-model")
        if files.list_folder(spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        texts = docs.select(clean_text())
        n_tokens = total_text_bytes(texts) / BYTES_PER_TOKEN
        orders: list[NgramOrder] = []
        for size in range(order, 0, -1):
            table = HashArrays.sized_for(
                spark, f"{folder}/order-{size}", n_tokens, TOKENS_PER_SHARD
            )
            orders.insert(
                0, _count_ngrams(texts, size, table, orders[0] if orders else None)
            )
        files.write_text(
            spark,
            f"{folder}/model.json",
            json.dumps([asdict(ngram_order) for ngram_order in orders]),
        )
        return cls(tuple(orders))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        def deserialize_order(metadata: dict) -> NgramOrder:
            table = HashArrays(
                **metadata["table"] | {"folder": f"{folder}/order-{metadata['size']}"}
            )
            return NgramOrder(
                **metadata | {"table": table, "discounts": tuple(metadata["discounts"])}
            )

        return cls(
            tuple(
                map(
                    deserialize_order,
                    json.loads(files.read_text(spark, f"{folder}/model.json")),
                )
            )
        )

    @property
    def train_tokens(self) -> int:
        return self.orders[0].n_occurrences

    def scores(self, text_col: str = "text") -> Column:
        """Return a struct column of scores for each full text, without a shuffle. Null is scored as empty text.

        `score` is the log10 probability of all `n_tokens` tokens, of which `n_known` were seen in training.
        Out-of-vocabulary words map to a single unknown token. `base_score` is a baseline from a unigram
        model with add-0.5 smoothing.
        """
        return make_batch_udf(self._score, SCORE_SCHEMA, BLOCK_BYTES)(
            clean_text(text_col)
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        tokens = _Tokens(texts)
        unigrams = self.orders[0]
        vocab_size = unigrams.n_distinct + 1
        statistics, rows = unigrams.look_up(tokens)
        counts = statistics[:, COUNT][rows]

        probability = np.full(len(rows), 1 / vocab_size)
        total = np.full(len(rows), unigrams.adjusted_total)
        backoff_mass = unigrams.spared
        for order, higher_order in zip(self.orders, [*self.orders[1:], None]):
            adjusted = statistics[:, ADJUSTED]
            discounted = (
                adjusted
                - np.array([0, *order.discounts])[np.minimum(adjusted, 3).astype(int)]
            )
            np.divide(
                discounted[rows] + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if higher_order:
                context_rows = np.roll(rows, 1)
                total = statistics[:, CONTEXT_TOTAL][context_rows]
                backoff_mass = (statistics[:, FOLLOWERS] @ higher_order.discounts)[
                    context_rows
                ]
                statistics, rows = higher_order.look_up(tokens)

        def sum_per_text(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
            return row_sums(values * (tokens.n_before > 0), tokens.offsets, dtype)

        n_tokens = np.diff(tokens.offsets) - 1
        score = sum_per_text(np.log10(probability))
        base_score = sum_per_text(
            np.log10((counts + 0.5) / (self.train_tokens + 0.5 * vocab_size))
        )
        columns = [
            n_tokens,
            sum_per_text(counts > 0, np.int64),
            base_score,
            score,
            10 ** (-score / n_tokens),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "n_known", "base_score", "score", "perplexity"]
        )


def modified_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate discounts from the numbers of n-grams with counts 1 to 4, or use fallback values if data is too sparse."""
    if not min(n1, n2, n3):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _count_ngrams(
    texts: DataFrame, size: int, table: HashArrays, above: NgramOrder | None
) -> NgramOrder:
    width = FOLLOWERS.stop if above else ADJUSTED + 1
    count_batch = partial(_count_block, size=size, table=table, above=above)
    partial_sums = map_batches(
        texts, count_batch, "shard int, keys binary, sums binary", BLOCK_BYTES
    )
    n_distinct, n_occurrences, total, *count_freqs = table.write(
        partial_sums, partial(_merge_blocks, width=width), 7
    )
    discounts = modified_discounts(*count_freqs)
    backoff_mass = float(
        np.dot(
            discounts,
            [
                count_freqs[0],
                count_freqs[1],
                n_distinct - count_freqs[0] - count_freqs[1],
            ],
        )
    )
    return NgramOrder(
        size, table, width, n_distinct, n_occurrences, discounts, total, backoff_mass
    )


def _count_block(
    batch: pa.RecordBatch, size: int, table: HashArrays, above: NgramOrder | None
) -> dict:
    tokens = _Tokens(batch["text"])
    ends, keys, key_indices = tokens.ngrams(size, table)

    def sum_by_key(values: np.ndarray) -> np.ndarray:
        return np.bincount(key_indices, values[ends], len(keys)).astype(np.float32)

    is_target = tokens.n_before > 0
    if above is None:
        columns = [sum_by_key(is_target)] * 2
    else:
        statistics, rows = above.look_up(tokens)
        weights = 1 / np.maximum(statistics[:, COUNT], 1)
        adjusted = statistics[:, ADJUSTED]
        next_rows = np.roll(rows, -1)
        context_stats = (adjusted, adjusted == 1, adjusted == 2, adjusted > 2)
        columns = [sum_by_key(is_target), sum_by_key(weights[rows] * is_target)]
        columns += [sum_by_key((weights * stat)[next_rows]) for stat in context_stats]
    sums = np.column_stack(columns)
    shard_slices = dict(table.by_shard(keys))
    return {
        "shard": list(shard_slices),
        "keys": [
            compress_sorted_keys(keys[key_slice]) for key_slice in shard_slices.values()
        ],
        "sums": [
            compress_array(sums[key_slice]) for key_slice in shard_slices.values()
        ],
    }


def _merge_blocks(cells: pa.Table, width: int) -> tuple[np.ndarray, dict, list[int]]:
    """Merge one shard's partial sums. Statistics are dictionary-encoded because many n-grams share the same values."""
    keys = np.concatenate(
        [np.empty(0, np.uint64), *map(unpack_sorted, cells["keys"].to_pylist())]
    )
    keys, key_indices = np.unique(keys, return_inverse=True)
    sums = np.concatenate(
        [
            np.empty(0, np.float32),
            *(decompress_array(blob.as_py(), np.float32) for blob in cells["sums"]),
        ]
    )
    statistics = np.empty((len(keys), width), np.uint64, order="F")
    row_hashes = np.zeros(len(keys), np.uint64)
    for column in range(width):
        statistics[:, column] = np.rint(
            np.bincount(key_indices, sums[column::width], len(keys))
        )
        row_hashes = mix64(row_hashes + statistics[:, column] + END)

    codes, distinct_hashes = pd.factorize(row_hashes)
    row_by_code = np.empty(len(distinct_hashes), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    code_dtype = np.min_scalar_type(len(row_by_code))
    arrays = {
        "codes": codes.astype(code_dtype),
        "statistics": statistics[row_by_code].astype(float),
    }
    counts = statistics[:, COUNT]
    adjusted = statistics[:, ADJUSTED]
    counters = [
        counts > 0,
        counts,
        adjusted,
        *(adjusted == count for count in (1, 2, 3, 4)),
    ]
    return keys, arrays, [int(counter.sum()) for counter in counters]
