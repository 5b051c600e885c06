"""Detect benchmark contamination in training documents.

Each passage of each document is a query against a BM25 index of the benchmark items. All items that reach
a score threshold are retrieved, then verified by the verbatim overlap of their question and answer with
the passage. Index terms are word bigrams, because any long passage contains most of an item's common
unigrams. Passages overlap by the length of the longest item, so no item is missed at a passage boundary.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from staycourse.llm.bm25 import InvertedIndex, bm25_impacts
from staycourse.llm.runtime import clean_text, select_id_and_text, map_batches
from staycourse.llm.words import Words, rolling_ngram_hashes
from staycourse.operators.rows import union_all
from staycourse.sources.workspace import staged

TERM_WORDS = 2
MIN_STRIDE = 32
PARTS = ("question", "answer")

_MATCH_SCHEMA = """doc_id long, item_id long, first_word long, score double,
    question_overlap double, answer_overlap double, leaked boolean"""


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    The passage must reach `min_score`, a fraction of the item's BM25 self-score. A word of the question or
    answer overlaps if it is in an n-gram of `run_words` words that also occurs in the passage. The item leaks
    if both parts reach `min_overlap`, or if one does with at least `telling_words` overlapping words.

    Each broadcast index holds up to roughly `max_index_words` words. A larger benchmark is sharded
    across several indexes, and the documents are scanned once per index.
    """

    min_score: float = 0.3
    run_words: int = 4
    min_overlap: float = 0.5
    telling_words: int = 13
    max_index_words: int = 1_000_000


@dataclass(frozen=True)
class _BenchmarkIndex:
    index: InvertedIndex
    item_ids: pa.Array
    parts: tuple[tuple[np.ndarray, np.ndarray], ...]
    stride: int


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text` into an `answer` (the last sentence) and a `question` (everything before it)."""
    text = clean_text()
    question = F.regexp_extract(text, r"(?s)\A(.*[.?!:]\s)\s*\S", 1)
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per retrieved (passage, item) pair, with its overlap ratios and a `leaked` flag.

    `items` has `item_id`, `question` and `answer`. Case, punctuation and layout are ignored, and null is
    treated as empty. An empty part has a null overlap, and only the other part is evaluated. Items with
    fewer than two words never match. Items are deduplicated. Document texts are not shuffled.
    """
    distinct_items = items.select(
        F.col("item_id").cast("long"), *map(clean_text, PARTS)
    ).distinct()
    keyed_items = distinct_items.withColumn("item", F.xxhash64("item_id", *PARTS))
    schema = "item long, item_id long, question array<long>, answer array<long>, terms array<long>"
    hashed_items = staged(
        map_batches(keyed_items, _hash_items, schema).filter("size(terms) > 0")
    )
    n_shards = math.ceil(
        (hashed_items.agg(F.sum(F.size("terms"))).first()[0] or 1)
        / settings.max_index_words
    )
    impacts = bm25_impacts(hashed_items)
    texts = select_id_and_text(docs)
    matches = []
    for shard in range(n_shards):
        in_shard = F.pmod("item", F.lit(n_shards)) == shard
        benchmark = docs.sparkSession.sparkContext.broadcast(
            _load_benchmark_index(
                hashed_items.filter(in_shard), impacts.filter(in_shard)
            )
        )
        matches.append(
            map_batches(
                texts,
                partial(_search_passages, shared=benchmark, settings=settings),
                _MATCH_SCHEMA,
                2**21,
            )
        )
    return union_all(matches)


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return one row per distinct `doc_id`, with a `contaminated` flag, the leaked item count and the best match.

    Rows with the same id, including null, form one document, which is contaminated if any of its rows is.
    """
    leaks = find_benchmark_matches(docs, items, settings).filter("leaked")
    match = F.struct("score", "item_id", "question_overlap", "answer_overlap").alias(
        "match"
    )
    all_doc_ids = docs.select(F.col("doc_id").cast("long"))
    rows = leaks.select("doc_id", "item_id", match).unionByName(
        all_doc_ids, allowMissingColumns=True
    )
    by_doc = rows.groupBy("doc_id").agg(
        F.size(F.collect_set("item_id")).alias("n_items"), F.max("match").alias("best")
    )
    return by_doc.select(
        "doc_id", F.col("best").isNotNull().alias("contaminated"), "n_items", "best.*"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the documents that `contamination_report` would flag, preserving all input columns."""
    contaminated_ids = staged(
        find_benchmark_matches(docs, items, settings)
        .filter("leaked")
        .selectExpr("doc_id AS id")
        .distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["id"]), "left_anti"
    )


def _hash_items(batch: pa.RecordBatch) -> dict:
    full_text = pc.binary_join_element_wise(*(batch[part] for part in PARTS), " ")
    terms, offsets = Words.normalized(full_text).shingles(TERM_WORDS)
    columns = {
        "item": batch["item"],
        "item_id": batch["item_id"],
        "terms": to_list_array(terms.view(np.int64), offsets),
    }
    for part in PARTS:
        words = Words.normalized(batch[part])
        columns[part] = to_list_array(words.hashes.view(np.int64), words.offsets)
    return columns


def _load_benchmark_index(
    hashed_items: DataFrame, impacts: DataFrame
) -> _BenchmarkIndex:
    items = hashed_items.drop("terms").toArrow().sort_by("item")
    postings = impacts.toArrow()
    item_indices = np.searchsorted(
        items["item"].to_numpy(), postings["item"].to_numpy()
    )
    index = InvertedIndex.of(
        postings["term"].to_numpy().view(np.uint64),
        item_indices,
        postings["impact"].to_numpy(),
    )
    parts = tuple(
        (words.view(np.uint64), offsets)
        for words, offsets in (from_list_array(items[part]) for part in PARTS)
    )
    stride = sum(np.diff(offsets) for _, offsets in parts).max(initial=MIN_STRIDE)
    return _BenchmarkIndex(index, items["item_id"].combine_chunks(), parts, int(stride))


def _search_passages(
    batch: pa.RecordBatch, shared: Broadcast, settings: ContaminationSettings
) -> dict:
    """Match sliding-window passages against the broadcast index and compute their overlaps.

    Passage `k` of a text covers strides `k` and `k + 1`, so a term belongs to at most two passages.
    """
    benchmark = shared.value
    words = Words.normalized(batch["text"])
    stride = benchmark.stride
    hashes, offsets = words.shingles(TERM_WORDS)
    terms = benchmark.index.terms.get_indexer(hashes)
    term_positions = np.flatnonzero(terms >= 0)
    rows = np.searchsorted(offsets, term_positions, "right") - 1
    n_passages = np.maximum(-(-words.counts // stride) - 1, 1)
    passage_offsets = lengths_to_offsets(n_passages)
    strides = (term_positions - offsets[rows]) // stride
    queries = (
        passage_offsets[rows] + np.clip([strides - 1, strides], 0, n_passages[rows] - 1)
    ).ravel()
    passages, items, scores = benchmark.index.search(
        queries, np.tile(terms[term_positions], 2), settings.min_score
    )

    rows = np.searchsorted(passage_offsets, passages, "right") - 1
    passage_starts = (passages - passage_offsets[rows]) * stride
    overlap_counts, lengths = np.zeros((2, len(PARTS), len(items)))
    for match, (row, start, item) in enumerate(zip(rows, passage_starts, items)):
        passage = words.hashes[words.offsets[row] : words.offsets[row + 1]][
            start : start + 2 * stride
        ]
        for part, (part_words, part_offsets) in enumerate(benchmark.parts):
            item_words = part_words[part_offsets[item] : part_offsets[item + 1]]
            overlap_counts[part, match] = _count_overlapping_words(
                item_words, passage, settings.run_words
            )
            lengths[part, match] = len(item_words)
    meets_overlap = overlap_counts >= settings.min_overlap * lengths
    overlaps = [
        pa.array(count / np.maximum(length, 1), mask=length == 0)
        for count, length in zip(overlap_counts, lengths)
    ]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "item_id": benchmark.item_ids.take(items),
        "first_word": passage_starts,
        "score": np.round(scores, 9),
        "question_overlap": overlaps[0],
        "answer_overlap": overlaps[1],
        "leaked": meets_overlap.all(axis=0)
        | (meets_overlap & (overlap_counts >= settings.telling_words)).any(axis=0),
    }


def _count_overlapping_words(
    item_words: np.ndarray, passage: np.ndarray, ngram_size: int
) -> int:
    """Count the item words covered by an n-gram in the passage. Fewer than `ngram_size` words must match in full."""
    size = min(ngram_size, len(item_words))
    if not 0 < size <= len(passage):
        return 0
    item_ngrams, passage_ngrams = (
        rolling_ngram_hashes(words, size)[: len(words) - size + 1]
        for words in (item_words, passage)
    )
    return np.count_nonzero(
        np.convolve(np.isin(item_ngrams, passage_ngrams), np.ones(size))
    )
