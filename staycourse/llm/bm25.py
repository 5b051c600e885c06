"""An inverted index of BM25 impacts, with batched block-max WAND search (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycourse.llm.arrays import offsets_to_row_indices, run_offsets
from staycourse.operators.joins import DimensionTable, join_by_key

POSTINGS_PER_BLOCK = 32
SCORE_TOLERANCE = 1e-9

# A posting is `term << 32 | item`. This sentinel item ends each posting list, and cursors never advance past it.
EXHAUSTED = 2**32 - 1


def bm25_impacts(items: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Compute each `term`'s `impact` from `(item, terms)` rows: its BM25 weight divided by the item's self-score.

    Normalizing makes long and short items comparable. A score of 1 means a query contains all of an item's terms.
    """
    n_items, mean_length = items.agg(F.count("*"), F.avg(F.size("terms"))).first()
    occurrences = items.select(
        "item", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    postings = occurrences.groupBy("item", "length", "term").agg(
        F.count("*").alias("tf")
    )
    with_doc_freq = join_by_key(
        postings,
        "term",
        DimensionTable(postings.groupBy("term").agg(F.count("*").alias("df"))),
    )
    tf = F.col("tf")
    doc_freq = F.col("df")
    length = F.col("length")
    idf = F.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / (mean_length or 1)))
    return with_doc_freq.select(
        "item",
        "term",
        (weight / F.sum(weight).over(Window.partitionBy("item"))).alias("impact"),
    )


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists stored in one sorted array, with the maximum impact per list and per block."""

    terms: pd.Index
    postings: np.ndarray
    impacts: np.ndarray
    term_maxima: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray
    ) -> "InvertedIndex":
        """Build an index from term hashes, zero-based item indices and their impacts."""
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        postings = np.concatenate(
            [term_ids << 32 | items, np.arange(len(vocabulary)) << 32 | EXHAUSTED]
        )
        order = np.argsort(postings)
        postings, impacts = (
            postings[order],
            np.concatenate([impacts, np.zeros(len(vocabulary))])[order],
        )
        list_offsets = run_offsets(postings >> 32)
        block_starts = np.flatnonzero(
            (np.arange(len(postings)) - list_offsets[postings >> 32])
            % POSTINGS_PER_BLOCK
            == 0
        )
        term_maxima, block_maxima = (
            np.maximum.reduceat(impacts, starts)
            for starts in (list_offsets[:-1], block_starts)
        )
        block_ends = postings[np.roll(block_starts, -1) - 1]
        return cls(
            pd.Index(vocabulary),
            postings,
            impacts,
            term_maxima,
            block_ends,
            block_maxima,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return every `(query, item, score)` scoring at least `threshold`, given pairs of query and term ids.

        Each query has one cursor per distinct term, and all queries advance in lockstep. The pivot is the
        first item whose upper bound from the term maxima reaches the threshold. It is scored only if its
        block-max upper bound does too; otherwise the cursors skip those blocks.
        """
        cursors = np.sort(queries << 32 | terms)
        cursors = cursors[run_offsets(cursors)[:-1]]
        query, term = cursors >> 32, cursors & EXHAUSTED
        min_score = threshold - SCORE_TOLERANCE
        can_match = np.bincount(query, self.term_maxima[term])[query] >= min_score
        query, term = query[can_match], term[can_match]
        item = self.postings[self._seek(term, 0)] & EXHAUSTED

        results = [(query[:0], item[:0], np.zeros(0))]
        while len(query):
            order = np.argsort(query << 32 | item)
            query, term, item = query[order], term[order], item[order]
            offsets = run_offsets(query)
            starts = offsets[:-1]
            query_idx = offsets_to_row_indices(offsets)

            upper_bound = np.cumsum(self.term_maxima[term])
            upper_bound -= (upper_bound - self.term_maxima[term])[starts][query_idx]
            pivot = np.minimum.reduceat(
                np.where(upper_bound >= min_score, item, EXHAUSTED), starts
            )
            up_to_pivot = item <= pivot[query_idx]
            block = np.searchsorted(self.block_ends, term << 32 | pivot[query_idx])
            is_candidate = (
                np.add.reduceat(self.block_maxima[block] * up_to_pivot, starts)
                >= min_score
            )

            to_score = np.flatnonzero(up_to_pivot & is_candidate[query_idx])
            positions = self._seek(term[to_score], pivot[query_idx[to_score]])
            impacts = self.impacts[positions] * (
                self.postings[positions] & EXHAUSTED == pivot[query_idx[to_score]]
            )
            scores = np.bincount(query_idx[to_score], impacts, len(starts))
            hits = np.flatnonzero(scores >= min_score)
            results.append((query[starts[hits]], pivot[hits], scores[hits]))

            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, (self.block_ends[block] & EXHAUSTED) + 1, item),
                starts,
            )
            target = np.minimum(np.where(is_candidate, pivot + 1, skip_to), EXHAUSTED)
            item[up_to_pivot] = (
                self.postings[
                    self._seek(term[up_to_pivot], target[query_idx[up_to_pivot]])
                ]
                & EXHAUSTED
            )
            query, term, item = (
                values[item != EXHAUSTED] for values in (query, term, item)
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _seek(self, term: np.ndarray, item: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.postings, term << 32 | item)
