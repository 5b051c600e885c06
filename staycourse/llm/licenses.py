"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import (
    count_hashes_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    span_indices,
)
from staycourse.llm.license_templates import PROPRIETARY, build_default_templates
from staycourse.llm.runtime import make_batch_udf, clean_text
from staycourse.llm.words import Words, rolling_ngram_hashes, to_utf8_buffer
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.sources.workspace import staged

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[sc]e|copying|unlicense)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
MAX_GAP_WORDS = 6
SEGMENTS_PER_BATCH = 512


class TemplateMatcher:
    """An inverted index of license templates, represented as sparse TF-IDF vectors over unigrams and bigrams.

    IDF is computed over licenses rather than templates. Out-of-vocabulary terms get the highest weight.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names, self.licenses = np.unique(
            [name for name, _ in templates], return_inverse=True
        )
        words = Words.normalized(pa.array([text for _, text in templates]))
        bigrams = rolling_ngram_hashes(words.hashes, 2)
        rows, hashes, counts = _term_counts(
            words.hashes, bigrams, words.offsets[:-1], words.offsets[1:]
        )
        vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        licenses_per_term = np.bincount(
            np.unique(term_ids * len(self.names) + self.licenses[rows])
            // len(self.names)
        )
        self.vocabulary = pd.Index(vocabulary)
        self.idf = 1 + np.log(
            (1 + len(self.names)) / (1 + np.append(licenses_per_term, 0))
        )

        weights = counts * self.idf[term_ids]
        self.norms = np.sqrt(np.bincount(rows, weights**2, len(templates)))
        order = np.argsort(term_ids, kind="stable")
        self.templates, self.weights = rows[order], (weights / self.norms[rows])[order]
        self.postings = lengths_to_offsets(np.bincount(term_ids))
        self.top_weights = np.append(
            np.maximum.reduceat(self.weights, self.postings[:-1]), 0
        )

    def match(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Return each text's `license` and cosine `similarity`, or nulls if no match reaches `threshold`.

        Each segment is matched to its most similar template. Segments at the start of the text take priority,
        then the one matching the most template text. A bare "All rights reserved" is used only as a fallback.
        """
        data, text_offsets = to_utf8_buffer(pc.utf8_lower(texts), "\n\n")
        words = Words.alphanumeric(data, text_offsets)
        bigrams = rolling_ngram_hashes(words.hashes, 2)
        unigram_ids = self.vocabulary.get_indexer(words.hashes)
        bigram_ids = self.vocabulary.get_indexer(bigrams)
        starts, ends = _find_candidate_segments(data, words, bigram_ids >= 0)
        is_candidate = (
            self._ceilings(unigram_ids, bigram_ids, starts, ends) >= threshold
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]

        best_templates = np.zeros(len(starts), np.int64)
        similarity = np.zeros(len(starts))
        for batch_start in range(0, len(starts), SEGMENTS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + SEGMENTS_PER_BATCH)
            cosines = self._cosines(
                words.hashes, bigrams, starts[batch_slice], ends[batch_slice]
            )
            best_templates[batch_slice], similarity[batch_slice] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).round(9)

        rows = words.rows[starts]
        license_names = self.names[self.licenses[best_templates]]
        match_scores = similarity**4 * self.norms[best_templates]
        is_text_start = starts == words.offsets[rows]
        order = np.lexsort(
            (match_scores, is_text_start, license_names != PROPRIETARY, rows)
        )
        order = order[similarity[order] >= threshold]
        best_segments = order[run_offsets(rows[order])[1:] - 1]
        match_indices = np.full(len(texts), -1)
        match_indices[rows[best_segments]] = best_segments
        match_indices = pa.array(match_indices, mask=match_indices < 0)
        columns = [
            pa.array(license_names, pa.string()).take(match_indices),
            pa.array(similarity).take(match_indices),
        ]
        return pa.StructArray.from_arrays(columns, ["license", "similarity"])

    def _ceilings(
        self,
        unigram_ids: np.ndarray,
        bigram_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Compute an upper bound on each segment's cosine similarity from prefix sums, to prune ordinary prose."""
        dot_bounds = np.full(len(starts), 1e-6)
        squared_norms = np.zeros(len(starts))
        for term_ids, stops in ((unigram_ids, ends), (bigram_ids, ends - 1)):
            for total, term_values in (
                (dot_bounds, self.idf * self.top_weights),
                (squared_norms, self.idf**2),
            ):
                prefix_sums = np.concatenate([[0], np.cumsum(term_values[term_ids])])
                total += prefix_sums[stops] - prefix_sums[starts]
        return dot_bounds / np.sqrt(squared_norms)

    def _cosines(
        self,
        hashes: np.ndarray,
        bigrams: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        rows, hashes, counts = _term_counts(hashes, bigrams, starts, ends)
        term_ids = self.vocabulary.get_indexer(hashes)
        weights = counts * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        rows, weights, term_ids = (
            values[term_ids >= 0] for values in (rows, weights, term_ids)
        )
        n_postings = self.postings[term_ids + 1] - self.postings[term_ids]
        postings = span_indices(self.postings[term_ids], n_postings)
        n_templates = len(self.norms)
        flat_indices = (
            np.repeat(rows, n_postings) * n_templates + self.templates[postings]
        )
        products = np.repeat(weights, n_postings) * self.weights[postings]
        return np.bincount(flat_indices, products, len(starts) * n_templates).reshape(
            len(starts), n_templates
        )


def scan_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]] = (), threshold: float = 0.7
) -> DataFrame:
    """Return the `license`, `similarity`, `origin` and `license_path` for each row of `files(doc_id, path, text)`.

    The full text is searched for a line, paragraph or span whose cosine similarity to a template reaches
    `threshold`. `templates` holds `(name, text)` pairs and defaults to `build_default_templates()`. `origin` is:

    - `license_file` for files with names like LICENSE or COPYING. If no template matches, the license is
      NOASSERTION. This is inherited too, so unknown terms are not mistaken for a parent directory's license.
    - `header` for any other file that contains its own notice.
    - `inherited` if taken from the best-matching license file in the nearest enclosing directory that has one.
    - `none` otherwise, with a null license.

    Null text is treated as empty. A file with a null path cannot inherit a license. Duplicate rows each get
    a result, and other columns are ignored. The texts are read once and never shuffled.
    """
    matcher = TemplateMatcher(templates or build_default_templates())
    match_udf = make_batch_udf(
        lambda texts: matcher.match(texts, threshold),
        "struct<license: string, similarity: double>",
    )
    matched = files.select(
        "doc_id", "path", match_udf(clean_text()).alias("own")
    ).selectExpr(
        "doc_id",
        "path",
        "own.*",
        "filter(split(path, '/'), name -> name NOT IN ('', '.')) AS names",
    )
    is_license_file = F.col("path").rlike(LICENSE_FILE_PATTERN)
    scanned = staged(
        matched.select(
            "doc_id",
            "path",
            F.coalesce("license", F.when(is_license_file, UNRECOGNISED)).alias(
                "license"
            ),
            "similarity",
            F.when(is_license_file, "license_file")
            .when(F.col("license").isNotNull(), "header")
            .alias("origin"),
            F.expr(
                "array_join(slice(names, 1, greatest(size(names) - 1, 0)), '/') AS directory"
            ),
        )
    )
    return join_by_key(
        scanned,
        "directory",
        DimensionTable(staged(_find_nearest_license_files(scanned))),
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, governing.license) AS license",
        "if(origin IS NULL, governing.similarity, similarity) AS similarity",
        "coalesce(origin, if(governing IS NULL, 'none', 'inherited')) AS origin",
        "if(origin IS NULL, governing.path, path) AS license_path",
    )


def _find_nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Find each directory's nearest license file by joining its ancestor paths to directories that contain one."""
    best_file = F.max(F.struct("similarity", "license", "path")).alias("governing")
    license_dirs = (
        scanned.where("origin = 'license_file'")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(best_file)
    )
    directories = scanned.where("origin IS NULL").select("directory").distinct()
    ancestors = directories.selectExpr(
        "directory", "explode(sequence(0, size(split(directory, '/')))) AS depth"
    ).selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    candidates = join_by_key(
        staged(ancestors), "ancestor", DimensionTable(staged(license_dirs), "inner")
    )
    return candidates.groupBy("directory").agg(
        F.max_by("governing", "depth").alias("governing")
    )


def _find_candidate_segments(
    data: bytes, words: Words, is_known_bigram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct word ranges that may be notices: full texts, paragraphs, lines and spans of template bigrams."""
    line_ends = np.searchsorted(
        words.starts, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    )
    paragraph_ends = line_ends[1:][np.diff(line_ends) == 0]
    packed_ranges = [
        np.append(0, ends[:-1]) << 32 | ends
        for ends in (words.offsets[1:], paragraph_ends, line_ends)
    ]

    match_positions = np.flatnonzero(is_known_bigram[:-1] & (np.diff(words.rows) == 0))
    span_offsets = run_offsets(
        np.cumsum(np.diff(match_positions, prepend=0) > MAX_GAP_WORDS)
        + words.rows[match_positions]
    )
    packed_ranges.append(
        match_positions[span_offsets[:-1]] << 32
        | match_positions[span_offsets[1:] - 1] + 2
    )
    starts, ends = np.divmod(np.unique(np.concatenate(packed_ranges)), 2**32)
    return starts[starts < ends], ends[starts < ends]


def _term_counts(
    hashes: np.ndarray, bigrams: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    n_words = ends - starts
    n_bigrams = np.maximum(ends - starts - 1, 0)
    rows = np.concatenate(
        [
            offsets_to_row_indices(lengths_to_offsets(n_words)),
            offsets_to_row_indices(lengths_to_offsets(n_bigrams)),
        ]
    )
    return count_hashes_per_row(
        rows,
        np.concatenate(
            [
                hashes[span_indices(starts, n_words)],
                bigrams[span_indices(starts, n_bigrams)],
            ]
        ),
    )
