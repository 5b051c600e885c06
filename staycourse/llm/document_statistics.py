"""Document-level statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from staycourse.llm.arrays import mix64, row_sums, offsets_to_row_indices, run_offsets
from staycourse.llm.words import Words, to_utf8_buffer

PROSE_PUNCTUATION = ".,;:'\"()-?"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in PROSE_PUNCTUATION
    ),
    "line_breaks": "\n",
}
WORD_RATIO_NAMES = (
    "short_words",
    "words_ending_in_symbols",
    "shouted_words",
    "stutters",
    "repeated_words",
    "repeated_trigrams",
    "top_word",
)
STATISTIC_NAMES = ("log_words", "log_word_length", *BYTE_CLASSES, *WORD_RATIO_NAMES)

# Pseudocounts added to the ratio denominators, so that one unusual word doesn't dominate a short text.
PRIOR_WORDS, PRIOR_BYTES = 4, 25
SHORT_WORD_BYTES = 3

_BYTE_CLASS_CODES = {name: code for code, name in enumerate(BYTE_CLASSES, 1)}
_BYTE_TO_CLASS = bytes(
    next(
        (
            code
            for name, code in _BYTE_CLASS_CODES.items()
            if chr(byte) in BYTE_CLASSES[name]
        ),
        0,
    )
    for byte in range(256)
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTIC_NAMES` per text.

    Sizes are log-transformed and ratios arcsine-square-root-transformed to make their distributions closer to normal.
    """
    data, text_offsets = to_utf8_buffer(texts, " ")
    words = Words.between_whitespace(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    classified_positions = np.flatnonzero(byte_classes)
    code_offsets = np.searchsorted(classified_positions, text_offsets)
    class_codes = byte_classes[classified_positions]
    byte_counts = [
        row_sums(class_codes == code, code_offsets)
        for code in _BYTE_CLASS_CODES.values()
    ]

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values, words.offsets)

    is_uppercase = byte_classes == _BYTE_CLASS_CODES["capitals"]
    n_distinct, top_count = _distinct_and_max_counts(words.hashes, words.offsets)
    trigrams, trigram_offsets = words.shingles(3)
    word_counts = [
        sum_per_document(words.lengths <= SHORT_WORD_BYTES),
        sum_per_document(
            byte_classes[words.starts + words.lengths - 1]
            == _BYTE_CLASS_CODES["symbols"]
        ),
        sum_per_document(is_uppercase[words.starts] & is_uppercase[words.starts + 1]),
        words.counts
        - np.diff(
            np.searchsorted(
                run_offsets(words.hashes + mix64(words.rows.view(np.uint64))),
                words.offsets,
            )
        ),
        words.counts - n_distinct,
        np.diff(trigram_offsets)
        - _distinct_and_max_counts(trigrams, trigram_offsets)[0],
        top_count,
    ]
    n_bytes = np.diff(text_offsets) + PRIOR_BYTES
    n_words = words.counts + PRIOR_WORDS
    ratios = np.vstack([byte_counts / n_bytes, word_counts / n_words])
    mean_word_length = (sum_per_document(words.lengths) + PRIOR_BYTES) / n_words
    return np.vstack(
        [np.log1p(words.counts), np.log(mean_word_length), np.arcsin(np.sqrt(ratios))]
    ).T


def _distinct_and_max_counts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct hashes and the count of its most frequent hash."""
    row_bits = len(offsets).bit_length()
    group_offsets = run_offsets(
        np.sort(
            offsets_to_row_indices(offsets).view(np.uint64) << (64 - row_bits)
            | hashes >> row_bits
        )
    )
    first_groups = np.searchsorted(group_offsets, offsets)
    n_distinct = np.diff(first_groups)
    return n_distinct, np.maximum.reduceat(
        np.diff(group_offsets, append=group_offsets[-1]), first_groups[:-1]
    ) * (n_distinct > 0)
