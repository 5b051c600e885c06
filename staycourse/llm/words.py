"""Vectorized tokenization of text batches into 64-bit word hashes."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staycourse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    span_indices,
)

SPACE = ord(" ")
WHITESPACE = string.whitespace.encode()
_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ALNUM_TO_SPACE = bytes.maketrans(_ASCII_NON_ALNUM, b" " * len(_ASCII_NON_ALNUM))
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PADDING = b" " * 8


def to_utf8_buffer(
    texts: pa.Array | pa.ChunkedArray, terminator: str = ""
) -> tuple[bytes, np.ndarray]:
    """Return one buffer of all texts, each followed by `terminator`, and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty, separator = (
        pa.scalar(text.encode(), pa.large_binary()) for text in ("", terminator)
    )
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, separator
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def substrings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges as strings. The ranges must be ascending and must not overlap."""
    boundaries = np.append(np.column_stack([starts, ends]).ravel(), len(data)).astype(
        np.int64
    )
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments.take(np.arange(0, len(segments), 2))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where each word is a run of non-space bytes in `data`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_whitespace(cls, texts: pa.Array, lower_ascii: bool = False) -> "Words":
        """Tokenize on ASCII whitespace, keeping punctuation."""
        data, offsets = to_utf8_buffer(texts, " ")
        translation_table = (
            _WHITESPACE_TO_SPACE.lower() if lower_ascii else _WHITESPACE_TO_SPACE
        )
        return cls.between_spaces(data.translate(translation_table), offsets)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words, for comparisons that ignore case, punctuation and whitespace."""
        return cls.alphanumeric(*to_utf8_buffer(pc.utf8_lower(texts), " "))

    @classmethod
    def alphanumeric(cls, data: bytes, text_offsets: np.ndarray) -> "Words":
        """Tokenize on non-alphanumeric ASCII, Latin-1 symbols, and general and CJK punctuation."""
        byte_values = np.frombuffer(
            bytearray(data.translate(_NON_ALNUM_TO_SPACE) + b"  "), np.uint8
        )
        symbol_starts = np.flatnonzero(byte_values == 0xC2)
        punct_starts = np.flatnonzero((byte_values | 1) == 0xE3)
        punct_starts = punct_starts[byte_values[punct_starts + 1] == 0x80]
        byte_values[
            np.concatenate(
                [
                    symbol_starts,
                    symbol_starts + 1,
                    punct_starts,
                    punct_starts + 1,
                    punct_starts + 2,
                ]
            )
        ] = SPACE
        return cls.between_spaces(byte_values.tobytes(), text_offsets)

    @classmethod
    def between_spaces(cls, data: bytes, text_offsets: np.ndarray) -> "Words":
        data += _PADDING
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hash(self.lengths)

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash the first `n_bytes` bytes of each word."""
        return self._hash(np.minimum(self.lengths, n_bytes))

    def shingles(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles, and each text's offsets into them.

        With `keep_short`, a text with at least one but fewer than `size` words produces a single shingle.
        """
        n_shingles = np.maximum(self.counts - size + 1, keep_short & (self.counts > 0))
        offsets = lengths_to_offsets(n_shingles)
        shingles = rolling_ngram_hashes(self.hashes, size)[
            span_indices(self.offsets[:-1], n_shingles)
        ]
        for n_words in range(1, size if keep_short else 0):
            short_rows = np.flatnonzero(self.counts == n_words)
            hashes = self.hashes[
                span_indices(self.offsets[short_rows], self.counts[short_rows])
            ]
            shingles[offsets[short_rows]] = rolling_ngram_hashes(hashes, n_words)[
                ::n_words
            ]
        return shingles, offsets

    def _hash(self, lengths: np.ndarray) -> np.ndarray:
        """Hash words in vectorized 8-byte chunks. The few words over 32 bytes are hashed individually."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending_indices = np.flatnonzero(lengths > 8)
        for byte_offset in (8, 16, 24):
            remaining_bytes = lengths[pending_indices] - byte_offset
            chunk = (
                uint64_view[self.starts[pending_indices] + byte_offset]
                & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(mix64(hashes[pending_indices]) ^ chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending_indices, self.starts[pending_indices], lengths[pending_indices]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes


def rolling_ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine the `size` hashes starting at each position into one. The last `size - 1` windows are partial."""
    combined = hashes
    for step in range(1, size):
        combined = combined * 0x9E3779B97F4A7C15
        combined[:-step] += hashes[step:]
    return mix64(combined)
