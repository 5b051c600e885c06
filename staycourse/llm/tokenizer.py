"""Tokenize Arrow batches with a `tokenizers` file, producing the same ids as encoding each text with the library."""

import json
import os
import re
from functools import cached_property, lru_cache
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staycourse.llm.arrays import lengths_to_offsets, span_indices, to_list_array
from staycourse.llm.storage import open_file
from staycourse.llm.words import Words

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
CACHE_SLOTS = 2**22
CACHED_IDS = 2**23
TEXTS_PER_CALL = 256

# If this text encodes to the same ids as a whole and word by word, the tokenizer discards whitespace between words.
_PROBE_TEXT = " It's 2 o'clock,\tZoë  said.\r\n\nDon't\x0b\x0c wait ... ́x "
_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_TRAILING_PUNCTUATION = ".,;:!?"

TokenIds = tuple[np.ndarray, np.ndarray]


def default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


class BatchTokenizer:
    """Batch encoder without special tokens, truncation or padding. Use `load_tokenizer` to get one per process."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.n_ids = max(self.library.get_vocab().values()) + 1
        self.id_type = np.uint16 if self.n_ids <= 2**16 else np.uint32
        self._words = (
            _WordCache(self)
            if self._encodes_word_by_word(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        if self._words:
            return self._words.encode(texts)
        return self.flattened(self.encode_each(texts.fill_null("").to_pylist()))

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        ids = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            encodings = self.library.encode_batch_fast(
                texts[start : start + TEXTS_PER_CALL], add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return ids

    def flattened(self, ids: list[list[int]]) -> TokenIds:
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(chain.from_iterable(ids), self.id_type, offsets[-1]), offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids to text, keeping special tokens. If there is no decoder, join the tokens with spaces."""
        if self.library.decoder is None:
            return pc.binary_join(to_list_array(self._tokens.take(ids), offsets), " ")
        texts = self.library.decode_batch(
            to_list_array(ids, offsets).to_pylist(), skip_special_tokens=False
        )
        return pa.array(texts, pa.string())

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            [self.library.id_to_token(token_id) for token_id in range(self.n_ids)],
            pa.string(),
        )

    def _encodes_word_by_word(self, config: dict) -> bool:
        model = config["model"]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        if (
            not model.get("end_of_word_suffix")
            or model.get("dropout")
            or any([t] != t.split() for t in added_tokens)
        ):
            return False
        return self.encode_each([_PROBE_TEXT]) == [
            list(chain(*self.encode_each(_PROBE_TEXT.split())))
        ]


class _LatinWordEncoder:
    """Fast path that encodes Latin-script words directly with the library's BPE model, which is several times faster.

    The normalizer and pre-tokenizer output is precomputed for each letter. The fast path is enabled only if
    it matches the full tokenizer on probe words that have each letter at the start, middle and end.
    """

    def __init__(self, tokenizer: BatchTokenizer):
        backend = tokenizer.library
        self.tokenizer = tokenizer
        self.tokenize = backend.model.tokenize
        self.pattern = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]?)")
        self.marks = dict(
            zip(
                ["", *_TRAILING_PUNCTUATION],
                tokenizer.encode_each(["", *_TRAILING_PUNCTUATION]),
            )
        )
        self.usable = (
            backend.normalizer is not None and backend.pre_tokenizer is not None
        )
        if self.usable:
            pretokenized = map(
                backend.pre_tokenizer.pre_tokenize_str,
                map(backend.normalizer.normalize_str, _LETTERS),
            )
            self.spelling = {
                ord(letter): "".join(text for text, _ in splits)
                for letter, splits in zip(_LETTERS, pretokenized)
            }
            probes = [
                f"{letter}a{letter}B{letter}{punctuation}"
                for letter, punctuation in zip(_LETTERS, cycle(self.marks))
            ]
            probes += [
                token.content for token in backend.get_added_tokens_decoder().values()
            ]
            self.usable = self.encode_each(probes) == tokenizer.encode_each(probes)

    def encode_each(self, words: list[str]) -> list[list[int]]:
        matches = (
            list(map(self.pattern.fullmatch, words))
            if self.usable
            else [None] * len(words)
        )
        fallback_ids = iter(
            self.tokenizer.encode_each(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        return [
            self._encode(*match.groups()) if match else next(fallback_ids)
            for match in matches
        ]

    def _encode(self, word: str, punctuation: str) -> list[int]:
        return [
            token.id for token in self.tokenize(word.translate(self.spelling))
        ] + self.marks[punctuation]


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids by word, which avoids re-tokenizing most repeated words."""

    def __init__(self, tokenizer: BatchTokenizer):
        self.tokenizer = tokenizer
        self.plain_words = _LatinWordEncoder(tokenizer)
        self._clear()

    def _clear(self) -> None:
        self.slots = np.zeros(
            CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self.ids = np.empty(CACHED_IDS, self.tokenizer.id_type)
        self.n_ids = 0

    def encode(self, texts: pa.Array) -> TokenIds:
        if self.n_ids >= CACHED_IDS:
            self._clear()
        words = Words.between_whitespace(texts)
        slot_indices = (words.hashes & (CACHE_SLOTS - 1)).view(np.int64)
        entries = self.slots.take(slot_indices)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        _, unique_indices, inverse_indices = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        self.slots[slot_indices[misses[unique_indices]]] = new_entries = self._add(
            words, misses[unique_indices]
        )
        entries[misses] = new_entries[inverse_indices]
        lengths = entries["length"].astype(np.int64)
        return (
            self.ids.take(span_indices(entries["start"], lengths)),
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _add(self, words: Words, indices: np.ndarray) -> np.ndarray:
        spans = zip(words.starts[indices].tolist(), words.lengths[indices].tolist())
        texts = [words.data[start : start + length].decode() for start, length in spans]
        ids, offsets = self.tokenizer.flattened(self.plain_words.encode_each(texts))
        entries = np.empty(len(indices), self.slots.dtype)
        entries["hash"], entries["start"], entries["length"] = (
            words.hashes[indices],
            self.n_ids + offsets[:-1],
            np.diff(offsets),
        )
        start, self.n_ids = self.n_ids, self.n_ids + len(ids)
        if self.n_ids > len(self.ids):
            self.ids = np.resize(self.ids, self.n_ids)
        self.ids[start : self.n_ids] = ids
        return entries


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> BatchTokenizer:
    """Load and cache the tokenizer at `path`, which must be readable from every executor.

    The tokenizer is single-threaded by default because Spark provides the parallelism.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open_file(path) as file:
        return BatchTokenizer(file.read().decode())


def token_ids_type(as_bytes: bool) -> str:
    return "binary" if as_bytes else "array<int>"


def build_token_ids_column(
    ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    """Build an Arrow column of per-text token ids, as integer lists or as packed little-endian uint32 bytes."""
    if not as_bytes:
        return to_list_array(ids.astype(np.int32), offsets)
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
