"""BPE encoding and decoding, with cached token ids for passages repeated across documents.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only, so a
repeated passage yields the same chunks at any offset. Encoding takes three scans and shuffles no text:

1. Count chunk fingerprints across the corpus, and pick one occurrence of each repeated chunk as its owner.
2. Encode the owner occurrences, and write their token ids to hash arrays in the shared folder.
3. For each document, look up the repeated chunks and encode the rest. A boundary may fall inside a
   word, so the text around each boundary is re-encoded in a growing window until its token ids match
   those of the chunks on both sides.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    row_sums,
    span_indices,
)
from staycourse.llm.hash_arrays import HashArrays
from staycourse.llm.runtime import (
    make_batch_udf,
    select_id_and_text,
    map_batches,
    total_text_bytes,
)
from staycourse.llm.tokenizer import (
    BatchTokenizer,
    TokenIds,
    build_token_ids_column,
    token_ids_type,
    load_tokenizer,
)
from staycourse.llm.words import SPACE, substrings, to_utf8_buffer
from staycourse.sources.workspace import new_staging_folder

WINDOW_BYTES = 16
TEXT_BYTES_PER_SHARD = 64 * 2**20
INITIAL_BOUNDARY_WORDS = 2

_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)
_KEY_SCHEMA = "shard int, key long, check long"


class Chunks:
    """The content-defined chunks of a batch of texts. An empty text has no chunks."""

    def __init__(self, texts: pa.Array, mean_bytes: int):
        self.data, text_offsets = to_utf8_buffer(texts)
        self.codes = np.frombuffer(self.data, np.uint8)
        rolling_hash = _GEAR_TABLE.take(self.codes)
        for shift in (1, 2, 4, 8):
            rolling_hash[shift:] += rolling_hash[:-shift] << shift
        cut_points = np.flatnonzero(rolling_hash < 2**16 // mean_bytes)
        boundaries = np.union1d(
            cut_points[self.codes[cut_points] & 0xC0 != 0x80], text_offsets
        )
        boundaries = np.union1d(
            boundaries[1:][np.diff(boundaries) >= WINDOW_BYTES], text_offsets
        )
        self.starts = boundaries[:-1]
        self.ends = boundaries[1:]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.rows = np.searchsorted(text_offsets, self.starts, "right") - 1
        self.places = self.starts - text_offsets[self.rows]

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's 128-bit hash as two halves: a lookup hash and a collision check."""
        chunk_bytes = (
            self.data[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        )
        halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, chunk_bytes)), np.uint64
        )
        return halves[::2], halves[1::2].astype(np.int64)

    def occurrences(self, doc_ids: pa.Array) -> np.ndarray:
        """Return a deterministic occurrence id for each chunk, hashed from its document id and byte offset."""
        doc_hashes = mix64(doc_ids.fill_null(0).to_numpy().view(np.uint64))
        return mix64(doc_hashes[self.rows] + self.places.view(np.uint64)).view(np.int64)


@dataclass(frozen=True)
class SharedChunks:
    """Cached token ids for a corpus's `n_chunks` repeated chunks, which occur `n_occurrences` times in total."""

    table: HashArrays
    tokenizer_path: str
    mean_bytes: int
    n_chunks: int
    n_occurrences: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        mean_bytes: int = 512,
        min_copies: int = 2,
    ) -> "SharedChunks":
        """Encode and cache one copy of each chunk that occurs at least `min_copies` times.

        Neither `mean_bytes` nor `min_copies` affects a document's token ids.
        """
        spark = docs.sparkSession
        texts = select_id_and_text(docs)
        folder = new_staging_folder(spark)
        n_chunks = total_text_bytes(texts) / mean_bytes
        owner_table, token_table = (
            HashArrays.sized_for(
                spark, f"{folder}/{name}", n_chunks, TEXT_BYTES_PER_SHARD // mean_bytes
            )
            for name in ("owners", "ids")
        )

        def fingerprint_chunks(batch: pa.RecordBatch) -> dict:
            chunks = Chunks(batch["text"], mean_bytes)
            return _build_key_columns(owner_table, *chunks.fingerprints()) | {
                "occurrence": chunks.occurrences(batch["doc_id"])
            }

        def encode_owned_chunks(batch: pa.RecordBatch) -> dict:
            chunks = Chunks(batch["text"], mean_bytes)
            (hashes, checks), occurrences = chunks.fingerprints(), chunks.occurrences(
                batch["doc_id"]
            )
            is_owner = np.zeros(len(hashes), bool)
            for hits, shard, entries in _lookup_fingerprints(
                owner_table, hashes, checks
            ):
                is_owner[hits] = shard["owners"][entries] == occurrences[hits]
            chunk_texts = substrings(
                chunks.data, chunks.starts[is_owner], chunks.ends[is_owner]
            )
            ids, offsets = load_tokenizer(tokenizer_path).encode(chunk_texts)
            serialized_ids = [
                ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
            ]
            return _build_key_columns(
                token_table, hashes[is_owner], checks[is_owner]
            ) | {"ids": serialized_ids}

        by_chunk = map_batches(
            texts, fingerprint_chunks, f"{_KEY_SCHEMA}, occurrence long"
        ).groupBy("shard", "key", "check")
        chunk_counts = by_chunk.agg(
            F.count("*").alias("copies"), F.min("occurrence").alias("owner")
        )
        (n_occurrences,) = owner_table.write(
            chunk_counts.filter(F.col("copies") >= min_copies), _build_owner_shard
        )
        (n_encoded,) = token_table.write(
            map_batches(texts, encode_owned_chunks, f"{_KEY_SCHEMA}, ids binary"),
            _build_token_ids_shard,
        )
        return cls(token_table, tokenizer_path, mean_bytes, n_encoded, n_occurrences)

    def encode(self, texts: pa.Array) -> TokenIds:
        tokenizer, chunks = load_tokenizer(self.tokenizer_path), Chunks(
            texts, self.mean_bytes
        )
        pool, pool_size = [], 0
        starts, lengths = np.zeros(len(chunks.starts), np.int64), np.full(
            len(chunks.starts), -1
        )

        def append_to_pool(
            chunk_indices: np.ndarray, ids: np.ndarray, offsets: np.ndarray
        ) -> None:
            nonlocal pool_size
            starts[chunk_indices], lengths[chunk_indices] = pool_size + offsets[
                :-1
            ], np.diff(offsets)
            pool.append(ids)
            pool_size += len(ids)

        for hits, shard, entries in _lookup_fingerprints(
            self.table, *chunks.fingerprints()
        ):
            cached_ids = shard["ids"].view(tokenizer.id_type)
            begin, end = (
                shard["offsets"][entries + step] // cached_ids.itemsize
                for step in (0, 1)
            )
            append_to_pool(
                hits,
                cached_ids[span_indices(begin, end - begin)],
                lengths_to_offsets(end - begin),
            )
        misses = np.flatnonzero(lengths < 0)
        append_to_pool(
            misses,
            *tokenizer.encode(
                substrings(chunks.data, chunks.starts[misses], chunks.ends[misses])
            ),
        )
        return _merge_chunk_tokens(
            chunks, np.concatenate(pool), starts, lengths, tokenizer
        )


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    as_bytes: bool = False,
    mean_bytes: int = 512,
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for each input row, identical to tokenizing the whole text.

    `with_decoded` adds `decoded`, the text decoded from the token ids. With `as_bytes`, the token ids are
    little-endian unsigned 32-bit integers in a binary column. A null or empty text has no tokens and
    decodes to an empty string. Null and duplicate `doc_id` values are preserved, and other columns are ignored.
    """
    shared_chunks = SharedChunks.build(docs, tokenizer_path, mean_bytes)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = shared_chunks.encode(batch["text"])
        columns = {
            "n_tokens": np.diff(offsets),
            "token_ids": build_token_ids_column(ids, offsets, as_bytes),
        }
        if with_decoded:
            columns["decoded"] = load_tokenizer(tokenizer_path).decode(ids, offsets)
        return {"doc_id": batch["doc_id"], **columns}

    schema = f"doc_id long, n_tokens long, token_ids {token_ids_type(as_bytes)}"
    return map_batches(
        select_id_and_text(docs),
        encode_batch,
        f"{schema}, decoded string" if with_decoded else schema,
    )


def decoder(tokenizer_path: str) -> Callable[[Column], Column]:
    """Return a UDF that decodes token id arrays to text, including special tokens. Null decodes to an empty string."""
    return make_batch_udf(
        lambda ids: load_tokenizer(tokenizer_path).decode(*from_list_array(ids)),
        "string",
    )


def _build_key_columns(
    table: HashArrays, hashes: np.ndarray, checks: np.ndarray
) -> dict:
    keys = table.keys_of(hashes)
    return {"shard": table.shards_of(keys), "key": keys.view(np.int64), "check": checks}


def _deduplicate_by_key(rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
    rows = rows.sort_by("check")
    keys, first_indices = np.unique(
        rows["key"].to_numpy().view(np.uint64), return_index=True
    )
    return keys, rows.take(first_indices)


def _build_owner_shard(rows: pa.Table) -> tuple[np.ndarray, dict, list[int]]:
    keys, rows = _deduplicate_by_key(rows)
    arrays = {"checks": rows["check"].to_numpy(), "owners": rows["owner"].to_numpy()}
    return keys, arrays, [int(rows["copies"].to_numpy().sum())]


def _build_token_ids_shard(rows: pa.Table) -> tuple[np.ndarray, dict, list[int]]:
    n_encoded = len(rows)
    keys, rows = _deduplicate_by_key(rows)
    ids, offsets = to_utf8_buffer(rows["ids"])
    arrays = {
        "checks": rows["check"].to_numpy(),
        "offsets": offsets,
        "ids": np.frombuffer(ids, np.uint8),
    }
    return keys, arrays, [n_encoded]


def _lookup_fingerprints(
    table: HashArrays, hashes: np.ndarray, checks: np.ndarray
) -> Iterator[tuple]:
    """Look up unsorted fingerprints with `HashArrays.find`, using `checks` to reject hash collisions."""
    order = np.argsort(hashes)
    for hits, shard, entries in table.find(table.keys_of(hashes[order])):
        confirmed = shard["checks"][entries] == checks[order[hits]]
        yield order[hits[confirmed]], shard, entries[confirmed]


def _merge_chunk_tokens(
    chunks: Chunks,
    pool: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    tokenizer: BatchTokenizer,
) -> TokenIds:
    """Merge per-chunk token ids, stored at `pool[start : start + length]`, into token ids for whole texts.

    Trimming a head and a tail of `margin_words` words from a chunk leaves its core. The gap between
    consecutive cores is re-encoded. A core is valid if its chunk's tokens split exactly at the core's
    boundaries, and each adjacent gap has the same token next to the core as the chunk had. Otherwise its
    margin doubles. In the worst case no core remains, and a text without cores is encoded in one piece.
    """
    is_space = chunks.codes == SPACE
    word_breaks = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    word_breaks = np.concatenate([[0], word_breaks, [len(chunks.data)]])
    is_first = chunks.places == 0
    is_last = np.diff(chunks.rows, append=-1) != 0
    start_break = np.searchsorted(word_breaks, chunks.starts, "right") - 1
    end_break = np.searchsorted(word_breaks, chunks.ends)
    margin_words = np.full(len(starts), INITIAL_BOUNDARY_WORDS)

    def encode_spans(begin: np.ndarray, end: np.ndarray) -> TokenIds:
        return tokenizer.encode(substrings(chunks.data, begin, end))

    while True:
        begin = np.where(
            is_first,
            chunks.starts,
            word_breaks.take(start_break + margin_words, mode="clip"),
        )
        end = np.where(
            is_last,
            chunks.ends,
            word_breaks.take(end_break - margin_words, mode="clip"),
        )
        cores = np.flatnonzero(begin < end)
        begin, end = begin[cores], end[cores]
        # Each text alternates between gaps and cores, starting and ending with a possibly empty gap.
        gap_starts = np.sort(np.concatenate([chunks.starts[is_first], end]))
        gaps = encode_spans(
            gap_starts, np.sort(np.concatenate([begin, chunks.ends[is_last]]))
        )
        gap_before = np.arange(len(cores)) + np.cumsum(is_first)[cores] - 1

        heads = encode_spans(chunks.starts[cores], begin)
        tails = encode_spans(end, chunks.ends[cores])
        core_starts = starts[cores] + np.diff(heads[1])
        core_ends = starts[cores] + lengths[cores] - np.diff(tails[1])
        is_valid = core_starts <= core_ends
        is_valid &= _matches_pool_at(heads, pool, starts[cores]) & _matches_pool_at(
            tails, pool, core_ends
        )
        is_valid &= (
            _get_boundary_ids(heads)[1] == _get_boundary_ids(gaps)[1][gap_before]
        )
        is_valid &= (
            _get_boundary_ids(tails)[0] == _get_boundary_ids(gaps)[0][gap_before + 1]
        )
        if is_valid.all():
            break
        margin_words[cores[~is_valid]] *= 2

    segment_starts = np.insert(len(pool) + gaps[1][:-1], gap_before + 1, core_starts)
    segment_lengths = np.insert(
        np.diff(gaps[1]), gap_before + 1, core_ends - core_starts
    )
    n_segments = 2 * np.diff(np.searchsorted(cores, chunks.offsets)) + (
        np.diff(chunks.offsets) > 0
    )
    ids = np.concatenate([pool, gaps[0]]).take(
        span_indices(segment_starts, segment_lengths)
    )
    return ids, lengths_to_offsets(segment_lengths)[lengths_to_offsets(n_segments)]


def _matches_pool_at(
    segments: TokenIds, pool: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    ids, offsets = segments
    pool_ids = np.append(pool, pool.dtype.type(0)).take(
        span_indices(starts, np.diff(offsets)), mode="clip"
    )
    return row_sums(pool_ids != ids, offsets) == 0


def _get_boundary_ids(segments: TokenIds) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token id of each segment, or -1 for an empty segment."""
    ids = np.append(segments[0], -1)
    offsets = segments[1]
    non_empty = np.diff(offsets) > 0
    return (
        ids[np.where(non_empty, offsets[:-1], -1)],
        ids[np.where(non_empty, offsets[1:] - 1, -1)],
    )
