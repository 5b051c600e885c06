"""Store a corpus as a single stream of token ids in grammar-compressed, random-access shards.

Each shard is an array file (see `storage.write_arrays`) containing complete documents:

    n_terminals            the first nonterminal symbol; lower symbols are token ids
    rules, rule_lengths    the shard's Re-Pair rules and their expanded lengths in tokens
    symbols                the compressed stream
    doc_ids                document ids in ascending order
    symbol_offsets         each document's start offset in `symbols`
    token_offsets          each document's start offset in the decompressed shard

`manifest.parquet` lists the shards in order, with their global token offsets. It is written last, and
readers ignore files it doesn't list, so task retries can't duplicate or drop documents.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.llm.arrays import lengths_to_offsets, run_offsets
from staycourse.llm.grammar import Grammar, compress
from staycourse.llm.runtime import (
    split_batches,
    select_id_and_text,
    map_partitions,
    choose_num_partitions,
    total_text_bytes,
)
from staycourse.llm.storage import map_arrays, write_arrays
from staycourse.llm.tokenizer import (
    build_token_ids_column,
    token_ids_type,
    load_tokenizer,
)
from staycourse.operators.running import running_totals_by_slice
from staycourse.sources import files
from staycourse.sources.workspace import staged

TEXT_BYTES_PER_TASK = 32 * 2**20
TOKENS_PER_READ = 2**19
SHARDS_PER_TASK = 8
TASKS_PER_SLICE = 1024

# Rules use the 16-bit symbols not taken by the vocabulary. If too few remain, symbols are widened to 32 bits.
MIN_RULES, WIDE_RULES = 2**12, 2**16

_SHARD_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_rules long, n_bytes long"


class TokenShard:
    """Reader for a memory-mapped shard. It doesn't require Spark, so a training data loader can use it directly."""

    def __init__(self, path: str):
        arrays = map_arrays(path)
        self.grammar = Grammar(
            int(arrays["n_terminals"][0]), arrays["rules"], arrays["rule_lengths"]
        )
        self.symbols = arrays["symbols"]
        self.doc_ids = arrays["doc_ids"]
        self.symbol_offsets = arrays["symbol_offsets"]
        self.token_offsets = arrays["token_offsets"]

    def documents(self, start_doc: int, stop_doc: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-document offsets for the shard's documents `start_doc:stop_doc`."""
        token_ids, _ = self.grammar.expand(self._symbols_of(start_doc, stop_doc))
        return (
            token_ids,
            self.token_offsets[start_doc : stop_doc + 1]
            - self.token_offsets[start_doc],
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions `start:stop`, expanding only the symbols that cover the range."""
        start_doc = np.searchsorted(self.token_offsets, start, "right") - 1
        stop_doc = min(np.searchsorted(self.token_offsets, stop), len(self.doc_ids))
        base_offset = self.token_offsets[start_doc]
        return self.grammar.expand_range(
            self._symbols_of(start_doc, stop_doc),
            start - base_offset,
            stop - base_offset,
        )

    def _symbols_of(self, start_doc: int, stop_doc: int) -> np.ndarray:
        return self.symbols[
            self.symbol_offsets[start_doc] : self.symbol_offsets[stop_doc]
        ]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eod_id: int,
    shard_tokens: int = 2**21,
    min_count: int = 5,
) -> DataFrame:
    """Tokenize `docs.text` in ascending `doc_id` order, write shards to an empty `folder`, and return the manifest.

    The end-of-document token `eod_id` is appended to every document, so null or empty text encodes to that
    token alone. A shard is flushed once it reaches `shard_tokens` tokens; documents are never split. A symbol
    pair becomes a rule if it occurs at least `min_count` times in its shard. With five or more occurrences, a
    rule saves more space than it takes.

    Rows with a duplicate `doc_id` are all written, ordered by text. Rows with a null `doc_id` can't be ordered
    and are dropped. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    n_partitions = choose_num_partitions(
        spark, total_text_bytes(texts), TEXT_BYTES_PER_TASK
    )
    sorted_docs = texts.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = load_tokenizer(tokenizer_path)
        n_terminals = max(tokenizer.n_ids, eod_id + 1)
        encoded = (
            (batch, *tokenizer.encode(batch["text"]))
            for batch in split_batches(batches)
        )
        for shard_no, (task_id, doc_ids, token_ids, offsets) in enumerate(
            _group_into_shards(encoded, eod_id, shard_tokens)
        ):
            filename = (
                f"tokens-{task_id:07d}-{shard_no:04d}-{uuid.uuid4().hex[:12]}.arrays"
            )
            stats = _write_shard(
                f"{folder}/{filename}",
                doc_ids,
                token_ids,
                offsets,
                n_terminals,
                min_count,
            )
            yield {
                key: [value]
                for key, value in {
                    "task": task_id,
                    "number": shard_no,
                    "file": filename,
                    **stats,
                }.items()
            }

    with_task_id = sorted_docs.withColumn("task", F.spark_partition_id())
    shards = staged(
        map_partitions(
            with_task_id, write_partition, f"task int, number int, {_SHARD_SCHEMA}"
        )
    )
    with_slice_no = shards.withColumn("slice_no", F.expr(f"task DIV {TASKS_PER_SLICE}"))
    with_running_totals = running_totals_by_slice(
        with_slice_no, [], "slice_no", ["task", "number"], ["n_tokens"]
    )
    manifest = with_running_totals.selectExpr(
        *shards.columns[2:], "n_tokens_through - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest.parquet")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest.parquet"
    )


def read_token_shards(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids` for each stored document.

    If `as_bytes` is set, `token_ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder).select("file", "start")
    repartitioned = manifest.repartition(
        choose_num_partitions(spark, manifest.count(), SHARDS_PER_TASK)
    )
    schema = (
        f"doc_id long, start long, n_tokens long, token_ids {token_ids_type(as_bytes)}"
    )
    return map_partitions(
        repartitioned, partial(_read_shards, folder=folder, as_bytes=as_bytes), schema
    )


def _group_into_shards(
    encoded_batches: Iterator[tuple], eod_id: int, shard_tokens: int
) -> Iterator[tuple]:
    """Regroup encoded batches into shards, yielding `(task_id, doc_ids, token_ids, offsets)` for each."""
    chunks, n_tokens = [], 0

    def flush_shard() -> tuple:
        doc_ids, token_ids, lengths = map(np.concatenate, zip(*chunks))
        chunks.clear()
        return task_id, doc_ids, token_ids, lengths_to_offsets(lengths)

    for batch, token_ids, offsets in encoded_batches:
        task_id, doc_ids = batch["task"][0].as_py(), batch["doc_id"].to_numpy().copy()
        token_ids = np.insert(token_ids.astype(np.uint32), offsets[1:], eod_id)
        offsets = offsets + np.arange(len(offsets))
        start_doc = 0
        while start_doc < len(doc_ids):
            stop_doc = min(
                np.searchsorted(offsets, offsets[start_doc] + shard_tokens - n_tokens),
                len(doc_ids),
            )
            boundaries = offsets[start_doc : stop_doc + 1]
            chunks.append(
                (
                    doc_ids[start_doc:stop_doc],
                    token_ids[boundaries[0] : boundaries[-1]],
                    np.diff(boundaries),
                )
            )
            n_tokens = n_tokens + boundaries[-1] - boundaries[0]
            start_doc = stop_doc
            if n_tokens >= shard_tokens:
                n_tokens = 0
                yield flush_shard()
    if chunks:
        yield flush_shard()


def _write_shard(
    path: str,
    doc_ids: np.ndarray,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    n_terminals: int,
    min_count: int,
) -> dict:
    n_free_symbols = 2**16 - 1 - n_terminals
    max_rules = n_free_symbols if n_free_symbols >= MIN_RULES else WIDE_RULES
    grammar, symbols, symbol_offsets = compress(
        token_ids, offsets, n_terminals, max_rules, min_count
    )
    arrays = {
        "n_terminals": np.array([n_terminals]),
        "rules": grammar.rules,
        "rule_lengths": grammar.rule_lengths,
        "symbols": symbols,
        "doc_ids": doc_ids,
        "symbol_offsets": symbol_offsets,
        "token_offsets": offsets,
    }
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": len(token_ids),
        "n_rules": len(grammar.rules),
        "n_bytes": write_arrays(path, arrays),
    }


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[dict]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        shard = TokenShard(f"{folder}/{manifest_entry['file']}")
        boundaries = run_offsets(shard.token_offsets[1:] // TOKENS_PER_READ)
        for start_doc, stop_doc in zip(boundaries, boundaries[1:]):
            token_ids, offsets = shard.documents(start_doc, stop_doc)
            yield {
                "doc_id": shard.doc_ids[start_doc:stop_doc],
                "start": manifest_entry["start"]
                + shard.token_offsets[start_doc:stop_doc],
                "n_tokens": np.diff(offsets),
                "token_ids": build_token_ids_column(token_ids, offsets, as_bytes),
            }
