import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staycourse.llm import tokenizer
from staycourse.llm.arrays import lengths_to_offsets
from staycourse.llm.chunked_bpe import Chunks, SharedChunks, decoder, encode_documents
from staycourse.llm.grammar import compress
from staycourse.llm.queries import bpe_roundtrip, token_shard_roundtrip
from staycourse.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_by_key, collect_records, read_stored_rows

# Synthetic fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    " \n ",
    " ",
    "\x1c",
    "e",
    "́",
    "'s",
    "'",
    "ll",
    "1",
    "!",
    "Σ",
    "İ",
    "ᄒ",
    "ᅡ",
]
TEXT_FRAGMENTS += [
    "😀",
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
    "a" * 40,
    " word",
    " Word.",
]


def generate_edge_case_texts(n_texts):
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(300)))
        for _ in range(n_texts)
    ]


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def as_lists(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_word_cache_overflow_does_not_change_token_ids(word_bpe, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenizer, "CACHED_IDS", 3000)
    cached_tokenizer = tokenizer.load_tokenizer.__wrapped__(word_bpe)
    texts = [*generate_edge_case_texts(60), None, generate_text(1, 3000)]
    actual = [
        ids
        for start in range(0, 62, 2)
        for ids in as_lists(
            *cached_tokenizer.encode(pa.array(texts[start : start + 2]))
        )
    ]
    assert actual == reference_token_ids(word_bpe, texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x330), max_size=6)
        | st.text("aZéİſ.,!'s", max_size=6)
    )
)
def test_latin_word_encoding_matches_hf_tokenizer(word_bpe, words):
    cached_tokenizer = tokenizer.load_tokenizer(word_bpe)
    text = " ".join(words)
    assert as_lists(*cached_tokenizer.encode(pa.array([text]))) == [
        cached_tokenizer.library.encode(text, add_special_tokens=False).ids
    ]


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 3000)
    chunks = Chunks(
        pa.array([passage, "", f"{generate_text(2, 37)} {passage} {generate_text(3)}"]),
        mean_bytes=256,
    )
    standalone, embedded = (
        set(chunks.fingerprints()[0][chunks.rows == row]) for row in (0, 2)
    )
    assert len(standalone) > 30 and len(standalone - embedded) <= 3


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
@pytest.mark.parametrize("mean_bytes", [24, 200])
def test_encoding_across_chunk_boundaries_matches_hf_tokenizer(
    spark, request, name, mean_bytes
):
    path, texts = request.getfixturevalue(name), generate_edge_case_texts(150)
    texts += [f"{first}{second}" for first, second in zip(texts, texts[1:40])] + [
        "",
        " ",
        "x" * 999,
        generate_text(5, 2000),
    ]
    shared_chunks = SharedChunks.build(
        documents(spark, enumerate(texts)), path, mean_bytes
    )
    assert shared_chunks.n_chunks > 20
    assert as_lists(*shared_chunks.encode(pa.array(texts))) == reference_token_ids(
        path, texts
    )
    assert as_lists(*shared_chunks.encode(pa.array(["", None]))) == [[], []]


def test_shared_chunks_are_encoded_once(spark, word_bpe):
    text = generate_text(1, 2000)
    shared_chunks = SharedChunks.build(
        documents(spark, dict.fromkeys(range(50), text) | {99: generate_text(2)}),
        word_bpe,
    )
    n_chunks = len(Chunks(pa.array([text]), shared_chunks.mean_bytes).starts)
    assert (shared_chunks.n_chunks, shared_chunks.n_occurrences) == (
        n_chunks,
        50 * n_chunks,
    )


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
def test_edge_case_encoding_and_decoding_match_hf_tokenizer(request, odd_docs, name):
    path = request.getfixturevalue(name)
    rows = collect_records(odd_docs)
    hf_tokenizer = Tokenizer.from_file(path)
    encoded_df = encode_documents(odd_docs, path, with_decoded=True)
    actual = collect_records(
        encoded_df.withColumn("again", decoder(path)(encoded_df.token_ids))
    )
    assert all(
        row["again"] == row["decoded"] and row["n_tokens"] == len(row["token_ids"])
        for row in actual
    )
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (row["doc_id"], tuple(ids), hf_tokenizer.decode(ids, skip_special_tokens=False))
        for row, ids in zip(
            rows, reference_token_ids(path, [row["text"] for row in rows])
        )
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=60), min_size=1, max_size=5
    ),
    st.sampled_from([3, 70_000]),
)
def test_grammar_compression_round_trips(docs, n_terminals):
    grammar, symbols, offsets = compress(
        np.concatenate(docs),
        lengths_to_offsets(list(map(len, docs))),
        n_terminals,
        40,
        2,
    )
    assert [
        grammar.expand(doc_symbols)[0].tolist()
        for doc_symbols in np.split(symbols, offsets[1:-1])
    ] == docs


def test_most_frequent_pair_becomes_first_rule_and_rules_nest():
    ids = np.array([5, 6, 7] * 64 + [5, 6])
    grammar, symbols, _ = compress(ids, np.array([0, len(ids)]), 10, 100, 2)
    assert grammar.rules[:2].tolist() == [[5, 6], [7, 10]] and grammar.rule_lengths[
        :3
    ].tolist() == [2, 3, 6]
    assert len(symbols) < len(ids) / 20


def test_shards_store_edge_case_rows_in_order_and_support_random_access(
    spark, odd_docs, word_bpe, tmp_path
):
    docs = odd_docs.unionByName(
        documents(spark, {i: generate_text(i % 9, 300) for i in range(100, 200)}), True
    )
    manifest = collect_records(
        write_token_shards(docs, str(tmp_path), word_bpe, 1, shard_tokens=4000).orderBy(
            "start"
        )
    )
    rows = sorted(
        collect_records(docs.dropna(subset="doc_id")), key=lambda row: row["doc_id"]
    )
    expected = [
        [*ids, 1]
        for ids in reference_token_ids(word_bpe, [row["text"] for row in rows])
    ]

    stored = collect_records(read_token_shards(spark, str(tmp_path)).orderBy("start"))

    assert [(row["doc_id"], row["token_ids"]) for row in stored] == list(
        zip((r["doc_id"] for r in rows), expected)
    )
    assert [row["start"] for row in stored] == [0, *accumulate(map(len, expected[:-1]))]
    token_stream = np.concatenate(expected)
    rng = random.Random(1)
    assert len(manifest) > 8 and sum(
        entry["n_bytes"] for entry in manifest
    ) < 1.5 * len(token_stream)
    for entry in manifest:
        shard, expected_ids = (
            TokenShard(f"{tmp_path}/{entry['file']}"),
            token_stream[entry["start"] :][: entry["n_tokens"]],
        )
        for start in [
            0,
            len(expected_ids),
            *(rng.randrange(len(expected_ids)) for _ in range(5)),
        ]:
            for length in (0, 1, 700):
                np.testing.assert_array_equal(
                    shard.tokens(start, start + length),
                    expected_ids[start : start + length],
                )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path), word_bpe, 1)


def test_handles_empty_input(spark, no_docs, word_bpe, tmp_path):
    assert encode_documents(no_docs, word_bpe).isEmpty()
    assert write_token_shards(no_docs, str(tmp_path), word_bpe, 1).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()


def test_checksums_match_reference_on_sample_tables(spark, small_dir, word_bpe):
    rows = sorted(
        read_stored_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    hf_tokenizer = Tokenizer.from_file(word_bpe)
    start = 0
    encoded = collect_by_key(
        bpe_roundtrip(spark, small_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    stored = collect_by_key(
        token_shard_roundtrip(spark, small_dir),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert len(encoded) == len(stored) == len(rows)
    for row, ids in zip(
        rows, reference_token_ids(word_bpe, [row["text"] for row in rows])
    ):
        contents = (
            np.array(ids, "<u4").tobytes(),
            hf_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert encoded[row["doc_id"]] == (
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )
        assert stored[row["doc_id"]] == (
            start,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 1], "<u4")),
        )
        start += len(ids) + 1
