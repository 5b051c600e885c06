import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.llm.arrays import compress_sorted_keys, row_sums, unpack_sorted
from staycourse.llm.components import connected_components
from staycourse.llm.runtime import split_batches
from staycourse.llm.storage import map_arrays, new_file, write_arrays
from staycourse.llm.words import Words
from staycourse.sources.tables import create_small_table
from tests.llm.support import reference_connected_components
from tests.support import collect_by_key

TEXTS = st.lists(
    st.none() | st.text("aAbé😀.\x00 \n\x0b", max_size=90), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.between_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert list(words.counts) == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


def test_normalized_words_ignore_unicode_case_and_punctuation():
    words = Words.normalized(pa.array(["«Élan» — “STRAßE”, x。y", "élan straße x y"]))
    assert list(words.hashes[:4]) == list(words.hashes[4:])


def test_shingles_do_not_cross_document_boundaries():
    hashes, offsets = Words.normalized(
        pa.array(["a b", "c a b c", "", "a b", "a b c"])
    ).shingles(3, keep_short=True)
    assert list(offsets) == [0, 1, 3, 3, 4, 5]
    assert hashes[0] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes)) == 3


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_sorted_key_compression_round_trips(keys):
    assert unpack_sorted(
        compress_sorted_keys(np.array(sorted(keys), np.uint64))
    ).tolist() == sorted(keys)


def test_empty_rows_sum_to_zero():
    assert list(row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3]))) == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_splits_batches_by_size_without_losing_rows():
    texts = pa.array(["x" * 100] * 50 + ["y" * 5000, None])
    batches = list(split_batches([texts, texts[:0]], max_bytes=1000))
    assert (
        pa.concat_arrays(batches).equals(texts)
        and 0 < min(map(len, batches)) <= max(map(len, batches)) <= 7
    )


def test_array_files_round_trip_as_read_only_views(tmp_path):
    arrays = {
        "odd": np.arange(3, dtype=np.uint8),
        "matrix": np.eye(2),
        "none": np.empty((0, 2), np.uint16),
    }
    write_arrays(f"file:{tmp_path}/new/file", arrays)
    for name, mapped in map_arrays(f"{tmp_path}/new/file").items():
        np.testing.assert_array_equal(mapped, arrays[name], strict=True)
        assert not mapped.flags.writeable


def test_interrupted_write_leaves_no_file_at_target_path(tmp_path):
    with pytest.raises(InterruptedError), new_file(f"{tmp_path}/shard") as output:
        output.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 800)),
        (-5, 2**62),
        (900, 900),
    ]
    edges_df = create_small_table(
        spark, [*edges, (3, None)], {"a": "bigint", "b": "bigint"}
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_by_key(connected_components(edges_df), "a", "b") == {
        a: b for a, b in expected.items() if a != b
    }
