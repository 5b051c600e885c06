import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from staycourse.llm.warc import list_archives, read_warc, resolve_revisits, write_warc
from staycourse.sources.tables import create_small_table
from tests.llm.support import generate_text
from tests.support import collect_records

COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}


def make_warc_member(payload, level=6):
    """Return a synthetic gzipped WARC record that mimics third-party tool output."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def test_large_duplicate_payloads_use_max_page_id_as_response_record(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(1, 400_000)
    embedded_header = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, large),
        (5, large),
        (3, large),
        (3, large),
        (None, large),
        (6, small),
        (7, small),
    ]
    pages += [(8, None), (9, ""), (10, huge), (11, embedded_header)]
    urls = [None, "http://example.org/ü\r\nWARC-Type: x", *["http://example.org/"] * 9]
    pages_df = create_small_table(
        spark,
        [(page_id, url, html) for url, (page_id, html) in zip(urls, pages)],
        COLUMNS,
    )
    archives_df = write_warc(
        pages_df.selectExpr("*", "1 AS digest", "2 AS original"),
        str(tmp_path),
        max_file_bytes=1000,
    )

    records_df = read_warc(archives_df, split_bytes=50_000)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        record_fields = ("revisit", 5) if page_id in (1, 3) else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    assert Counter(map(tuple, resolve_revisits(records_df).collect())) == Counter(
        build_expected_row(*page) for page in pages
    )
    for row in collect_records(records_df):
        payload = (dict(pages)[row["page_id"]] or "").encode()
        assert row["payload"] == (payload if row["record_type"] == "response" else b"")
        assert (
            f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
            in row["header"]
        )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID: <urn:uuid:") == len(pages)


@pytest.mark.parametrize("split_bytes", [61, 4099, 10**7])
def test_reads_each_record_once_for_any_split_size_despite_false_boundaries(
    spark, tmp_path, split_bytes
):
    # Stored uncompressed, these payloads embed gzip magic bytes and nested records that look like record boundaries.
    false_boundaries = [
        b"\x1f\x8b\x08\x00" * 50,
        make_warc_member(b"nested") * 5,
        gzip.compress(b"not a record"),
    ]
    payloads = [
        b"",
        *false_boundaries,
        random.Random(1).randbytes(70_000),
        *(b"%d" % i for i in range(12)),
        *false_boundaries,
    ]
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join(make_warc_member(payload, level=0) for payload in payloads)
    )
    actual = collect_records(
        read_warc(list_archives(spark, str(tmp_path)), split_bytes)
    )
    assert [
        row["payload"] for row in sorted(actual, key=lambda row: row["offset"])
    ] == payloads


@pytest.mark.parametrize(
    "kept", [slice(0, -3), slice(1, None)], ids=["cut short", "broken start"]
)
def test_corrupt_archive_raises_error(spark, tmp_path, kept):
    # The middle record is corrupted on purpose.
    (tmp_path / "damaged.warc.gz").write_bytes(
        make_warc_member(b"a") * 3
        + make_warc_member(b"b")[kept]
        + make_warc_member(b"c") * 3
    )
    with pytest.raises(PythonException, match="DamagedArchiveError"):
        read_warc(list_archives(spark, str(tmp_path)), split_bytes=100).collect()


def test_handles_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    empty_df = create_small_table(spark, [], COLUMNS)
    assert resolve_revisits(read_warc(write_warc(empty_df, str(tmp_path)))).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(empty_df, str(tmp_path))
