"""WARC 1.1 archives with one gzip member per record: a deduplicating writer and a splittable reader."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.llm.runtime import (
    BATCH_BYTES,
    split_batches,
    clean_text,
    map_partitions,
    choose_num_partitions,
)
from staycourse.llm.storage import new_file, open_file
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.sources import files
from staycourse.sources.workspace import staged

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31
READ_BYTES = 2**14
WINDOW_BYTES = 2**20
SPLIT_BYTES = 8 * 2**20

# A payload may itself be a gzipped archive, which deflate may store verbatim in blocks of up to this
# size. A longer run of consecutive gzip members must therefore belong to the outer file.
STORED_BLOCK_BYTES = 2**16

DOUBLE_CRLF = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, target_uri string, date string,
    page_id long, refers_to_id string, payload_bytes long, payload_sha1 string, payload binary, header string"""

_HEADER_FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*?)\r?$", re.MULTILINE)


class DamagedArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a valid record."""


class _GzipMember(NamedTuple):
    start: int
    end: int
    content: bytes


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    level: int = 3,
    max_file_bytes: int = 2**30,
) -> DataFrame:
    """Write `pages_df(page_id, url, html)` as WARC files to an empty `folder` and return a `(path, length)` manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    `response` and the others as `revisit` records that refer to it. Null html becomes an empty payload, and
    a null url becomes `urn:page:<id>`. Every row produces a record, even with a duplicate id. Rows with a null
    id are always responses. Other columns are ignored. Only files listed in `manifest.parquet` are valid
    output, because a failed task may leave orphan files.
    """
    spark = pages_df.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = clean_text("html").cast("binary")
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        clean_text("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    eligible_df = hashed_df.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    candidates_df = staged(eligible_df.drop("payload"))
    originals_df = candidates_df.groupBy("digest").agg(
        F.expr("max(struct(page_id, url)) AS original"), F.expr("count(*) AS n")
    )
    duplicates_df = join_by_key(
        candidates_df,
        "digest",
        DimensionTable(staged(originals_df.filter("n > 1")), "inner"),
    )
    revisits_df = staged(
        duplicates_df.filter("page_id != original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )

    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        date=warc_date,
        level=level,
        max_file_bytes=max_file_bytes,
    )
    manifest_df = map_partitions(
        hashed_df.join(revisits_df, ["page_id", "digest"], "left"),
        write_partition,
        "file string, length long",
    )
    manifest_df.write.parquet(f"{folder}/manifest.parquet")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's `path` and `length` from the manifest, falling back to a recursive `*.warc.gz` listing."""
    if files.exists(spark, f"{folder}/manifest.parquet"):
        manifest_df = spark.read.schema("file string, length long").parquet(
            f"{folder}/manifest.parquet"
        )
        return manifest_df.select(
            F.concat(F.lit(f"{folder}/"), "file").alias("path"), "length"
        )
    listing_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return listing_df.select("path", "length")


def read_warc(
    archives_df: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = True
) -> DataFrame:
    """Read all records from the files in `archives_df(path, length)` as `RECORD_SCHEMA` rows. No index is needed.

    Files are divided into splits of `split_bytes`. A task scans its split for the gzip magic bytes, starts at the
    first candidate that decodes to WARC records, and reads every record that starts inside the split, wherever
    it ends. `payload` is the HTTP body, or the whole block for a non-HTTP record, and its size and SHA-1
    are computed from the bytes read. Corrupt data raises `DamagedArchiveError`.
    """
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    )
    splits_df = archives_df.filter("length > 0").select(
        "path", "length", split_starts.alias("start")
    )
    n_partitions = choose_num_partitions(
        archives_df.sparkSession,
        archives_df.agg(F.sum("length")).first()[0] or 0,
        SPLIT_BYTES,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_file(split["path"]) as file:
                members = _GzipMemberScanner(file).owned(
                    split["start"], split["start"] + split_bytes
                )
                for first_member in members:
                    member_batch = chain(
                        [first_member], _take_until_byte_limit(members, BATCH_BYTES)
                    )
                    records = [
                        _parse_record(split["path"], member, with_payload)
                        for member in member_batch
                    ]
                    yield {
                        name: [record[name] for record in records]
                        for name in records[0]
                    }

    return map_partitions(
        splits_df.repartition(n_partitions), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return one row per page record with its resolved payload size and SHA-1, and the page a revisit `refers_to`."""
    payload_metadata = F.struct(
        F.col("payload_bytes"), F.col("payload_sha1").alias("payload_digest"), "page_id"
    ).alias("own")
    pages_df = records_df.filter("record_type IN ('response', 'revisit')")
    pages_df = staged(
        pages_df.select("record_type", "record_id", "refers_to_id", payload_metadata)
    )
    responses_df = pages_df.filter("record_type = 'response'")
    originals_df = responses_df.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max("own").alias("original")
    )
    revisits_df = join_by_key(
        pages_df.filter("record_type = 'revisit'"),
        "refers_to_id",
        DimensionTable(staged(originals_df)),
    )
    return (
        responses_df.withColumn("original", F.col("own"))
        .unionByName(revisits_df)
        .selectExpr(
            "own.page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
            "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        )
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int,
    max_file_bytes: int,
) -> Iterator[dict]:
    pages = (page for batch in split_batches(batches) for page in batch.to_pylist())
    for first_page in pages:
        file_name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with new_file(f"{folder}/{file_name}") as output:
            for page in chain([first_page], pages):
                output.write(
                    zlib.compress(_serialize_record(page, date), level, GZIP_FORMAT)
                )
                if (length := output.tell()) >= max_file_bytes:
                    break
        yield {"file": [file_name], "length": [length]}


def _serialize_record(page: dict, date: str) -> bytes:
    def build_record_id(page_ref: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([str(page_ref['page_id']), page_ref['url'], page['digest']])).urn}>"

    def build_target_uri(page_ref: dict) -> str:
        return (
            quote(page_ref["url"], safe="%/:?#[]@!$&'()*+,;=")
            or f"urn:page:{page_ref['page_id']}"
        )

    original = page["original"]
    payload = page["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += payload
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + DOUBLE_CRLF
        + block
        + DOUBLE_CRLF
    )


class _GzipMemberScanner:
    """Scans an archive for gzip members from any byte offset, using a single read buffer."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.window_start, self.window = 0, b""

    def owned(self, start: int, stop: int) -> Iterator[_GzipMember]:
        """Yield the members that start in the byte range `start:stop`.

        Validation continues past `stop` for as far as the next task reads ahead to accept a candidate. If
        corruption there makes that task skip valid records, this task fails.
        """
        position = self._first_member(start, stop) if start else 0
        if position is None:
            return
        while position < min(stop, self.size):
            member = self._member_at(position)
            position = member.end
            yield member
        self._check_sequence(position)

    def _first_member(self, position: int, stop: int) -> int | None:
        while position < min(stop, self.size):
            magic_offset = self._read(position, READ_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            position += READ_BYTES if magic_offset < 0 else magic_offset
            if magic_offset >= 0 and position < stop:
                try:
                    self._check_sequence(position)
                    return position
                except DamagedArchiveError:
                    position += 1
        return None

    def _check_sequence(self, start: int) -> None:
        position = start
        while position < min(start + STORED_BLOCK_BYTES, self.size):
            position = self._member_at(position).end

    def _member_at(self, start: int) -> _GzipMember:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        position = start
        content = bytearray()
        try:
            while (
                not decompressor.eof
                and position < self.size
                and b"WARC/".startswith(content[:5])
            ):
                chunk = self._read(position, READ_BYTES)
                content += decompressor.decompress(chunk)
                position += len(chunk)
        except zlib.error as error:
            raise DamagedArchiveError(
                f"No valid gzip member at byte {start}"
            ) from error
        if not (
            decompressor.eof
            and content.startswith(b"WARC/")
            and content.endswith(DOUBLE_CRLF)
        ):
            raise DamagedArchiveError(f"No whole WARC record at byte {start}")
        return _GzipMember(
            start, position - len(decompressor.unused_data), bytes(content)
        )

    def _read(self, position: int, length: int) -> bytes:
        if position < self.window_start or min(
            position + length, self.size
        ) > self.window_start + len(self.window):
            self.window_start = position
            self.window = self.file.read_at(
                min(WINDOW_BYTES, self.size - position), position
            )
        return self.window[
            position - self.window_start : position - self.window_start + length
        ]


def _take_until_byte_limit(
    members: Iterator[_GzipMember], remaining_bytes: int
) -> Iterator[_GzipMember]:
    while remaining_bytes > 0 and (member := next(members, None)):
        remaining_bytes -= len(member.content)
        yield member


def _parse_record(path: str, member: _GzipMember, with_payload: bool) -> dict:
    header, _, block = member.content.partition(DOUBLE_CRLF)
    header = header.decode(errors="replace")
    fields = {name.lower(): value for name, value in _HEADER_FIELD.findall(header)}
    if fields.get("content-length", "").lstrip("0") != str(
        len(block) - len(DOUBLE_CRLF)
    ).lstrip("0"):
        raise DamagedArchiveError(
            f"The member at byte {member.start} of {path} is not exactly one record"
        )
    payload = block[: -len(DOUBLE_CRLF)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(DOUBLE_CRLF)[2]
    return {
        "path": path,
        "offset": member.start,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": (
            int(page_id) if (page_id := fields.get(PAGE_ID_FIELD.lower())) else None
        ),
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
        "payload": payload if with_payload else None,
        "header": header,
    }
