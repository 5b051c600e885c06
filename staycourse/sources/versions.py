"""Versioned outputs with atomic commits.

Each version is written to a new folder and becomes visible only once its commit marker exists. An
interrupted write therefore leaves the previous version intact, and replays are idempotent. A table deletes
the versions it wrote in the current run once they are superseded, so a stream's storage stays bounded.
Versions from earlier runs that precede the latest snapshot can be deleted whenever no job is running or
waiting to resume.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staycourse.functions.sql import assign
from staycourse.operators.rows import get_latest_per_key, union_all
from staycourse.sources import files

SNAPSHOT = "snapshot"
CHANGES = "changes"
CHANGES_BETWEEN_SNAPSHOTS = 16

# Only the last two pages (folders) of commit markers are listed, so batch startup does not slow down in
# long-running streams. Those two pages always include a snapshot.
MARKERS_PER_PAGE = 100

# Number of recent versions that remain readable, for replays and in-flight readers.
RETAINED_VERSIONS = 4


class Version(NamedTuple):
    number: int
    kind: str
    path: str


def list_committed_versions(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[Version]:
    """Return recent committed versions in ascending order, deduplicating retries by version number."""
    versions = {}
    for page in files.list_folder(spark, f"{folder}/_finished")[-2:]:
        for name in files.list_folder(spark, f"{folder}/_finished/{page}"):
            number, kind, _ = name.split("-")
            versions[number] = Version(int(number), kind, f"{folder}/{name}")
    return [
        version
        for version in versions.values()
        if before is None or version.number < before
    ]


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None, kind: str = SNAPSHOT
) -> Iterator[str]:
    """Yield the output path for a new version, and commit it if the block succeeds."""
    if number is None:
        number = max(
            (version.number + 1 for version in list_committed_versions(spark, folder)),
            default=0,
        )
    name = f"{number:012d}-{kind}-{uuid.uuid4().hex}"
    yield f"{folder}/{name}"
    files.write_text(spark, _commit_marker_path(f"{folder}/{name}"))


def _commit_marker_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/_finished/{int(name.partition('-')[0]) // MARKERS_PER_PAGE:010d}/{name}"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read Parquet table, stored as a snapshot plus incremental changes to keep upserts small.

    `key` is the non-null merge key used by `upsert`. If `ordered` is set, rows are sorted by the key so
    that filters on it can skip most of each file.
    """

    spark: SparkSession
    folder: str
    key: str | None = None
    ordered: bool = False
    _written: list[str] = field(default_factory=list, init=False, compare=False)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or the last one preceding `before`. Return None if there is none."""
        versions = self._since_snapshot(before)
        if not versions:
            return None
        snapshot = self.spark.read.parquet(versions[0].path)
        if len(versions) == 1:
            return snapshot
        reader = self.spark.read.schema(snapshot.schema)
        changes = union_all(
            assign(reader.parquet(path), _version=str(number))
            for number, _, path in versions[1:]
        )
        return self._overlay(
            snapshot,
            get_latest_per_key(changes, [self.key], ["_version"]).drop("_version"),
        )

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        self._write(rows, number, SNAPSHOT)

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert rows, which must be unique by key. Changes are periodically compacted into a snapshot."""
        n_versions = len(self._since_snapshot(number))
        if n_versions == 0:
            self.replace(rows, number)
        elif n_versions > CHANGES_BETWEEN_SNAPSHOTS:
            self.replace(self._overlay(self.read(number), rows), number)
        else:
            self._write(rows, number, CHANGES)

    def _write(self, rows: DataFrame, number: int | None, kind: str) -> None:
        if self.ordered:
            rows = (
                rows.orderBy(self.key)
                if kind == SNAPSHOT
                else rows.sortWithinPartitions(self.key)
            )
        with new_version(self.spark, self.folder, number, kind) as path:
            rows.write.parquet(path)
        self._written.append(path)
        oldest_retained = list_committed_versions(self.spark, self.folder)[
            -RETAINED_VERSIONS:
        ][0]
        base_snapshot = self._since_snapshot(oldest_retained.number + 1)[0]
        while (
            self._written
            and self._written[0] < f"{self.folder}/{base_snapshot.number:012d}"
        ):
            expired_path = self._written.pop(0)
            files.remove_owned_path(self.spark, _commit_marker_path(expired_path))
            files.remove_owned_path(self.spark, expired_path)

    def _since_snapshot(self, before: int | None) -> list[Version]:
        versions = list_committed_versions(self.spark, self.folder, before)
        snapshot_index = max(
            (i for i, version in enumerate(versions) if version.kind == SNAPSHOT),
            default=0,
        )
        return versions[snapshot_index:]

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            base.join(updates, self.key, "left_anti")
            .unionByName(updates)
            .select(base.columns)
        )
