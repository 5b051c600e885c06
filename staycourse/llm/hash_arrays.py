"""A sharded lookup table of any size, stored as sorted hash arrays in shared files that workers memory-map.

The high bits of a key select its shard file and a slot in that file's directory. Only the next 32 bits
are stored, so a key takes four bytes and the false positive rate is about 1 in 2**28 lookups for up to
2**36 keys. Entries are never collected or broadcast. Lookups touch many shards, so the folder should be
on a file system mounted by the executors; shards in an object store are downloaded in full.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.llm.arrays import lengths_to_offsets, run_offsets
from staycourse.llm.runtime import (
    collect_first_and_clean_shuffles,
    map_groups,
    choose_num_partitions,
)
from staycourse.llm.storage import is_local_path, map_arrays, write_arrays

KEYS_PER_SLOT = 16
MIN_SLOT_BITS = 16

Arrays = Mapping[str, np.ndarray]
ShardBuilder = Callable[[pa.Table], tuple[np.ndarray, Arrays, list[int]]]

# Memory-mapped shards use no private worker memory, but shards downloaded from an object store do.
_mapped = lru_cache(maxsize=8192)(map_arrays)
_fetched = lru_cache(maxsize=8)(map_arrays)


@dataclass(frozen=True)
class HashArrays:
    """A sharded hash table. A key's top `slot_bits` select the slot; the first `shard_bits` of those select the file.

    `edition` is a version id included in every file name, so workers never reuse a stale memory map
    from an earlier table.
    """

    folder: str
    edition: str
    shard_bits: int
    slot_bits: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, folder: str, n_keys: float, keys_per_shard: int
    ) -> "HashArrays":
        shard_bits = math.ceil(
            math.log2(choose_num_partitions(spark, n_keys, keys_per_shard))
        )
        slot_bits = math.ceil(math.log2(max(n_keys / KEYS_PER_SLOT, 1)))
        return cls(
            folder,
            uuid.uuid4().hex[:12],
            shard_bits,
            min(32, max(slot_bits, shard_bits, MIN_SLOT_BITS)),
        )

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to the high bits that this table uses as keys."""
        return hashes >> (32 - self.slot_bits)

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (32 + self.slot_bits - self.shard_bits)).astype(np.int32)

    def by_shard(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        shards = self.shards_of(sorted_keys)
        offsets = run_offsets(shards)
        return (
            (int(shards[start]), slice(start, end))
            for start, end in zip(offsets, offsets[1:])
        )

    def write(
        self, df: DataFrame, build_shard: ShardBuilder, n_counters: int = 1
    ) -> list[int]:
        """Write each shard in its own task and return the counters summed across shards.

        `build_shard` takes the rows for one `shard` value (possibly none) and returns that shard's
        distinct keys in ascending order, the arrays to store with them, and `n_counters` counters.
        """

        def write_shard(group: pa.Table) -> dict:
            keys, arrays, counters = build_shard(group.drop_null())
            directory = lengths_to_offsets(
                np.bincount(self._slots(keys), minlength=self._slots_per_shard)
            )
            index = {
                "directory": directory.astype(np.uint32),
                "hashes": keys.astype(np.uint32),
            }
            write_arrays(self._path(group["shard"][0].as_py()), index | arrays)
            return {"tallies": [counters]}

        n_shards = 2**self.shard_bits
        all_shards = df.sparkSession.range(n_shards).select(
            F.col("id").cast("int").alias("shard")
        )
        partitioned = df.unionByName(
            all_shards, allowMissingColumns=True
        ).repartitionById(n_shards, "shard")
        shard_stats = map_groups(
            partitioned, "shard", write_shard, "tallies array<long>"
        )
        return list(
            collect_first_and_clean_shuffles(
                shard_stats.agg(
                    *(F.sum(shard_stats.tallies[i]) for i in range(n_counters))
                )
            )
        )

    def find(
        self, sorted_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Arrays, np.ndarray]]:
        """For each shard, yield the input positions of matched keys, the shard's arrays and the matching entry indices."""
        open_shard = _mapped if is_local_path(self.folder) else _fetched
        for shard, key_slice in self.by_shard(sorted_keys):
            arrays = open_shard(self._path(shard))
            if not len(hashes := arrays["hashes"]):
                continue
            targets, slots = sorted_keys[key_slice].astype(np.uint32), self._slots(
                sorted_keys[key_slice]
            )
            entries, ends = (
                arrays["directory"][slots + step].astype(np.int64) for step in (0, 1)
            )
            for bit in reversed(range(int((ends - entries).max()).bit_length())):
                probes = entries + (1 << bit)
                entries = np.where(
                    (probes < ends) & (hashes.take(probes, mode="clip") <= targets),
                    probes,
                    entries,
                )
            matched = np.flatnonzero(
                (entries < ends) & (hashes.take(entries, mode="clip") == targets)
            )
            yield matched + key_slice.start, arrays, entries[matched]

    @property
    def _slots_per_shard(self) -> int:
        return 1 << (self.slot_bits - self.shard_bits)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32).view(np.int64) & (self._slots_per_shard - 1)

    def _path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}-{self.edition}.arrays"
