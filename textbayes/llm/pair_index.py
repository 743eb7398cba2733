"""A minimal perfect hash over 64-bit keys: every key of a fixed set gets a
number of its own from 0 on, from about three bits a key.

Keys are dealt into buckets that are built in separate tasks. In a bucket each
key points to one bit of a level; keys that are alone on theirs keep it, the
others go on to the next, smaller level. A key's number is the number of bits
set before its own. The stored keys tell whether a key is in the set at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.buffers import mixed

BUCKET_KEYS = 1 << 16
# Bits of a level for each key that reaches it.
ROOM = 1.5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _bits(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    """The bit of a level that each key points to."""
    with np.errstate(over="ignore"):
        high = mixed(keys + _STEP * np.uint64(level + 1)) >> _HALF
    return ((high * np.uint64(sizes) if np.isscalar(sizes) else high * sizes.astype(np.uint64)) >> _HALF).astype(np.int64)


def _built(table: pa.Table) -> pa.Table:
    """One bucket: the sizes and bits of its levels, and its keys by number."""
    left = table.column("key").to_numpy().astype(np.uint64)
    sizes, levels, keys = [], [], []
    while len(left):
        size = max(64, int(ROOM * len(left)))
        at = _bits(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        kept = alone[at]
        sizes.append(size)
        levels.append(alone)
        keys.append(left[kept][np.argsort(at[kept])])
        left = left[~kept]
    return pa.table(
        {
            "bucket": table.column("bucket")[:1],
            "sizes": pa.array([sizes], pa.list_(pa.int64())),
            "bits": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
            "keys": pa.array([np.concatenate(keys).tobytes()], pa.binary()),
        }
    )


class PairIndex:
    """Numbers of a set of keys. ``keys`` lists them by number."""

    def __init__(self, buckets: list):
        depth = max((len(b["sizes"]) for b in buckets), default=0)
        self.sizes = np.zeros((len(buckets), depth), np.int64)
        self.starts = np.zeros((len(buckets), depth), np.int64)
        bits, end = [np.zeros(0, bool)], 0
        for i, b in enumerate(buckets):
            size = np.array(b["sizes"])
            self.sizes[i, : len(size)] = size
            self.starts[i, : len(size)] = end + np.cumsum(size) - size
            end += size.sum()
            bits.append(np.unpackbits(np.frombuffer(b["bits"], np.uint8), count=size.sum()).astype(bool))
        self.bits = np.concatenate(bits)
        self.rank = np.cumsum(self.bits, dtype=np.int32) - self.bits
        self.keys = np.frombuffer(b"".join(b["keys"] for b in buckets), np.uint64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for keys outside the set."""
        out = np.full(len(keys), -1, np.int64)
        if not len(self.keys):
            return out
        bucket = (keys % np.uint64(len(self.sizes))).astype(np.int64)
        left = np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            size = self.sizes[bucket[left], level]
            left, size = left[size > 0], size[size > 0]
            at = self.starts[bucket[left], level] + _bits(keys[left], level, size)
            found = self.bits[at]
            out[left[found]] = self.rank[at[found]]
            left = left[~found]
        out[self.keys[out] != keys] = -1
        return out


def build_index(keys: DataFrame, n_keys: int, key: Column) -> PairIndex:
    """The index of the different, non-negative ``key`` values of a table of
    ``n_keys`` rows. The caller bounds ``n_keys``: the index is gathered."""
    n_buckets = -(-n_keys // BUCKET_KEYS)
    if not n_keys:
        return PairIndex([])
    dealt = keys.select(key.alias("key")).withColumn("bucket", F.col("key") % n_buckets)
    built = dealt.groupBy("bucket").applyInArrow(_built, "bucket long, sizes array<long>, bits binary, keys binary")
    found = {row["bucket"]: row for row in built.toLocalIterator()}
    empty = {"sizes": [], "bits": b"", "keys": b""}
    return PairIndex([found.get(bucket, empty) for bucket in range(n_buckets)])
