"""Vectorised scanning of many texts at once, for use inside Spark tasks.

The texts of an Arrow batch are joined into one byte array, so that words,
hashes and windows of all of them come from a few NumPy passes. Batches are
cut by bytes, which bounds memory whatever the row count or text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 20

# From this length on, words are hashed one by one.
LONG_WORD = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``limit`` bytes of
    ``text``, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(text).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def joined(column: pa.Array, separator: bytes = b"\n") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by ``separator``, with the
    start and end of every text. A null counts as an empty text."""
    parts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + len(separator)) - len(separator)
    return np.frombuffer(separator.join([*parts, b""]), np.uint8), ends - sizes, ends


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for bytes within any of the inclusive spans."""
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first : last + 1] = True
    return table


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true values."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    if len(mask) and mask[0]:
        edges = np.concatenate([[0], edges])
    if len(edges) % 2:
        edges = np.concatenate([edges, [len(mask)]])
    return edges[::2], edges[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``values``; equal contents hash alike
    wherever they stand. ``values`` are bytes or 64-bit hashes of items.

    Some long, regular spans of different contents hash alike too; where that
    would matter, use :func:`word_hashes`."""
    terms = _BYTE_VALUES[values] if values.dtype == np.uint8 else values
    size = 1 << max(16, len(terms).bit_length())
    sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms * _powers(size, _BASE_INVERSE)[: len(terms)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * _powers(size, _BASE)[starts]
    return mixed(value + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def packed_words(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit word that starts at every byte, zeros behind the end."""
    padded = np.zeros((len(data) + 23) // 8 * 8, np.uint8)
    padded[: len(data)] = data
    out = np.empty(len(padded) - 8, np.uint64)
    for shift in range(8):
        lane = out[shift::8]
        lane[:] = np.frombuffer(padded, "<u8", len(lane), shift)
    return out[: len(data)]


def words_at(data: np.ndarray) -> np.ndarray:
    """A view of a byte array that has the 64-bit word from every byte on,
    for picking some of them without a copy of all; the last 7 bytes begin none."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))


_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(acc: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _rotated(acc + word * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of every span of a byte array, computed for all spans of one
    length together."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    words, seed64 = packed_words(np.concatenate([data, np.zeros(8, np.uint8)])), np.uint64(seed)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    with np.errstate(over="ignore"):
        for rows in np.split(order, cuts):
            size, at = int(lengths[rows[0]]), starts[rows]
            end = at + size
            if size >= 32:
                lanes = [np.full(len(at), s, np.uint64) for s in (seed64 + _P1 + _P2, seed64 + _P2, seed64, seed64 - _P1)]
                for _ in range(size // 32):
                    lanes = [_round(lane, words[at + 8 * k]) for k, lane in enumerate(lanes)]
                    at = at + 32
                h = _rotated(lanes[0], 1) + _rotated(lanes[1], 7) + _rotated(lanes[2], 12) + _rotated(lanes[3], 18)
                for lane in lanes:
                    h = (h ^ _round(np.zeros_like(lane), lane)) * _P1 + _P4
            else:
                h = np.full(len(at), seed64 + _P5, np.uint64)
            h = h + np.uint64(size)
            for _ in range(size % 32 // 8):
                h = _rotated(h ^ _round(np.zeros_like(h), words[at]), 27) * _P1 + _P4
                at = at + 8
            if size % 8 >= 4:
                h = _rotated(h ^ ((words[at] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
                at = at + 4
            while len(at) and at[0] < end[0]:
                h = _rotated(h ^ ((words[at] & np.uint64(0xFF)) * _P5), 11) * _P1
                at = at + 1
            h = (h ^ (h >> np.uint64(33))) * _P2
            h = (h ^ (h >> np.uint64(29))) * _P3
            out[rows] = h ^ (h >> np.uint64(32))
    return out


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of every word of a byte array, whatever the lengths of the words."""
    out, long = np.empty(len(starts), np.uint64), ends - starts >= LONG_WORD
    out[~long] = xxh64(data, starts[~long], ends[~long])
    if long.any():
        whole = memoryview(np.ascontiguousarray(data))
        out[long] = [xxhash.xxh64_intdigest(whole[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
    return out
