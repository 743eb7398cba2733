"""Benchmark passages inside training documents, found by winnowing.

A passage shared by a document and a benchmark item holds runs of ``GRAM``
words. Both sides keep the run with the smallest hash of every sliding
window, so any shared passage of a full window has a kept run in common.
Kept runs that match are extended word by word to the passage's bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textbayes.llm.buffers import byte_class, byte_slices, joined, lower_ascii, runs, span_hashes, word_hashes

GRAM = 4

# Benchmark text that is sent to every task at once. A larger benchmark is
# handled in several passes over the documents, each with one part of it.
BLOCK_BYTES = 16 << 20

_WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Words:
    """Hashed words of many texts in one array, with a gap before each text."""

    def __init__(self, texts: pa.Array, gap: int):
        data, _, ends = joined(texts, b" ")
        data = lower_ascii(data)
        begin, end = runs(_WORD[data])
        text = np.searchsorted(ends, begin, "right")
        self.counts = np.bincount(text, minlength=len(texts))
        self.text = np.concatenate([np.repeat(np.arange(len(texts)), self.counts + 1), [len(texts)]])
        self.first = np.cumsum(self.counts + 1) - self.counts
        self.hashes = np.full(len(self.text), gap, np.uint64)
        self.hashes[np.arange(len(begin)) + text + 1] = word_hashes(data, begin, end)

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each place; ``_NONE`` where a gap intervenes."""
        at = np.arange(max(0, len(self.hashes) - size))
        found = np.full(len(self.hashes), _NONE)
        found[at] = span_hashes(self.hashes, at, at + size)
        gaps = np.append(self.first - 1, len(self.hashes) - 1)
        for back in range(size):
            found[np.maximum(gaps - back, 0)] = _NONE
        return found


def _sliding(values: np.ndarray, size: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` over ``size`` values from each place on."""
    out, reach = values, 1
    while reach < size:
        step = min(reach, size - reach)
        out = pick(out, np.append(out[step:], np.full(min(step, len(out)), fill)))
        reach += step
    return out


def kept_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that are smallest in some window."""
    grams, span = words.grams(GRAM), window - GRAM + 1
    least = _sliding(grams, span, np.minimum, _NONE)
    covering = _sliding(least[::-1], span, np.maximum, np.uint64(0))[::-1]
    at = np.flatnonzero((covering == grams) & (grams != _NONE))
    return at, grams[at]


def _pairs(mine: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs of equal values; ``theirs`` is sorted."""
    low, high = np.searchsorted(theirs, mine), np.searchsorted(theirs, mine, "right")
    n = high - low
    left = np.repeat(np.arange(len(mine)), n)
    return left, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[left]


class Benchmark:
    """The kept runs of a part of the benchmark, ready for lookups."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items.column("item_id").to_numpy(zero_copy_only=False)
        self.window = window
        self.words = Words(items.column("text").combine_chunks(), gap=1)
        at, hashes = kept_runs(self.words, window)
        order = np.argsort(hashes)
        self.at, self.hashes = at[order], hashes[order]
        counts = self.words.counts
        self.short = []
        for size in np.unique(counts[(counts > 0) & (counts < window)]):
            item = np.flatnonzero(counts == size)
            whole = self.words.grams(int(size))[self.words.first[item]]
            order = np.argsort(whole)
            self.short.append((int(size), whole[order], item[order]))

    def hits(self, texts: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and item of every run of words that is part of a match."""
        at, hashes = kept_runs(texts, self.window)
        mine, theirs = _pairs(hashes, self.hashes)
        a, b = at[mine], self.at[theirs]
        reach = [np.zeros(len(a), np.int64), np.full(len(a), GRAM)]
        for side, step in ((0, -1), (1, 1)):
            going = np.arange(len(a))
            for _ in range(self.window - GRAM):
                place = -reach[0][going] - 1 if side == 0 else reach[1][going]
                same = texts.hashes[a[going] + place] == self.words.hashes[b[going] + place]
                going = going[same]
                reach[side][going] += 1
        whole = reach[0] + reach[1] >= self.window
        found = [(a[whole] - reach[0][whole], a[whole] + reach[1][whole], self.words.text[b[whole]])]
        for size, hashes, item in self.short:
            mine, theirs = _pairs(texts.grams(size), hashes)
            found.append((mine, mine + size, item[theirs]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _scan(batches: Iterator[pa.RecordBatch], items: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    benchmark = Benchmark(items, window)
    for part in byte_slices(batches, "text"):
        words = Words(part.column("text"), gap=0)
        start, end, item = benchmark.hits(words)
        places, names = part.column("hit_words").to_pylist(), part.column("items").to_pylist()
        text = words.text[start]
        order = np.argsort(text, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(text[order])) + 1):
            if len(rows):
                t = text[rows[0]]
                covered = {w for k in rows for w in range(start[k], end[k])}
                places[t] = sorted({*places[t], *(int(w - words.first[t]) for w in covered)})
                names[t] = sorted({*names[t], *(int(i) for i in benchmark.ids[np.unique(item[rows])])})
        yield pa.record_batch(
            [
                part.column("row"),
                part.column("text"),
                pa.array(words.counts, pa.int64()),
                pa.array(places, pa.list_(pa.int64())),
                pa.array(names, pa.list_(pa.int64())),
            ],
            ["row", "text", "n_words", "hit_words", "items"],
        )


def _with_hits(docs: DataFrame, benchmark: DataFrame, window: int, text: str) -> DataFrame:
    if window <= GRAM:
        raise ValueError(f"windows need more than {GRAM} words")
    items = benchmark.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BLOCK_BYTES)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(text).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hit_words"),
        F.array().cast("array<long>").alias("items"),
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        sent = docs.sparkSession.sparkContext.broadcast(part)
        rows = rows.mapInArrow(lambda batches, sent=sent: _scan(batches, sent.value, window), schema)
    return rows


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``hit_words`` (places of
    the words inside any run of ``window`` words that a benchmark item has
    too) and ``items`` (ids of those items, ascending).

    Words are runs of ASCII letters and digits and all non-ASCII characters,
    compared in ASCII lower case. An item shorter than a window counts when it occurs
    whole; an item without words or id never does. Null and empty texts have no words. Repeated rows are
    judged each for itself, repeated items count once by id.
    """
    return _with_hits(docs, benchmark, window, text).select(
        F.col("row").getField(doc_id).alias("doc_id"), "n_words", "hit_words", "items"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no run of ``window`` words with the
    benchmark, with all their columns."""
    return _with_hits(docs, benchmark, window, text).filter(F.size("hit_words") == 0).select("row.*")
