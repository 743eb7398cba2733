"""Packing of documents into as few training sequences as possible.

Only lengths matter for the packing, and there are no more different lengths
than a sequence has places. So the driver plans on the counts of each length,
whatever the number of documents, and tasks then give each document the
place that the plan has for its length and rank.

The plan follows linear grouping: long lengths are ordered, cut into groups
of equal cardinality and rounded up to the longest of their group. For those
few sizes a linear program finds the best mix of fillings. Actual documents
then take the places of the rounded ones, and short documents go by best fit
into the space that is left.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from bisect import bisect_left, insort
from itertools import combinations_with_replacement
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textbayes.llm.buffers import byte_slices
from textbayes.llm.tables import saved
from textbayes.llm.tokens import encoder, per_text

GROUPS = 24

# At most this many long pieces fill a sequence.
LONG_PER_SEQUENCE = 3


def best_fillings(sizes: list[int], needed: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings (indices into ``sizes``) and how often to use each, so that
    nearly all ``needed`` pieces are placed in the fewest sequences.

    A simplex over all fillings; the fractions of the optimum are rounded
    down, and what remains is left to the caller.
    """
    fillings = [
        f
        for n in range(1, LONG_PER_SEQUENCE + 1)
        for f in combinations_with_replacement(range(len(sizes)), n)
        if sum(sizes[i] for i in f) <= capacity
    ]
    table = np.zeros((len(sizes), len(fillings)))
    for column, filling in enumerate(fillings):
        np.add.at(table[:, column], list(filling), 1)
    basis = list(range(len(sizes)))
    for _ in range(50 * len(sizes)):
        square = table[:, basis]
        gain = np.linalg.solve(square.T, np.ones(len(sizes))) @ table - 1
        best = int(np.argmax(gain))
        amounts = np.maximum(np.linalg.solve(square, np.array(needed, float)), 0)
        if gain[best] < 1e-9:
            break
        step = np.linalg.solve(square, table[:, best])
        ratio = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        basis[int(np.argmin(ratio))] = best
    left, used = list(needed), []
    for column, amount in zip(basis, amounts, strict=True):
        times = min([int(amount + 1e-6), *(left[i] // fillings[column].count(i) for i in set(fillings[column]))])
        if times:
            used.append((fillings[column], times))
            for i in fillings[column]:
                left[i] -= times
    return used


class Plan:
    """Places for all pieces. A row of ``places`` says where the pieces of
    one length go, from some rank on: (length, first rank, first sequence,
    pieces in each sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int]] = []
        self.space: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.free: list[int] = []
        self.next_rank = dict.fromkeys(counts, 0)
        self.left = dict(counts)
        self._place_long()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _take(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.places.append((length, self.next_rank[length], sequence, each, offset))
        self.next_rank[length] += n
        self.left[length] -= n

    def _leave(self, space: int, sequence: int, n: int) -> None:
        """``n`` sequences from ``sequence`` on have ``space`` left."""
        if space and n:
            if not self.space[space]:
                insort(self.free, space)
            self.space[space].append((sequence, n))

    def _place_long(self) -> None:
        lengths = sorted((n for n in self.left if self.capacity // (LONG_PER_SEQUENCE + 1) < n < self.capacity), reverse=True)
        total = sum(self.left[n] for n in lengths)
        if not total:
            return
        size = ceil(total / GROUPS)
        queues: list[list[list[int]]] = []
        room = 0
        for length in lengths:
            count = self.left[length]
            while count:
                if not room:
                    queues.append([])
                    room = size
                n = min(count, room)
                queues[-1].append([length, n])
                count, room = count - n, room - n
        sizes = [queue[0][0] for queue in queues]
        for filling, times in best_fillings(sizes, [sum(n for _, n in q) for q in queues], self.capacity):
            while times:
                # As many sequences as get the same actual lengths.
                heads, n = [queues[i] for i in filling], times
                for i in set(filling):
                    same = filling.count(i)
                    while queues[i][0][1] == 0:
                        queues[i].pop(0)
                    n = min(n, max(1, queues[i][0][1] // same))
                offset = 0
                for queue in heads:
                    while queue[0][1] == 0:
                        queue.pop(0)
                    queue[0][1] -= n
                    self._take(queue[0][0], n, self.sequences, 1, offset)
                    offset += queue[0][0]
                self._leave(self.capacity - offset, self.sequences, n)
                self.sequences, times = self.sequences + n, times - n

    def _best_fit(self, length: int) -> None:
        """Fill the fullest sequences first, each with as many pieces as fit."""
        while left := self.left[length]:
            at = bisect_left(self.free, length)
            if at == len(self.free):
                n = ceil(left / (self.capacity // length))
                self._leave(self.capacity, self.sequences, n)
                self.sequences += n
                continue
            space = self.free[at]
            sequence, n = self.space[space].pop()
            if not self.space[space]:
                self.free.pop(at)
            each = space // length
            full = min(n, left // each)
            if full:
                self._take(length, full * each, sequence, each, self.capacity - space)
                self._leave(space - each * length, sequence, full)
                self._leave(space, sequence + full, n - full)
            else:
                self._take(length, left, sequence, left, self.capacity - space)
                self._leave(space - left * length, sequence, 1)
                self._leave(space, sequence + 1, n - 1)


def packed(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences hold at most
    ``capacity``, without gaps from offset 0 on, and no piece is split.

    Every row is a piece of its own, repeated rows too. ``length`` must be
    from 1 to ``capacity``. The rows are read more than once.
    """
    salts = max(1, isqrt(pieces.count()))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*pieces.columns), F.lit(salts)))
    counts = saved(salted.groupBy(F.col(length).alias("_length"), "_salt").agg(F.count("*").alias("_n")), "packing-counts")
    histogram = {r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_n")).collect()}
    if histogram and not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = pieces.sparkSession.sparkContext.broadcast(np.array(sorted(Plan(histogram, capacity).places), np.int64).reshape(-1, 5))

    before = Window.partitionBy("_length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(length, "_salt").orderBy(*pieces.columns)
    ranked = salted.withColumn("_rank", F.row_number().over(within)).join(
        bases, (F.col(length) == F.col("_length")) & (salted["_salt"] == bases["_salt"])
    )
    rows = ranked.select(
        F.struct(*[pieces[c] for c in pieces.columns]).alias("piece"),
        F.col(length).cast("long").alias("length"),
        (F.col("_before") + F.col("_rank") - 1).alias("rank"),
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, each, offsets = plan.value.T
        keys = (lengths << 48) + ranks
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (size << 48) + rank, "right") - 1
            ahead = rank - ranks[at]
            found = [sequences[at] + ahead // each[at], offsets[at] + ahead % each[at] * size]
            yield pa.record_batch([batch.column("piece"), *map(pa.array, found)], ["piece", "sequence_id", "offset"])

    kind = rows.schema["piece"].dataType.simpleString()
    return rows.mapInArrow(place, f"piece {kind}, sequence_id long, offset long").select("piece.*", "sequence_id", "offset")


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text's ids with ``end_id`` behind them, cut where they exceed
    ``capacity``: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers). A null or empty text is ``end_id`` alone."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value)
        for part in byte_slices(batches, "text", 2 << 20):
            ids, counts = encode.encode(part.column("text"))
            found = [
                (key, at // capacity, at, len(piece), zlib.crc32(piece))
                for key, own in zip(part.column("doc_id").to_pylist(), per_text(ids, counts, end_id), strict=True)
                for at in range(0, len(own), capacity)
                for piece in [own[at : at + capacity]]
            ]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of all documents and their places: see ``token_pieces`` and ``packed``."""
    return packed(saved(token_pieces(docs, tokenizer, end_id, capacity, doc_id, text), "token-pieces"), capacity)
