"""Near-duplicate embeddings, by a join on subspaces.

Unit vectors with a cosine of at least ``c`` are at most ``sqrt(2 - 2c)``
apart. If a rotated vector is split into ``BLOCKS`` blocks, at least one
block of such a pair has no more than its share of the squared distance. So
each block is joined by range on its own: vectors go to the grid cells near
them in a few of the block's dimensions, and a cell compares its vectors in
the whole block. A two-byte sketch of all dimensions settles nearly all pairs;
those too close to the limit are verified with the vectors themselves.

A cell returns how many links each vector has and only as many of the links as
connect its groups, since the pairs of a large group grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.components import connected_components
from textbayes.llm.tables import saved

BLOCKS = 8
CELL = 0.5
STEP = 1 / 32767

# Vectors that a cell should hold about, which sets how many dimensions the grid has.
CELL_VECTORS = 4000

# Rows and columns that a cell compares at a time, so that the distances stay in a core's cache.
TILE = 512

# Vectors that one task compares with each other.
DENSE = 20_000


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)


def _sketches(vectors: np.ndarray) -> np.ndarray:
    """Randomly rotated unit vectors in steps of ``STEP``."""
    rotation, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((vectors.shape[1],) * 2))
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return np.rint((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation / STEP).astype(np.int16)


class _Ranges:
    """Distances that pairs of sketches may have, rounding included."""

    def __init__(self, size: int, min_cosine: float, grid: int):
        self.bounds = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
        self.grid = grid
        most = sqrt(max(0.0, 2 - 2 * min_cosine))
        # Pairs within the first distance are links, and those beyond the second are none.
        self.sure, self.whole = most - 1e-6 - sqrt(size) * STEP, most + 1e-6 + sqrt(size) * STEP
        share = (most + 1e-6) * sqrt(1 / (len(self.bounds) - 1))
        self.block = [share + sqrt(b - a) * STEP for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True)]

    def parts(self) -> Iterator[tuple[int, slice, slice, float]]:
        for k, (a, b) in enumerate(zip(self.bounds[:-1], self.bounds[1:], strict=True)):
            yield k, slice(a, b), slice(a, min(b, a + self.grid)), self.block[k]


def _intervals(values: np.ndarray) -> np.ndarray:
    return np.floor(values / CELL).astype(np.int64)


def _cells(intervals: np.ndarray) -> np.ndarray:
    """A number for each combination of grid intervals."""
    return ((intervals + 8) << (4 * np.arange(intervals.shape[1]))).sum(axis=1)


class _Forest:
    """As few links as connect what all links given to it connect."""

    def __init__(self, size: int):
        self.root, self.links = np.arange(size), []

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        while True:
            apart = self.root[x] != self.root[y]
            x, y = x[apart], y[apart]
            if not len(x):
                return
            # Each root joins one smaller root, so no circle can arise.
            upper, first = np.unique(np.maximum(self.root[x], self.root[y]), return_index=True)
            joined = np.arange(len(self.root))
            joined[upper] = np.minimum(self.root[x[first]], self.root[y[first]])
            while (joined[joined] != joined).any():
                joined = joined[joined]
            self.root = joined[self.root]
            self.links.append((x[first], y[first]))


def _candidates(sketches: np.ndarray, first: int, block: int, cell: int, ranges: _Ranges) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of a cell that are near in ``block`` and on the whole, and whether they are surely
    links. If ``first`` isn't 0, only pairs of one of the ``first`` vectors with one of the others.

    A pair is left to the first block that finds it and the cell of its midpoint.
    """
    points = sketches.astype(np.float32) * np.float32(STEP)
    parts = list(ranges.parts())
    _, own, grid, reach = parts[block]
    mine = points[:, own]
    half, one = (mine**2).sum(axis=1, keepdims=True) / 2, np.ones((len(mine), 1), np.float32)
    # One product gives half the squared distance.
    left, right = np.hstack([-mine, half, one]), np.ascontiguousarray(np.hstack([mine, one, half]).T)
    limit = np.float32(reach**2 / 2 + 1e-5)
    for at in range(0, first or len(mine), TILE):
        stop = min(at + TILE, first or len(mine))
        for to in range(first or at, len(mine), TILE):
            gap = left[at:stop] @ right[:, to : to + TILE]
            a, b = np.divmod(np.flatnonzero(gap <= limit), gap.shape[1])
            a, b = a + at, b + to
            a, b = a[b > a], b[b > a]
            some = max(1, (1 << 21) // sketches.shape[1])
            for cut in range(0, len(a), some):
                x, y = a[cut : cut + some], b[cut : cut + some]
                # Whole numbers, so that all blocks agree on which of them finds a pair.
                apart = (sketches[x].astype(np.int64) - sketches[y]) ** 2
                whole = apart.sum(axis=1) * STEP**2
                keep = (whole <= ranges.whole**2) & (apart[:, own].sum(axis=1) * STEP**2 <= reach**2)
                for _, earlier, _, most in parts[:block]:
                    keep &= apart[:, earlier].sum(axis=1) * STEP**2 > most**2
                x, y, whole = x[keep], y[keep], whole[keep]
                middle = (sketches[x][:, grid].astype(np.float64) + sketches[y][:, grid]) * (STEP / 2)
                here = _cells(_intervals(middle)) == cell
                yield x[here], y[here], (whole[here] <= ranges.sure**2) & (ranges.sure > 0)


def near_links(vectors: DataFrame, min_cosine: float, dense: int = DENSE) -> DataFrame:
    """``a``, ``b`` and ``links`` for ``vectors`` (distinct ``id``, ``embedding`` as finite,
    non-zero doubles, and ``copies``, how many rows a vector stands for).

    Rows with ``b`` are pairs of at least ``min_cosine``, enough of them to connect all that are
    linked. Rows without it say that ``a`` has links to so many rows. The rows of a large group of
    near vectors so grow with its size, not with its pairs. Vectors of different lengths aren't
    compared. A cell of more than ``dense`` vectors is compared by several tasks.
    """
    count = vectors.count()
    grid = min(8, max(1, ceil(log(max(count, 1) / CELL_VECTORS) / log(2.3)))) if count > CELL_VECTORS else 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, lists = batch.column("id"), batch.column("copies"), batch.column("embedding")
            sizes, flat = pa.compute.list_value_length(lists).to_numpy(), lists.flatten().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                sketches = _sketches(flat[offsets[rows, None] + np.arange(size)])
                points = sketches * STEP
                octets = pa.array([s.tobytes() for s in sketches], pa.binary())
                for block, _, own, reach in _Ranges(size, min_cosine, grid).parts():
                    low, high = _intervals(points[:, own] - reach / 2 - 1e-6), _intervals(points[:, own] + reach / 2 + 1e-6)
                    for step in product(*(range(n + 1) for n in (high - low).max(axis=0).tolist())):
                        valid = np.flatnonzero((low + step <= high).all(axis=1))
                        if len(valid):
                            same = pa.array(np.full(len(valid), size)), pa.array(np.full(len(valid), block))
                            own_rows = [c.take(pa.array(rows[valid])) for c in (ids, copies)]
                            yield pa.record_batch(
                                [*same, pa.array(_cells(low[valid] + step)), *own_rows, octets.take(pa.array(valid))],
                                ["size", "block", "cell", "id", "copies", "sketch"],
                            )

    def compare(table: pa.Table) -> pa.Table:
        size, block, cell, one, other = (table.column(c)[0].as_py() for c in ("size", "block", "cell", "one", "other"))
        first = 0
        if one != other:
            table = table.sort_by("part")
            first = pa.compute.sum(pa.compute.equal(table.column("part"), one)).as_py()
            if first in (0, len(table)):
                table = table.slice(0, 0)
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.int16).reshape(-1, size)
        links, forest, unsure = np.zeros(len(ids), np.int64), _Forest(len(ids)), []
        for x, y, sure in _candidates(sketches, first, block, cell, _Ranges(size, min_cosine, grid)):
            unsure.append((x[~sure], y[~sure]))
            x, y = x[sure], y[sure]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            forest.add(x, y)
        linked = np.flatnonzero(links)
        counted = pa.table({"a": ids[linked], "b": pa.nulls(len(linked), pa.int64()), "links": links[linked]})
        pairs = []
        for found, known in ((forest.links, 0), (unsure, None)):
            x, y = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found, strict=True) if found else ((), ())))
            pairs.append(pa.table({"a": ids[x], "b": ids[y], "links": pa.array([known] * len(x), pa.int64())}))
        return pa.concat_tables([counted, *pairs])

    place = ["size", "block", "cell"]
    dealt = vectors.mapInArrow(deal, "size long, block long, cell long, id long, copies long, sketch binary")
    # A dense cell's vectors are dealt into parts, and each task compares two of them.
    parts = F.ceil(F.count(F.lit(1)) / F.lit(dense)).alias("parts")
    crowded = dealt.groupBy(*place).agg(parts).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    split = dealt.join(crowded, place, "left").withColumn("part", F.pmod(F.xxhash64("id"), parts))
    tasks = split.withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        *place, F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "part", "id", "copies", "sketch"
    )
    found = saved(tasks.groupBy(*place, "one", "other").applyInArrow(compare, "a long, b long, links long"), "embedding-links")

    # Pairs too close to the limit for their sketches are verified with the vectors themselves.
    normed = vectors.select("id", "embedding", "copies", F.sqrt(_dot("embedding", "embedding")).alias("norm"))
    left, right = (normed.select(*(F.col(c).alias(f"{c}_{k}") for c in normed.columns)).withColumnRenamed(f"id_{k}", k) for k in "ab")
    cosine = _dot("embedding_a", "embedding_b") / (F.col("norm_a") * F.col("norm_b"))
    unsure = found.filter("b IS NOT NULL AND links IS NULL").select("a", "b")
    verified = unsure.join(left, "a").join(right, "b").filter(cosine >= min_cosine)
    none = F.lit(None).cast("long")
    rows = F.array(
        F.struct(F.col("a"), F.col("b"), F.lit(0).cast("long").alias("links")),
        F.struct(F.col("a"), none.alias("b"), F.col("copies_b").alias("links")),
        F.struct(F.col("b").alias("a"), none.alias("b"), F.col("copies_a").alias("links")),
    )
    return found.filter("links IS NOT NULL").unionByName(verified.select(F.inline(rows)))


def embedding_groups(
    vectors: DataFrame, min_cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding", dense: int = DENSE
) -> DataFrame:
    """For each row: ``vec_id``, ``n_links`` (other rows with a cosine of at
    least ``min_cosine``), ``component_id`` (smallest id that links reach, its
    own included) and ``kept`` (whether that is its own).

    Equal vectors are compared once for all. A vector that is null, empty, zero, or
    holds a null or non-finite component links with nothing. Repeated rows
    count as rows of their own; a null id stays null and its row links nothing.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    usable = F.coalesce(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    sound = rows.filter(usable)
    distinct = saved(sound.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "embeddings")
    links = saved(near_links(distinct, min_cosine, dense), "embedding-pairs")
    others = links.filter("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("others"))
    groups = connected_components(links.filter("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "id")
    known = distinct.join(others, "id", "left").join(groups, "id", "left")
    linked = sound.join(known, "embedding").select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
