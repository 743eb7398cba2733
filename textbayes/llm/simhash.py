"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most ``2 * r`` bits apart have a common variant that differs
from each of them in at most ``r`` bits. So every fingerprint emits all its
variants within ``r`` bits, and those that share a variant are linked. The
variants are dealt out by their leading bits: a fingerprint is sent once to
each group of variants that it reaches, and lists the variants themselves
inside the task, so the shuffle carries tens of rows for a fingerprint
instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.buffers import byte_class, byte_slices, joined, lower_ascii, runs, xxh64
from textbayes.llm.components import connected_components
from textbayes.llm.tables import saved

BITS = 64

# Variants that one task lists at a time, on average.
GROUP_VARIANTS = 1 << 22

# A group of variants reached by more fingerprints than this is split by
# further bits.
GROUP_FINGERPRINTS = 200_000

_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))

# Each bit of a byte in a byte of its own, so that up to 255 hashes add up
# without a carry.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each consecutive group of ``counts`` hashes, the bits set in more
    than half of them; zero for an empty group."""
    blocks = (counts + 254) // 255
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = np.cumsum(counts) - counts
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    cuts = np.repeat(starts, blocks) + 255 * within
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    for octet in range(8):
        sums = np.add.reduceat(_SPREAD[octets[:, octet]], cuts).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(sums, first[full], axis=0, dtype=np.int64)
        bits = np.packbits(2 * totals > counts[full, None], axis=1, bitorder="little")[:, 0]
        out[full] |= bits.astype(np.uint64) << np.uint64(8 * octet)
    return out


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash of each text: XXH64 (seed 42) of every run of
    ``shingle_words`` words, ASCII lower-cased and joined by single spaces,
    repeats included. A shorter text is one shingle; one without words has
    fingerprint zero."""
    data, starts, ends = joined(texts)
    space = _SPACE[data]
    if len(space):
        kept = ~space
        kept[1:] |= ~space[:-1]
        data = np.where(space, np.uint8(0x20), lower_ascii(data))[kept]
        moved = np.concatenate([[0], np.cumsum(kept)])
        starts, ends = moved[starts], moved[ends]
    begin, end = runs(data != 0x20)
    low, high = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    words = high - low
    counts = np.where(words, np.maximum(words - shingle_words + 1, 1), 0)
    first = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.minimum(first + shingle_words, np.repeat(high, counts)) - 1
    return majority_bits(xxh64(data, begin[first], end[last], 42), counts)


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            found = fingerprints_of(part.column("text"), shingle_words).view(np.int64)
            yield pa.record_batch([part.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def _flips(bits: int, most: int) -> list[int]:
    """Every mask of at most ``most`` ones among ``bits`` bits."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` nodes over links a-b."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            break
    return label


def _linked(values: np.ndarray, used: np.ndarray, fixed: int, radius: int) -> np.ndarray:
    """Component of each fingerprint among those that share a variant.
    ``used`` flips are spent on the ``fixed`` leading bits, which are the
    variants' own by now."""
    variants, owners = [], []
    for spent in range(radius + 1):
        rows = np.flatnonzero(used == spent)
        if len(rows):
            masks = np.array(_flips(BITS - fixed, radius - spent), np.uint64)
            variants.append((values[rows, None] ^ masks).ravel())
            owners.append(np.repeat(rows.astype(np.int32), len(masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variants)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.arange(len(values))
    at = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
    hit = np.flatnonzero(shared[at] == variants)
    at, owners = at[hit], owners[hit]
    centre = np.full(len(shared), len(values), np.int64)
    np.minimum.at(centre, at, owners)
    return local_components(len(values), owners.astype(np.int64), centre[at])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints of ``prints`` (columns
    ``id`` and ``fingerprint``, both without repeats) which chains of steps
    of at most ``max_bits`` bits connect.

    Fingerprints that share a variant are no further apart than twice the
    variants' radius, so all of them link to one of their number: a group of
    copies gives as many links as it has members, not pairs.
    """
    if max_bits % 2:
        raise ValueError("the largest distance must be even: each side flips half of it")
    radius = max_bits // 2
    each = sum(comb(BITS, n) for n in range(radius + 1))
    fixed = max(4, (prints.count() * each // GROUP_VARIANTS).bit_length())

    def split(rows: DataFrame, bits: int) -> DataFrame:
        """Deal rows out by the next ``bits`` bits of the variants they reach."""
        masks = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(m.bit_count()).alias("n")) for m in _flips(bits, radius)])
        leading = F.shiftrightunsigned("rest", BITS - bits)
        return (
            rows.withColumn("flip", F.explode(masks))
            .filter(F.col("used") + F.col("flip.n") <= radius)
            .select(
                "id",
                "fingerprint",
                F.shiftleft("rest", bits).alias("rest"),
                (F.col("used") + F.col("flip.n")).alias("used"),
                (F.col("fixed") + bits).alias("fixed"),
                F.xxhash64("group", leading.bitwiseXOR(F.col("flip.mask"))).alias("group"),
            )
        )

    def scan(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        ids, rest = ids[order], table.column("rest").to_numpy()[order].view(np.uint64)
        done = table.column("fixed")[0].as_py()
        label = _linked(rest >> np.uint64(done), table.column("used").to_numpy()[order], done, radius)
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    start = prints.select(
        "id", "fingerprint", F.col("fingerprint").alias("rest"), F.lit(0).alias("used"), F.lit(0).alias("fixed"), F.lit(0).cast("long").alias("group")
    )
    rows = split(start, fixed)
    links = None
    while True:
        crowded = (
            rows.groupBy("group").count().filter(F.col("count") > GROUP_FINGERPRINTS) if fixed <= BITS - 8 else None
        )
        crowded = saved(crowded, "simhash-crowded") if crowded is not None else None
        more = crowded is not None and not crowded.isEmpty()
        now = rows.join(crowded, "group", "left_anti") if more else rows
        found = now.groupBy("group").applyInArrow(scan, "a long, b long")
        links = found if links is None else links.unionByName(found)
        if not more:
            return links
        rows, fixed = saved(split(rows.join(crowded, "group", "left_semi"), 4), "simhash-split"), fixed + 4


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``: the smallest id that links of at most ``max_bits``
    differing bits reach, its own included.

    Null and empty texts have fingerprint zero and link like any other;
    equal fingerprints always link; repeated rows give repeated results, and
    a null id stays null. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words, doc_id, text), "simhash-fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).filter("id IS NOT NULL"), "simhash-distinct")
    found = connected_components(near_links(distinct, max_bits))
    classes = distinct.join(found, distinct.id == found.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
