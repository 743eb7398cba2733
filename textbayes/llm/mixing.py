"""Mixing sources of text to target weights.

The words of each source follow each other in a fixed pseudorandom order of its documents
and are cut into blocks of one length. The mix is a row of slots for blocks, dealt out to output
shards of one size:

1. Each source gets as many slots as its target takes.
2. Each shard draws how many of its slots go to each source, from a multinomial distribution by
   the slots that the sources still have. So the shards differ by chance, and all together they meet the
   targets. Groups of shards are drawn first, and then the shards of each group in a task.
3. A source's slots go through its blocks in a pseudorandom order, another one each time it is through with them.
4. Slots and blocks are joined by source and block number.

All draws follow from the seed and the numbers of sources and shards, and the order of documents from
their contents, so a repeated run gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textbayes.llm.buffers import mixed
from textbayes.llm.tables import saved

# Parts of a source whose documents are numbered in one task each.
PARTS = 1 << 14
# Sources that have weights of their own; their list is kept in memory.
MAX_SOURCES = 100_000
# A small source is cut into this many blocks at least, so that its target can be met.
LEAST_BLOCKS = 1000
GROUPS = 1000

WORD = r"[^\x20\x09-\x0D]+"

_SLOTS = "shard long, slot long, source_number long, block long"


def targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Each source's share of all words by weight, but at most ``most`` times its
    size. What a source can't take goes to the others by weight."""
    out, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    while free:
        unit = (sum(sizes) - sum(out)) / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else weights[i] * unit
        free = [i for i in free if i not in full] if full else []
    return out


def drawn(rng: np.random.Generator, slots: np.ndarray, rooms: Sequence[int]) -> Iterator[np.ndarray]:
    """For each room, how many of its slots go to each source. All rooms
    together use up ``slots``."""
    left = slots.copy()
    for room in rooms:
        mine = np.zeros_like(left)
        while mine.sum() < room:
            rest = left - mine
            mine += np.minimum(rng.multinomial(room - mine.sum(), rest / rest.sum()), rest)
        left -= mine
        yield mine


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of the numbers below ``size`` takes each of ``numbers``."""
    half = np.uint64(max(1, (size.bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, going = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(going):
        left, right = out[going] >> half, out[going] & mask
        for turn in range(4):
            key = mixed(np.array([seed * 4 + turn], np.uint64))
            left, right = right, left ^ (mixed(right + key) & mask)
        out[going] = left << half | right
        # What falls outside takes another step, which comes back inside in the end.
        going = going[out[going] >= size]
    return out.astype(np.int64)


def _fill(groups: Iterator[pa.RecordBatch], blocks: np.ndarray, shard_slots: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The slots of all shards of some groups, each with a block."""
    for group in (row for batch in groups for row in batch.to_pylist()):
        slots, at = np.array(group["slots"]), np.array(group["before"])
        rooms = [shard_slots] * (slots.sum() // shard_slots) + [slots.sum() % shard_slots]
        for shard, mine in enumerate(drawn(np.random.default_rng([seed, 1, group["first_shard"]]), slots, rooms), group["first_shard"]):
            source, block = np.repeat(np.arange(len(mine)), mine), [np.empty(0, np.int64)]
            for i in np.flatnonzero(mine).tolist():
                number = np.arange(at[i], at[i] + mine[i])
                for turn in np.unique(number // blocks[i]).tolist():
                    inside = number[number // blocks[i] == turn] % blocks[i]
                    block.append(permuted(inside, int(blocks[i]), seed + 1_000_003 * i + turn))
            at += mine
            place = np.random.default_rng([seed, 2, shard]).permutation(len(source))
            yield pa.record_batch([pa.array(np.full(len(source), shard)), pa.array(place), pa.array(source), pa.array(np.concatenate(block))], ["shard", "slot", "source_number", "block"])


def _slots(spark: SparkSession, slots: np.ndarray, blocks: np.ndarray, shard_slots: int, seed: int) -> DataFrame:
    """(shard, slot, source_number, block) for all slots of the mix."""
    shards = -(-int(slots.sum()) // shard_slots)
    each = -(-shards // GROUPS) * shard_slots
    rooms = [min(each, int(slots.sum()) - first) for first in range(0, int(slots.sum()), each or 1)]
    rows, before = [], np.zeros_like(slots)
    for i, mine in enumerate(drawn(np.random.default_rng([seed, 0]), slots, rooms)):
        rows.append((i * each // shard_slots, mine.tolist(), before.tolist()))
        before = before + mine
    groups = spark.createDataFrame(rows, "first_shard long, slots array<long>, before array<long>")
    return groups.mapInArrow(lambda batches: _fill(batches, blocks, shard_slots, seed), _SLOTS)


def block_text(text: Column, start: Column, n_words: Column) -> Column:
    """The words of a text that a slot takes, with single spaces between them."""
    return F.array_join(F.slice(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0), start.cast("int") + 1, n_words.cast("int")), " ")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3,
    block_words: int = 1024,
    shard_slots: int = 4096,
    seed: int = 0,
    text: str = "text",
    source: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The mix as parts of documents: a row has ``n_words`` words of a document from
    word ``start`` on, and stands in slot ``slot`` of output shard ``shard``.

    ``weights`` are those of the sources in code-point order, a null source last; a
    shorter list repeats. All sources together give as many words as there are, none
    of them more than ``most`` times its own. Parts that aren't taken have one row with a
    null ``shard``, so that every document has a row. Documents without words
    have one with 0 words.

    ``row`` has the document's columns named in ``keep`` (all by default), ``number`` tells documents apart even
    if they are equal, ``size`` is the document's number of words, ``source_size`` and ``target`` are those of its source. A null
    text has no words, repeated rows count again, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    hashed = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    order = F.xxhash64(F.lit(seed), *hashed)
    sized = docs.select(
        F.struct(*(docs.columns if keep is None else keep)).alias("row"),
        F.col(source).cast("string").alias("source"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.pmod(order, F.lit(PARTS)).alias("part"),
        order.alias("order"),
        F.hash(*hashed).alias("tie"),
    )
    parts = saved(sized.groupBy("source", "part").agg(F.sum("size").alias("words")), "source-parts")
    found = parts.groupBy("source").agg(F.sum("words").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [float(weights[i % len(weights)]) for i in range(len(sizes))], most)
    blocks = np.array([max(-(-size // block_words), min(size, LEAST_BLOCKS), 1) for size in sizes], np.int64)
    slots = np.array([round(t * int(n) / size) if size else 0 for t, n, size in zip(wanted, blocks, sizes, strict=True)], np.int64)

    # Blocks of a source differ by a word at most: the first ``longer`` ones have one more than ``length``.
    table = [(i, r["source"], r["size"], wanted[i], r["size"] // int(blocks[i]), r["size"] % int(blocks[i])) for i, r in enumerate(found)]
    sources = F.broadcast(
        spark.createDataFrame(table, "source_number long, name string, source_size long, target double, length long, longer long")
    )
    upto = Window.partitionBy("source_number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    named = F.col("source").eqNullSafe(F.col("name"))
    offsets = parts.join(sources, named).select("source_number", "part", F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_number", "part").orderBy("order", "tie")
    start = F.col("offset") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sized.join(sources, named).join(offsets, ["source_number", "part"]).select("*", F.row_number().over(within).alias("place"), start.alias("first"))

    edge = "longer * (length + 1)"
    block_of = lambda p: F.expr(f"if({p} < {edge}, ({p}) div (length + 1), longer + ({p} - {edge}) div greatest(length, 1))")
    begin = lambda b: F.col(b) * F.col("length") + F.least(b, "longer")
    # A document without words stands at a block of its own, which no slot takes.
    cut = F.when(F.col("size") > 0, F.sequence(block_of("first"), block_of("first + size - 1"))).otherwise(F.array(-F.col("place")))
    pieces = placed.withColumn("block", F.explode(cut)).withColumn("next", F.col("block") + 1)
    low, high = F.greatest("first", begin("block")), F.least(F.col("first") + F.col("size"), begin("next"))
    has_words = F.col("size") > 0
    pieces = pieces.select(
        "row",
        F.struct("source_number", "part", "place").alias("number"),
        "size",
        "source_size",
        "target",
        F.when(has_words, low - F.col("first")).otherwise(0).alias("start"),
        F.when(has_words, high - low).otherwise(0).alias("n_words"),
        "source_number",
        "block",
    )
    return pieces.join(_slots(spark, slots, blocks, shard_slots, seed), ["source_number", "block"], "left").select(
        "shard", "slot", "row", "number", "size", "source_size", "target", "start", "n_words"
    )
