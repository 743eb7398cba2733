"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Two tokens are linked where their byte
ranges overlap, and places where tokens of both end cut a text into groups.
How many documents link a pair of ids shows which tokens stand for each other.

1. Texts are encoded once; their ids are saved in the shared folder.
2. All different pairs get a number each from a minimal perfect hash.
3. Every task counts documents in a dense vector indexed by these numbers. The
   vectors are summed as a tree.
4. The saved ids are aligned again, and each link looks its count up.

The hash and counts are sent to the tasks. If there are more than
``max_pairs`` pairs, links meet their counts in a join instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from textbayes.llm.buffers import byte_slices
from textbayes.llm.pair_index import PairIndex, build_index
from textbayes.llm.tables import saved
from textbayes.llm.tokens import byte_of_char

# Pairs that are sent to every task, at up to 32 bytes each.
MAX_PAIRS = 8_000_000
# Runs of text whose ids a worker remembers. Beyond it the memory starts anew.
KNOWN_RUNS = 300_000
# New runs that are encoded at once; a tokenizer's results take a kilobyte each.
LEARN_RUNS = 10_000
BLOCK = 1 << 16
BRANCHES = 32

# Neither tokenizer has a token across a single space between two other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Pool:
    """Token ids of many runs of text, one run after the other."""

    def __init__(self) -> None:
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def add(self, lists: list[list[int]]) -> None:
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        new = np.fromiter(chain.from_iterable(lists), np.uint32, counts.sum())
        self.ids = np.concatenate([self.ids, new])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def take(self, runs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``runs``, and how many there are before each of ``ends``."""
        first, counts = self.starts[runs], self.starts[runs + 1] - self.starts[runs]
        upto = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(upto[-1]) + np.repeat(first - upto[:-1], counts)
        return self.ids[at], upto[ends]


class TokenizerPair:
    """A byte-level tokenizer ``a`` (a JSON file's content) and a piece
    tokenizer ``b`` (a model file's bytes), both reading a space before the text."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        chars = byte_of_char()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(chars[c] for c in name) if all(c in chars for c in name) else b"" for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)], np.int64) for x in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.runs: dict[str, int] = {}
        self.pools, self.whole = (Pool(), Pool()), np.empty(0, bool)

    def _learn(self, runs: list[str]) -> None:
        spaced = [" " + run for run in runs]
        a = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b = self.b.encode(runs, num_threads=1)
        read = [run.encode() for run in spaced]
        same = [
            run == b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y))
            for run, x, y in zip(read, a, b, strict=True)
        ]
        self.whole = np.concatenate([self.whole, np.array(same, bool)])
        self.pools[0].add(a)
        self.pools[1].add(b)
        self.runs.update(zip(runs, range(len(self.runs), len(self.runs) + len(runs)), strict=True))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer the ids of all texts, and the end of each text in them.
        Texts that a tokenizer can't give back byte for byte have no ids."""
        cut = [_CUT.split(text) if text else [] for text in texts]
        if len(self.runs) > KNOWN_RUNS:
            self._forget()
        new = list(dict.fromkeys(run for runs in cut for run in runs if run not in self.runs))
        for at in range(0, len(new), LEARN_RUNS):
            self._learn(new[at : at + LEARN_RUNS])
        number = self.runs.__getitem__
        known = [np.fromiter(map(number, runs), np.int64, len(runs)) for runs in cut]
        known = [runs if self.whole[runs].all() else runs[:0] for runs in known]
        ends = np.cumsum([len(runs) for runs in known])
        every = np.concatenate(known)
        return [pool.take(every, ends) for pool in self.pools]


_pairs: dict[int, TokenizerPair] = {}


def _tokenizers(a: str, b: bytes) -> TokenizerPair:
    """The worker's pair of tokenizers, with the runs it knows already."""
    key = hash((a, b))
    if key not in _pairs:
        # Spark has a worker for each core. Threads of their own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _pairs.clear()
        _pairs[key] = TokenizerPair(a, b)
    return _pairs[key]


def _id_type(vocabulary: np.ndarray) -> str:
    """Two bytes hold the ids of most vocabularies."""
    return "<u2" if len(vocabulary) <= 1 << 16 else "<u4"


def _id_lists(ids: np.ndarray, ends: np.ndarray, kind: str) -> pa.Array:
    """The ids of each text as bytes."""
    data = ids.astype(kind).tobytes()
    offsets = np.concatenate([[0], ends]).astype(np.int32) * np.dtype(kind).itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of such lists, and the end of each list in them."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), kind).astype(np.int64), np.cumsum([len(p) // np.dtype(kind).itemsize for p in parts])


@dataclass(frozen=True)
class Links:
    """The tokens of some texts with all their links.

    ``doc``, ``a`` and ``b`` are the text and the ids of each link. ``a_group`` and
    ``b_group`` number each token's group, counted over all texts.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    doc: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each link. Exact, as they are integers."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        ends = np.searchsorted(self.doc, np.arange(len(self.a_ends)), "right")
        return np.diff(total[ends], prepend=0)


def linked(batch: pa.RecordBatch, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """Aligns all texts of a batch at once: they follow each other in both
    tokenizers, so that byte offsets agree across texts."""
    (a_ids, a_ends), (b_ids, b_ends) = (_flat(batch.column(c), _id_type(sizes)) for c, sizes in (("a", a_sizes), ("b", b_sizes)))
    a_to, b_to = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
    # Per byte offset, whether a token of b ends there, and how many do up to it.
    b_end = np.zeros((a_to[-1] if len(a_to) else 0) + 1, bool)
    b_end[b_to] = True
    b_upto = np.cumsum(b_end, dtype=np.int32)
    first, last = b_upto[a_to - a_sizes[a_ids]], b_upto[a_to - 1]
    n = (last - first + 1).astype(np.int64)
    left = np.repeat(np.arange(len(a_ids)), n)
    right = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    shared = np.zeros(len(b_end), bool)
    shared[a_to] = b_end[a_to]
    group = np.cumsum(shared, dtype=np.int32)
    doc = np.repeat(np.arange(len(a_ends)), np.diff(a_ends, prepend=0))
    return Links(a_ids, b_ids, a_ends, b_ends, group[a_to - 1], group[b_to - 1], doc[left], a_ids[left], b_ids[right])


def _group_texts(links: Links, names: np.ndarray) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers in order."""
    n_a, n_b = len(links.a_ids), len(links.b_ids)
    # In front of a token stand all tokens of earlier groups and, for one of b, its own group's tokens of a.
    a_upto, b_upto = np.cumsum(np.bincount(links.a_group)), np.cumsum(np.bincount(links.b_group))
    a_at = np.arange(n_a) + np.append(0, b_upto)[links.a_group]
    b_at = np.arange(n_b) + a_upto[links.b_group]
    spelled = np.empty(n_a + n_b, np.int64)
    a_last, b_last = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (links.a_group, links.b_group))
    # Behind each id stands "," or, at the end of its side, "|" or ";".
    spelled[a_at], spelled[b_at] = links.a_ids * 3 + a_last, links.b_ids * 3 + 2 * b_last
    words = names[spelled]
    ends = links.a_ends + links.b_ends
    return [b"".join(words[s:e].tolist())[:-1] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return byte_slices(batches, "a", 1 << 19)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the count vectors of equal branch and block."""
    total: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for branch, block, size, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            vector = np.frombuffer(counts, f"<u{size}").astype(np.int64)
            total[branch, block] = total[branch, block] + vector if (branch, block) in total else vector
    yield _vectors(total)


def _vectors(total: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    """Count vectors as rows, with as few bytes for a count as its greatest needs."""
    sizes = [np.min_scalar_type(int(v.max())).itemsize for v in total.values()]
    counts = [v.astype(f"<u{size}").tobytes() for v, size in zip(total.values(), sizes, strict=True)]
    keys = list(total)
    return pa.record_batch(
        [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary())],
        ["branch", "block", "size", "counts"],
    )


def _document_counts(ids: DataFrame, find, index: PairIndex) -> np.ndarray:
    """How many documents link each pair of the index."""
    spark, n = ids.sparkSession, len(index.keys)
    sent = spark.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(-(-n // BLOCK) * BLOCK, np.int64)
        for batch in _slices(batches):
            links, pairs, n_pairs = find(batch)
            once = np.unique(links.doc * n_pairs + pairs) % n_pairs
            totals += np.bincount(sent.value.numbers(once.astype(np.uint64)), minlength=len(totals))
        branch = TaskContext.get().partitionId() % BRANCHES
        yield _vectors({(branch, i): part for i, part in enumerate(totals.reshape(-1, BLOCK)) if part.any()})

    schema = "branch long, block long, size long, counts binary"
    branches = ids.select("a", "b").mapInArrow(count, schema).repartition("branch", "block").mapInArrow(_summed, schema)
    blocks = branches.withColumn("branch", F.lit(0).cast("long")).repartition("block").mapInArrow(_summed, schema)
    out = np.zeros(-(-n // BLOCK) * BLOCK, np.int64)
    for row in blocks.toLocalIterator():
        out[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(row["counts"], f"<u{row['size']}")
    return out[:n]


def align_tokens(docs: DataFrame, a_file: str, b_file: str, text: str = "text", max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Per row of ``docs``, with its other columns in ``row``: ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is in the most documents
    of all pairs with that id of the first tokenizer), ``count_sum`` (over all links, the documents
    that have the pair) and ``groups``, like ``a1,a2|b1;a3|b2,b3``.

    ``a_file`` holds a byte-level tokenizer, ``b_file`` a piece tokenizer that puts
    a space before the text; the first gets one as well. Null and empty texts and those that a
    tokenizer changes have no tokens: all counts are 0 and ``groups`` is empty.
    Repeated rows count as documents of their own. An empty table gives no rows.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        spec, model = a.read(), b.read()
    files = docs.sparkSession.sparkContext.broadcast((spec, model))
    both = TokenizerPair(spec, model)
    a_sizes, b_sizes, n_b = both.a_sizes, both.b_sizes, len(both.b_sizes)
    n_pairs = len(a_sizes) * n_b

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*files.value)
        for part in byte_slices(batches, "text", 2 << 20):
            found = pair.encode(part.column("text").to_pylist())
            ids = [_id_lists(*f, _id_type(sizes)) for f, sizes in zip(found, (a_sizes, b_sizes), strict=True)]
            yield pa.record_batch([part.column("row"), *ids], ["row", "a", "b"])

    others = [c for c in docs.columns if c != text]
    row = F.struct(*others) if others else F.struct(F.lit(None).cast("string").alias("none"))
    rows = docs.select(row.alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("a", T.BinaryType()), T.StructField("b", T.BinaryType())])
    ids = saved(rows.mapInArrow(encode, schema), "aligned-ids")

    def find(batch: pa.RecordBatch) -> tuple[Links, np.ndarray, int]:
        links = linked(batch, a_sizes, b_sizes)
        return links, links.a * n_b + links.b, n_pairs

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All texts are encoded now, so the worker's tokenizers can go.
        _pairs.clear()
        seen = np.empty(0, np.int64)
        for batch in _slices(batches):
            seen = np.union1d(seen, find(batch)[1])
        yield pa.record_batch([pa.array(seen)], ["pair"])

    pairs = saved(ids.select("a", "b").mapInArrow(different, "pair long").distinct(), "aligned-pairs")
    size = pairs.count()
    if size > max_pairs:
        return _joined(ids, find, n_b)

    index = build_index(pairs, size, F.col("pair"))
    counts = _document_counts(ids, find, index)
    a_of = (index.keys // np.uint64(n_b)).astype(np.int64)
    most = np.zeros(len(a_sizes), np.int64)
    np.maximum.at(most, a_of, counts)
    sent = docs.sparkSession.sparkContext.broadcast((index, counts, counts == most[a_of]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts, best = sent.value
        for batch, links, found in _described(batches, find):
            at = index.numbers(links.a.astype(np.uint64) * np.uint64(n_b) + links.b.astype(np.uint64))
            sums = [pa.array(links.per_doc(v[at])) for v in (best, counts)]
            yield pa.record_batch([batch.column("row"), *found[:4], *sums, found[4]], [f.name for f in out.fields])

    out = T.StructType([rows.schema["row"], *(T.StructField(c, T.LongType()) for c in (*_COUNTS, "n_best", "count_sum")), T.StructField("groups", T.StringType())])
    return ids.mapInArrow(look_up, out)


def _described(batches: Iterator[pa.RecordBatch], find) -> Iterator[tuple[pa.RecordBatch, Links, list[pa.Array]]]:
    """Each slice with its links, its texts' numbers of tokens, groups and links, and their groups."""
    names = None
    for batch in _slices(batches):
        links = find(batch)[0]
        top = int(max(links.a_ids.max(initial=0), links.b_ids.max(initial=0))) + 1
        if names is None or len(names) < 3 * top:
            names = np.array([b"%d%c" % (i, end) for i in range(top) for end in b",|;"], object)
        n_a, n_b = np.diff(links.a_ends, prepend=0), np.diff(links.b_ends, prepend=0)
        groups = np.diff(np.concatenate([[0], links.a_group + 1])[links.a_ends], prepend=0)
        texts = pa.array(_group_texts(links, names), pa.binary()).cast(pa.string())
        yield batch, links, [pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(links.per_doc(np.ones(len(links.doc)))), texts]


def _joined(ids: DataFrame, find, n_b: int) -> DataFrame:
    """The same result for any number of pairs: links are joined with counts."""
    numbered = saved(ids.withColumn("number", F.monotonically_increasing_id()), "numbered-ids")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found in _described(batches, find):
            yield pa.record_batch([batch.column("row"), batch.column("number"), *found], [f.name for f in schema.fields])

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            links, pairs, n_pairs = find(batch)
            once, n = np.unique(links.doc * n_pairs + pairs, return_counts=True)
            number = batch.column("number").to_numpy()[once // n_pairs]
            yield pa.record_batch([pa.array(number), pa.array(once % n_pairs), pa.array(n)], ["number", "pair", "n"])

    fields = [ids.schema["row"], *(T.StructField(c, T.LongType()) for c in ("number", *_COUNTS)), T.StructField("groups", T.StringType())]
    schema = T.StructType(fields)
    used = numbered.select("a", "b", "number").mapInArrow(uses, "number long, pair long, n long")
    counts = saved(used.groupBy("pair").agg(F.count("*").alias("count")).withColumn("a", F.expr(f"pair div {n_b}")), "pair-counts")
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    known = counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    sums = used.join(known, "pair").groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return numbered.mapInArrow(describe, schema).join(sums, "number", "left").select(
        "row", *_COUNTS, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups"
    )
