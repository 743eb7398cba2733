"""Removal of passages that stand in an earlier document already.

A suffix array of the whole corpus would hold one entry for every byte. Here
it is sampled and split: every window of ``WINDOW`` bytes has an anchor, the
run of ``GRAM`` bytes with the smallest hash in it, and equal windows have
equal anchors in the same place. So it is enough to sort the suffixes that
start at anchors, each with the bytes of the windows around it, and suffixes
with different anchors never need to meet.

Documents are dealt into chunks of a few megabytes. A first exchange of
anchor hashes finds the anchors that several chunks share; only their
suffixes go on, one for all equal ones of a chunk. The tasks that receive
them sort them, take the common prefixes of neighbours, and read the tree of
common-prefix intervals level by level. The members of an interval are told
apart by how far they agree to the left as well. Each group that remains has
all occurrences of one repeated window; those outside its first document go.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.buffers import joined, mixed, packed_words, runs, words_at

WINDOW = 50
GRAM = 20
STARTS = WINDOW - GRAM + 1

CHUNK_BYTES = 4 << 20

_BLOCK = 1 << 16
_PLACE = np.uint64(0x1FFFF)
_M1, _M2, _M3 = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_LAST = np.iinfo(np.int64).max


def _gram_hashes(first: np.ndarray, second: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of runs of ``GRAM`` bytes from the words 0, 8 and 12 bytes into them."""
    h = first * _M1
    h ^= h >> np.uint64(29)
    h += second
    h *= _M2
    h ^= h >> np.uint64(32)
    h += last
    h *= _M3
    h ^= h >> np.uint64(32)
    return h


class Chunk:
    """The texts of a chunk in one array, ordered by id; rows without id last."""

    def __init__(self, table: pa.Table):
        ids = table.column("doc_id").fill_null(_LAST).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        texts = table.column("text").take(pa.array(self.order)).combine_chunks()
        self.data, self.starts, self.ends = joined(texts, b"\0")

    def suffixes(self) -> None:
        """Find every anchor: the first window that has it, the number of
        such windows, its place and its hash."""
        size = len(self.data)
        steps = np.zeros(size + 1, np.int8)
        long = self.ends - self.starts >= WINDOW
        steps[self.starts[long]] = 1
        steps[self.ends[long] - WINDOW + 1] -= 1
        inside = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
        found = [np.zeros((3, 0), np.int64)]
        for at in range(0, size, _BLOCK):
            windows = np.flatnonzero(inside[at : at + _BLOCK])
            if not len(windows):
                continue
            part = self.data[at : at + _BLOCK + WINDOW + 12]
            words = packed_words(np.concatenate([part, np.zeros(WINDOW + 12, np.uint8)]))
            least = _gram_hashes(words[:-12], words[8:-4], words[12:])
            least = (least & ~_PLACE) | np.arange(len(least), dtype=np.uint64)
            for step in (1, 2, 4, 8, STARTS - 16):
                least = np.minimum(least[:-step], least[step:])
            anchors = (least[windows] & _PLACE).astype(np.int64)
            new = np.flatnonzero(np.diff(anchors, prepend=-1))
            found.append(np.stack([windows[new] + at, np.diff(new, append=len(windows)), anchors[new] + at]))
        self.first, self.count, self.anchor = np.concatenate(found, axis=1)
        words = words_at(self.data)
        # Anchors have small hashes; scrambled, they spread evenly over the buckets.
        self.hash = mixed(_gram_hashes(*(words[self.anchor + k] for k in (0, 8, 12)))) >> np.uint64(24)
        self.doc = np.searchsorted(self.ends, self.first, "right")

    def hash_places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.unique(self.hash, return_index=True, return_inverse=True)


def _cuts(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted 40-bit hashes fall into, and where each begins (and the end)."""
    bucket = (hashes * np.uint64(buckets)) >> np.uint64(40)
    new = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    return bucket[new].astype(np.int64), np.append(new, len(hashes))


def _anchor_hashes(table: pa.Table, buckets: int) -> pa.Table:
    chunk = Chunk(table)
    chunk.suffixes()
    hashes = np.unique(chunk.hash)
    bucket, cuts = _cuts(hashes, buckets)
    octets = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5])
    parts = [octets[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"chunk": pa.array([table.column("chunk")[0].as_py()] * len(parts), pa.int64()), "bucket": bucket, "hashes": pa.array(parts, pa.binary())})


def _shared_hashes(table: pa.Table) -> pa.Table:
    """For each chunk, which of its hashes another chunk has too, as bits."""
    parts = table.column("hashes").to_pylist()
    octets = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 5)
    hashes = np.zeros((len(octets), 8), np.uint8)
    hashes[:, :5] = octets
    hashes = hashes.view("<u8").ravel()
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    shared = np.zeros(len(hashes), bool)
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    ends = np.cumsum([len(p) // 5 for p in parts])[:-1]
    bits = [np.packbits(x).tobytes() for x in np.split(shared, ends)]
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "shared": pa.array(bits, pa.binary())})


_SUFFIXES = "chunk long, bucket long, local boolean, docs binary, places binary, sizes binary, bytes binary"


def _shared_suffixes(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """Send each different suffix of a shared anchor to its bucket, for the
    first document of the chunk that has it. A ``local`` row notes what the
    chunk knows by itself: windows of its later documents that are repeated
    for sure, and places of the first document that repeat another of it."""
    if not table.num_rows:
        return pa.table({})
    chunk = Chunk(table)
    chunk.suffixes()
    hashes, first, inverse = chunk.hash_places()
    bucket, cuts = _cuts(hashes, buckets)
    shared = np.zeros(len(hashes), bool)
    answers = dict(zip(replies.column("bucket").to_pylist(), replies.column("shared").to_pylist(), strict=True))
    for b, start, end in zip(bucket.tolist(), cuts[:-1], cuts[1:], strict=True):
        shared[start:end] = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=end - start)
    np.logical_or.at(shared, inverse, chunk.doc != chunk.doc[first][inverse])

    rows = np.flatnonzero(shared[inverse])
    begin, count, anchor = chunk.first[rows], chunk.count[rows], chunk.anchor[rows]
    end, words = begin + count + WINDOW - 1, words_at(chunk.data)
    same = count.astype(np.uint64) * _M1 + (anchor - begin).astype(np.uint64)
    for at in (*(begin + 8 * k for k in range(WINDOW // 8)), *(end - 8 * k for k in range(4, 0, -1))):
        same = (same ^ (same >> np.uint64(32))) * _M2 + words[at]
    same = (same ^ (same >> np.uint64(29))) * _M3
    _, lead, group = np.unique(same, return_index=True, return_inverse=True)
    doc = chunk.doc[rows]
    follower = np.flatnonzero(lead[group] != np.arange(len(rows)))
    own = chunk.ids[doc[follower]] == chunk.ids[doc[lead[group[follower]]]]
    repeated, alias = follower[~own], follower[own]
    pairs = np.concatenate(
        [
            np.stack([begin[repeated], np.full(len(repeated), -1), (1 << count[repeated]) - 1], 1),
            np.stack([begin[alias], begin[lead[group[alias]]], np.zeros(len(alias), np.int64)], 1),
        ]
    )
    number = table.column("chunk")[0].as_py()
    found = [(number, number % buckets, True, b"", pairs.astype("<i4").tobytes(), b"", b"")]

    lead = lead[np.argsort(chunk.hash[rows[lead]], kind="stable")]
    bucket, cuts = _cuts(chunk.hash[rows[lead]], buckets)
    for b, lo, hi in zip(bucket.tolist(), cuts[:-1], cuts[1:], strict=True):
        part = lead[lo:hi]
        sizes = end[part] - begin[part]
        at = np.arange(sizes.sum()) + np.repeat(begin[part] - np.cumsum(sizes) + sizes, sizes)
        found.append(
            (
                number,
                b,
                False,
                chunk.ids[doc[part]].astype("<i8").tobytes(),
                begin[part].astype("<i4").tobytes(),
                np.stack([count[part], anchor[part] - begin[part]], 1).astype(np.uint8).tobytes(),
                chunk.data[at].tobytes(),
            )
        )
    types = (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    names = [field.split()[0] for field in _SUFFIXES.split(", ")]
    return pa.table([pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)], names)


def repeated_windows(text: np.ndarray, begin: np.ndarray, count: np.ndarray, ahead: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each sampled suffix, the windows that a smaller document has too.

    Suffix ``i`` starts ``ahead[i]`` bytes behind ``begin[i]``, from where
    ``count[i]`` windows follow each other; bit ``j`` of the result stands for
    the window ``j`` bytes behind ``begin[i]``.
    """
    padded = np.concatenate([np.zeros(STARTS, np.uint8), text, np.zeros(WINDOW + 8, np.uint8)])
    anchor = begin + ahead + STARTS
    right = padded[anchor[:, None] + np.arange(56)]
    right[:, WINDOW:] = 0
    order = np.lexsort(right.view(">u8").T[::-1])
    right, anchor, ahead, count, docs = right[order], anchor[order], ahead[order], count[order], docs[order]
    differs = right[1:] != right[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), WINDOW)

    found, left = np.zeros(len(docs), np.uint64), np.zeros(len(docs), np.uint64)
    for back in range(STARTS):
        if back:
            left = (left + padded[anchor - back] + np.uint64(1)) * _M1
            left ^= left >> np.uint64(31)
        # Intervals of suffixes with a common prefix that completes the window.
        inside = common >= WINDOW - back
        repeated = np.append(inside, False) | np.insert(inside, 0, False)
        rows = np.flatnonzero(repeated & (ahead >= back) & (ahead - back < count))
        if not len(rows):
            continue
        interval = np.insert(np.cumsum(~inside), 0, 0)[rows]
        group = (left[rows] + interval.astype(np.uint64) * _M2) * _M3
        by_group = np.argsort(group)
        new = np.diff(group[by_group], prepend=group[by_group[0]] + np.uint64(1)) != 0
        earliest = np.minimum.reduceat(docs[rows[by_group]], np.flatnonzero(new))[np.cumsum(new) - 1]
        later = rows[by_group[docs[rows[by_group]] > earliest]]
        found[later] |= np.uint64(1) << (ahead[later] - back).astype(np.uint64)
    out = np.empty_like(found)
    out[order] = found
    return out


def _judged_suffixes(table: pa.Table) -> pa.Table:
    """Per chunk, the windows to remove: places of suffixes and their bits."""
    local = table.filter(table.column("local"))
    sent = table.filter(pa.compute.invert(table.column("local")))
    chunks, found = local.column("chunk").to_pylist(), local.column("places").to_pylist()
    if sent.num_rows:
        column = lambda name, kind: np.frombuffer(b"".join(sent.column(name).to_pylist()), kind)
        count, ahead = column("sizes", np.uint8).reshape(-1, 2).T.astype(np.int64)
        size = count + WINDOW - 1
        bits = repeated_windows(column("bytes", np.uint8), np.cumsum(size) - size, count, ahead, column("docs", "<i8"))
        rows = np.stack([column("places", "<i4"), np.full(len(bits), -1), bits.astype(np.int64)], 1).astype("<i4")
        ends = np.cumsum([len(p) // 4 for p in sent.column("places").to_pylist()])[:-1]
        for number, part in zip(sent.column("chunk").to_pylist(), np.split(rows, ends), strict=True):
            part = part[part[:, 2] != 0]
            if len(part):
                chunks.append(number)
                found.append(part.tobytes())
    return pa.table({"chunk": pa.array(chunks, pa.int64()), "windows": pa.array(found, pa.binary())})


def _without_repeats(table: pa.Table, replies: pa.Table, whole_characters: bool) -> pa.Table:
    if not table.num_rows:
        return pa.table({})
    chunk = Chunk(table)
    windows = np.frombuffer(b"".join(replies.column("windows").to_pylist()), "<i4").reshape(-1, 3).astype(np.int64)
    bits = np.zeros(len(chunk.data), np.int32)
    alias = windows[:, 1] >= 0
    bits[windows[~alias, 0]] = windows[~alias, 2]
    bits[windows[alias, 0]] = bits[windows[alias, 1]]
    at = np.flatnonzero(bits)
    steps = np.zeros(len(chunk.data) + 1, np.int32)
    for j in range(STARTS):
        start = at[(bits[at] >> j) & 1 == 1] + j
        steps[start] += 1
        steps[start + WINDOW] -= 1
    removed = np.cumsum(steps[:-1], dtype=np.int32) > 0
    if whole_characters:
        lead = np.flatnonzero((chunk.data & 0xC0) != 0x80)
        if len(lead):
            removed = np.repeat(np.logical_and.reduceat(removed, lead), np.diff(lead, append=len(removed)))
    start, end = runs(removed)
    doc = np.searchsorted(chunk.ends, start, "right")
    spans = np.searchsorted(doc, np.arange(len(chunk.ids) + 1)).astype(np.int32)
    kept = ~removed
    kept[chunk.ends] = False
    sizes = np.add.reduceat(kept, chunk.starts, dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    texts = pa.Array.from_buffers(pa.large_binary(), len(chunk.ids), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chunk.data[kept])])
    pair = pa.StructArray.from_arrays([pa.array(start - chunk.starts[doc]), pa.array(end - chunk.starts[doc])], ["start", "end"])
    return pa.table(
        {
            "row": table.column("row").take(pa.array(chunk.order)),
            "n_bytes": chunk.ends - chunk.starts,
            "removed": pa.ListArray.from_arrays(pa.array(spans), pair),
            "kept": texts.cast(pa.binary()),
        }
    )


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Remove from every text each byte that lies in a string of ``WINDOW``
    bytes which starts in a document with a smaller id too.

    Texts are UTF-8 bytes, and strings are judged on the input, so overlaps
    count. Returns ``row`` (a struct of all other columns), ``n_bytes``,
    ``removed`` (maximal removed spans, in bytes) and ``kept`` (what is left,
    as bytes). With ``whole_characters``, a character of which some byte
    stays is kept whole, so that ``kept`` is valid text.

    Null and empty texts have no bytes; rows without id count as later than
    all others; rows that share an id leave each other alone.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(total / CHUNK_BYTES))
    others = [F.col(c) for c in docs.columns if c != text]
    rows = docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(chunks)).alias("chunk"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
        F.struct(*others).alias("row"),
    )
    dealt = rows.groupBy("chunk")
    hashes = dealt.applyInArrow(lambda t: _anchor_hashes(t, chunks), "chunk long, bucket long, hashes binary")
    shared = hashes.groupBy("bucket").applyInArrow(_shared_hashes, "chunk long, bucket long, shared binary")
    suffixes = dealt.cogroup(shared.groupBy("chunk")).applyInArrow(lambda t, r: _shared_suffixes(t, r, chunks), _SUFFIXES)
    judged = suffixes.groupBy("bucket").applyInArrow(_judged_suffixes, "chunk long, windows binary")
    kind = rows.schema["row"].dataType.simpleString()
    return dealt.cogroup(judged.groupBy("chunk")).applyInArrow(
        lambda t, r: _without_repeats(t, r, whole_characters),
        f"row {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
