"""Phrases whose words stand together more often than chance would have it.

Everything comes from stripes: a prefix of words with the counts of the words
that follow it. Tasks count stripes of their own texts, and the shuffle adds up
those of one prefix element by element. Three passes over the texts fill them:

1. the empty prefix, whose stripe has the counts of all words;
2. prefixes of one word, where both words are frequent;
3. longer prefixes, inside runs of words whose neighbours are all frequent pairs.

A phrase can't be more frequent than its parts, so nothing frequent is missed.
What is frequent is passed on as a bitmap of hashes with a fixed size. A wrong hit
there only means that a rare phrase is counted too, and left out after that.

A stripe gives the extensions of its prefix, and its greatest count tells whether the
prefix hardly ever stands without that extension.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small
from textbayes.llm.buffers import byte_class, byte_slices, joined, lower_ascii, xxh64
from textbayes.llm.tables import saved

# Bits of the bitmap of frequent phrases: 16 MB, whatever the corpus.
BITMAP_BITS = 1 << 27
BITMAP_ROW = 8 * 4096
# Words with more than this share of a corpus are common: their prefixes' stripes are
# dealt out to several tasks. There are at most 2000 of them.
COMMON = 1 / 2000
SEGMENTS = 256
SLICE_BYTES = 8 << 20

# Line ends and . , ; : ! ? end a piece; no phrase goes beyond.
_PIECE_END = byte_class((0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
_GAP = _PIECE_END | byte_class((0x20, 0x20), (0x09, 0x09))

_STRIPES = "lang string, prefix string, segment int, next string, n array<int>"


class Frequent:
    """What is known to be frequent: a bitmap of phrases, and the common words."""

    def __init__(self, bits: np.ndarray, common: list[str]):
        self.bits, self.common = bits, pa.array(common, pa.string())

    def has(self, lang: str, phrases: pa.Array) -> np.ndarray:
        at = _hashes(pc.binary_join_element_wise(pa.scalar(lang), phrases, " "), seed=42) % np.uint64(BITMAP_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _hashes(strings: pa.Array, seed: int = 0) -> np.ndarray:
    data, start, end = joined(strings, b"")
    return xxh64(data, start, end, seed)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts as numbers of different words, those words, and
    whether each directly follows the one before it."""
    data = lower_ascii(joined(texts)[0])
    gap = _GAP[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]])))
    start, end = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.Array.from_buffers(
        pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap].tobytes())]
    ).dictionary_encode()
    piece = np.append(0, np.cumsum(_PIECE_END[data]))[start]
    return words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string()), np.diff(piece, prepend=-1) == 0


def _stripes(lang: str, prefixes: pa.Array, words: pa.Array, before: np.ndarray, segment: np.ndarray, after: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows of one stripe, or one segment of a stripe, each: ``n`` uses of the word
    ``after`` behind the prefix ``before``. The words of a stripe are joined by spaces."""
    order = np.lexsort([segment, before])
    before, segment = before[order], segment[order]
    last = np.flatnonzero(np.append((before[1:] != before[:-1]) | (segment[1:] != segment[:-1]), True))
    ends = pa.array(np.append(0, last + 1), pa.int32())
    columns = [
        pa.array([lang] * len(last), pa.string()),
        prefixes.take(pa.array(before[last])),
        pa.array(segment[last], pa.int32()),
        pc.binary_join(pa.ListArray.from_arrays(ends, words.take(pa.array(after[order]))), " "),
        pa.ListArray.from_arrays(ends, pa.array(n[order], pa.int32())),
    ]
    return pa.record_batch(columns, ["lang", "prefix", "segment", "next", "n"])


def _word_stripe(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The stripe of the empty prefix. Its entry for the empty word is the number of all words."""
    code, words, _ = split_words(texts)
    if len(code):
        words = pa.concat_arrays([words, pa.array([""])])
        n = np.append(np.bincount(code), len(code))
        segment = (_hashes(words) % np.uint64(SEGMENTS)).astype(np.int64)
        yield _stripes(lang, pa.array([""]), words, np.zeros(len(n), np.int64), segment, np.arange(len(n)), n)


def _longer_stripes(lang: str, texts: pa.Array, lengths: range, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    """The stripes of prefixes with so many words, of which all shorter parts may be frequent."""
    code, words, link = split_words(texts)
    if not len(code):
        return
    known = frequent.has(lang, words)[code]
    link[1:] &= known[1:] & known[:-1]
    if lengths[0] > 1:
        at = np.flatnonzero(link)
        pairs, which = np.unique(code[at - 1] * len(words) + code[at], return_inverse=True)
        spelled = pc.binary_join_element_wise(words.take(pa.array(pairs // len(words))), words.take(pa.array(pairs % len(words))), " ")
        link[at] = frequent.has(lang, spelled)[which]
    segment = (_hashes(words) % np.uint64(SEGMENTS)).astype(np.int64)
    common = pc.is_in(words, frequent.common).to_numpy(zero_copy_only=False)
    # Phrases of one length: the place where each use ends, its number there, its words and whether they start with a common one.
    ends, number, names, dealt = np.arange(len(code)), code.copy(), words, common
    for length in range(1, lengths[-1] + 1):
        ends = ends[ends + 1 < len(code)] + 1
        ends = ends[link[ends]]
        found, which, n = np.unique(number[ends - 1] * len(words) + code[ends], return_inverse=True, return_counts=True)
        if not len(found):
            return
        before, after = found // len(words), found % len(words)
        if length in lengths:
            yield _stripes(lang, names, words, before, np.where(dealt[before], segment[after], 0), after, n)
        if length < lengths[-1]:
            number[ends] = which
            names = pc.binary_join_element_wise(names.take(pa.array(before)), words.take(pa.array(after)), " ")
            dealt = dealt[before]


def _frequent_phrases(docs: DataFrame, stripes, min_count: int) -> DataFrame:
    """(lang, prefix, next, n): the entries of at least ``min_count`` of all stripes, added up."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text", SLICE_BYTES):
            for lang in pc.unique(part.column("lang")).to_pylist():
                yield from stripes(lang, part.column("text").filter(pc.equal(part.column("lang"), lang)))

    key = ["lang", "prefix", "segment"]
    found = docs.mapInArrow(scan, _STRIPES).repartition(*key)
    entries = found.select(*key, F.inline(F.arrays_zip(F.split("next", " ").alias("next"), "n")))
    counts = entries.groupBy(*key, "next").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    return saved(counts.select("lang", "prefix", "next", "n"), "phrase-stripes")


def _phrase() -> Column:
    return F.ltrim(F.concat_ws(" ", "prefix", "next"))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bitmap of all phrases of a table of stripes, built in the tasks."""
    at = F.pmod(F.xxhash64(F.concat_ws(" ", "lang", _phrase())), F.lit(BITMAP_BITS))
    rows = phrases.select((at / BITMAP_ROW).cast("int").alias("row"), (at % BITMAP_ROW).alias("bit"))
    bits = np.zeros((BITMAP_BITS // BITMAP_ROW, BITMAP_ROW // 8), np.uint8)
    for found in rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[found["row"]] = np.frombuffer(found["bits"], np.uint8)
    return bits.reshape(-1)


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with their lowest-scoring cut into two parts."""
    whole = phrases.filter("prefix != ''").select("lang", "prefix", "next", _phrase().alias("phrase"), "n")
    counts = phrases.select("lang", _phrase().alias("part"), "n")
    words = F.split("phrase", " ")
    cuts = whole.select("lang", "phrase", F.col("n").alias("count"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "count", "cut", *(F.array_join(p, " ").alias(name) for name, p in (("left", F.slice("w", F.lit(1), F.col("cut"))), ("right", F.slice("w", F.col("cut") + 1, F.size("w"))))))
    for side in ("left", "right"):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(side), F.col("n").alias(f"{side}_count")), ["lang", side])
    total = counts.filter("part = ''").select("lang", F.col("n").alias("n_words"))
    exact = "1000 * cast(count AS decimal(19, 0)) * cast(n_words AS decimal(19, 0)) div (cast(left_count AS decimal(19, 0)) * cast(right_count AS decimal(19, 0)))"
    best = F.min(F.struct(F.expr(exact).alias("score"), "cut", "left_count", "right_count"))
    return cuts.join(broadcast_if_small(total), "lang").groupBy("lang", "phrase", "count", "n_words").agg(best.alias("best")).select(
        "lang", "phrase", "count", "best.left_count", "best.right_count", "n_words", "best.score"
    )


def _greatest_extensions(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, extended): the uses of a phrase's most frequent extension by one word.

    A stripe's greatest count is that of the best word behind its prefix. Without their first
    words, the same phrases tell the best word in front."""
    longer = phrases.filter("prefix LIKE '% %'")
    behind = longer.select("lang", F.col("prefix").alias("phrase"), "n")
    front = longer.select("lang", F.regexp_replace(_phrase(), "^[^ ]+ ", "").alias("phrase"), "n")
    return behind.unionByName(front).groupBy("lang", "phrase").agg(F.max("n").alias("extended"))


def collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int | None = None, covered_percent: int = 100, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Phrases of 2 to ``max_words`` words with at least ``min_count`` uses in their
    language, by falling score: (lang, rank, phrase, count, left_count, right_count, n_words, score).

    ``score`` is 1000 times the uses over those to expect if the two parts of the phrase were
    independent, rounded down, for the cut where it is lowest; ``left_count`` and ``right_count`` are the
    uses of these parts, ``n_words`` all words of the language. Ties go to the more frequent phrase, then to
    the smaller one. A phrase is left out if a longer one covers ``covered_percent`` of its uses.
    ``top`` limits the report to so many phrases of each language.

    Words are compared in ASCII lower case; line ends and the signs . , ; : ! ? part phrases. A null language
    is ``und``. Null and empty texts have no words, repeated rows count again, and an
    empty table has no phrases.
    """
    if max_words < 2:
        raise ValueError("a phrase has two words at least")
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    context = docs.sparkSession.sparkContext
    words = _frequent_phrases(texts, _word_stripe, min_count)
    n_words = words.filter("next = ''").agg(F.sum("n")).first()[0] or 0
    often = words.filter("next != ''").groupBy("next").agg(F.sum("n").alias("n")).filter(F.col("n") > n_words * COMMON)
    common = [row["next"] for row in often.collect()]
    levels = [words]
    for lengths in (range(1, 2), range(2, max_words)):
        if lengths:
            known = context.broadcast(Frequent(_bitmap(reduce(DataFrame.unionByName, levels)), common))
            stripes = lambda name, part, lengths=lengths, known=known: _longer_stripes(name, part, lengths, known.value)
            levels.append(_frequent_phrases(texts, stripes, min_count))
    phrases = reduce(DataFrame.unionByName, levels)
    found = _scored(phrases).join(_greatest_extensions(phrases), ["lang", "phrase"], "left")
    kept = found.filter(F.coalesce(100 * F.col("extended") < covered_percent * F.col("count"), F.lit(True))).drop("extended")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "count", "left_count", "right_count", "n_words", "score")
