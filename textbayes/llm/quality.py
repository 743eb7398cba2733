"""A quality score for documents, learned from which of two is better.

The model is Bradley and Terry's: the better of two documents wins with
probability ``sigmoid(score(a) - score(b))``, where a score is a weighted sum
of features of the text. The weights minimise the logistic loss on the
differences of features between good and poor documents. Documents below a
quantile of the labelled scores, the share of poor ones, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.buffers import byte_class, byte_slices, joined, runs, span_hashes
from textbayes.llm.tables import saved

# Labelled documents that a model is fitted on at most, in the order of a hash of their ids.
SAMPLE = 20_000

# Poor documents that each good one of the sample is compared with.
PAIRS = 4

# Scores from here on are accepted.
CUT = 0.7

_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
_KINDS = {
    "capitals": byte_class((0x41, 0x5A)),
    "digits": byte_class((0x30, 0x39)),
    "stops": byte_class(*((ord(c), ord(c)) for c in ".,;:?'\"-")),
    "signs": byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)) & ~byte_class(*((ord(c), ord(c)) for c in ".,;:?'\"-")),
    "controls": byte_class((0x00, 0x08), (0x0E, 0x1F)),
}


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[starts]


def _distinct(values: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of different values in each text, and how often its commonest one occurs."""
    order = np.lexsort((values, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(values[order]) != 0) | (np.diff(text[order]) != 0)
    at = np.flatnonzero(new)
    owner, most = text[order[at]], np.zeros(texts, np.int64)
    np.maximum.at(most, owner, np.diff(at, append=len(order)))
    return np.bincount(owner, minlength=texts), most


def features(texts: pa.Array) -> np.ndarray:
    """One row of shares and lengths for each text; all zero for an empty one."""
    data, starts, ends = joined(texts)
    n = len(starts)
    solid = np.maximum(_sums(~_SPACE[data], starts, ends), 1)
    kinds = [_sums(table[data], starts, ends) / solid for table in _KINDS.values()]

    begin, end = runs(~_SPACE[data])
    text = np.searchsorted(ends, begin, "right")
    words = np.bincount(text, minlength=n)
    per_word = 1 / np.maximum(words, 1)
    hashes = span_hashes(data, begin, end)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    different, commonest = _distinct(hashes, text, n)
    plain = _sums(_KINDS["signs"][data], begin, end) == 0
    short = np.minimum(end - begin, 40)

    line_begin, line_end = runs(data != 0x0A)
    line_text = np.searchsorted(ends, line_begin, "right")
    lines = np.maximum(np.bincount(line_text, minlength=n), 1)
    different_lines, _ = _distinct(span_hashes(data, line_begin, line_end), line_text, n)

    columns = [
        *kinds,
        np.bincount(text, again, n) * per_word,
        commonest * per_word,
        different * per_word * np.log1p(words) / 8,
        np.bincount(text, ~plain, n) * per_word,
        np.bincount(text, short, n) * per_word / 10,
        np.log1p(words) / 8,
        np.where(words > 0, 1 - different_lines / lines, 0),
    ]
    base = np.stack(columns, 1).astype(float)
    return np.concatenate([base, np.sqrt(np.abs(base)), (words > 0)[:, None]], 1)


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability-like score of each text; ``CUT`` at the threshold."""
        margin = features(texts) @ self.weights - self.threshold + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _compared(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Weights by Newton's method on the logistic loss of good minus poor, with a small ridge."""
    rng = np.random.default_rng(0)
    pairs = PAIRS * max(len(good), len(poor))
    gap = good[rng.integers(len(good), size=pairs)] - poor[rng.integers(len(poor), size=pairs)]
    weights, ridge = np.zeros(gap.shape[1]), 1e-3 * pairs
    scale = gap.std(axis=0) + 1e-6
    gap = gap / scale
    for _ in range(30):
        lost = 1 / (1 + np.exp(np.clip(gap @ weights, -50, 50)))
        slope = gap.T @ lost - ridge * weights
        curve = (gap * (lost * (1 - lost))[:, None]).T @ gap + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def _quantile(keys: DataFrame, below: int) -> tuple[int, int]:
    """The ``below``-th smallest ``key`` and the next one, found by counting ever finer buckets of keys."""
    left, inside = below, F.lit(True)
    for shift in (48, 32, 16, 0):
        bucket = F.shiftright("key", shift)
        for value, n in sorted(keys.filter(inside).groupBy(bucket.alias("bucket")).count().collect()):
            if left <= n:
                break
            left -= n
        inside = bucket == value
    return value, value if left < n else keys.filter(F.col("key") > value).agg(F.min("key")).first()[0]


def _threshold(docs: DataFrame, labels: DataFrame, weights: np.ndarray) -> float:
    """The score that as many labelled documents are below as there are poor
    ones. Texts are scored where they lie; only ids and scores are joined."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            bits = (features(part.column("text")) @ weights + 0.0).view(np.int64)
            # Integers in the order of the scores: those of negative numbers run backwards.
            yield pa.record_batch([part.column("_id"), pa.array(bits ^ ((bits >> 63) & np.int64(2**63 - 1)))], ["_id", "key"])

    scored = docs.mapInArrow(rate, f"_id {docs.schema['_id'].dataType.simpleString()}, key long")
    keys = saved(scored.join(labels, "_id").select("key", "quality"), "labelled-scores")
    around = np.array(_quantile(keys, keys.filter("quality = 0").count()), np.int64)
    return float((around ^ ((around >> 63) & np.int64(2**63 - 1))).view(float).mean())


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on the documents with a ``quality`` of 1 (good) or 0 (poor) in ``labels``.

    The weights come from at most ``sample`` labels, those whose ids have the
    smallest hashes; the threshold comes from all of them. Labels without id, quality or document don't count. If one of the
    two kinds is missing there is nothing to compare, and all documents get
    the same accepting score.
    """
    usable = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("quality")
    )
    chosen = usable.orderBy(F.xxhash64("_id"), "_id", "quality").limit(sample)
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            yield pa.record_batch([part.column("quality"), pa.array(list(features(part.column("text"))), pa.list_(pa.float64()))], ["quality", "features"])

    found = rows.mapInArrow(measure, "quality int, features array<double>").toArrow()
    quality = found.column("quality").to_numpy()
    if len(np.unique(quality)) < 2:
        return QualityModel(np.zeros(features(pa.array([""])).shape[1]), 0.0)
    measured = np.array(found.column("features").to_pylist())
    order = np.lexsort((*measured.T, quality))
    measured, quality = measured[order], quality[order]
    weights = _compared(measured[quality == 1], measured[quality == 0])
    if usable.count() > sample:
        return QualityModel(weights, _threshold(texts, usable, weights))
    scores = np.sort(measured @ weights)
    at = int((quality == 0).sum())
    return QualityModel(weights, float(scores[at - 1] + scores[at]) / 2)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``row`` (a struct of the columns of ``docs``) and ``score`` of every row.
    A null text scores as an empty one does."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            yield pa.record_batch([part.column("row"), pa.array(sent.value.score(part.column("text")))], ["row", "score"])

    return rows.mapInArrow(rate, f"row {rows.schema['row'].dataType.simpleString()}, score double")
