"""From the gap between two scores to the probability of being right.

Isotonic regression: the rising function of the gap with the least squared error on documents
whose class is known. It comes from pooling neighbours: as long as a stretch
of gaps has a higher share of right predictions than the next one, both become one. The order of pooling
doesn't matter, so every task pools its own range of gaps, and what is left is pooled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.asof import with_last_fact

_STEPS = "margin double, n long, n_right long"


def pooled(steps: Iterator[tuple[float, int, int]]) -> list[list]:
    """Steps (first gap, documents, right ones) in order of the gap, pooled until their shares rise."""
    out: list[list] = []
    for margin, n, right in steps:
        out.append([margin, n, right])
        while len(out) > 1 and out[-2][2] * out[-1][1] >= out[-1][2] * out[-2][1]:
            _, n, right = out.pop()
            out[-1][1] += n
            out[-1][2] += right
    return out


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    found = pooled(rows)
    yield pa.record_batch(
        [pa.array([s[0] for s in found], pa.float64()), *(pa.array([s[i] for s in found], pa.int64()) for i in (1, 2))],
        ["margin", "n", "n_right"],
    )


def fit_calibration(known: DataFrame) -> DataFrame:
    """The steps of the function: (margin, n, n_right, probability), where ``margin`` is the smallest
    gap of a step. ``known`` has ``margin`` and ``is_right``; rows without a margin are left out.

    The last pooling is one task's. It gets few rows: there are at most about n^(2/3) rising
    shares of n documents in each of the ranges pooled before.
    """
    counts = known.where(F.col("margin").isNotNull()).groupBy("margin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_right").alias("n_right")
    )
    ranges = counts.repartitionByRange("margin").sortWithinPartitions("margin").mapInArrow(_pool_partition, _STEPS)
    steps = ranges.coalesce(1).sortWithinPartitions("margin").mapInArrow(_pool_partition, _STEPS)
    return steps.withColumn("probability", F.col("n_right") / F.col("n"))


def with_probability(predictions: DataFrame, steps: DataFrame) -> DataFrame:
    """``predictions`` with the ``probability`` of the step that their ``margin`` falls in; margins
    below all steps get the first one's. Without any steps there are no rows."""
    first = steps.agg(F.min(F.struct("margin", "probability")).alias("s")).first()["s"]
    if first is None:
        return predictions.limit(0).withColumn("probability", F.lit(None).cast("double"))
    facts = steps.select(F.col("margin").alias("from_margin"), "probability")
    found = with_last_fact(predictions, "margin", facts, ["from_margin"], F.floor)
    return found.select("row.*", F.coalesce("fact.probability", F.lit(first["probability"])).alias("probability"))
