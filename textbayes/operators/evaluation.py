"""Precision, recall and F1 of predictions against true labels.

Every function takes a predictions DataFrame with ``label`` (true class) and
``predicted`` columns, plus optional ``keys`` naming independent evaluations
(a fold, a saved run) that are computed side by side in one job.

A 0/0 ratio is NaN, never NULL or 0, and NaN propagates: into F1, and into
the macro means (Spark's ``avg`` skips NULL but keeps NaN).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import f1_score, safe_ratio

METRICS = ("precision", "recall", "f1")


def confusion_matrix(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, label, predicted, n) for every pair that occurs; rows with a
    NULL true label are not evaluated."""
    return (
        predictions.where(F.col("label").isNotNull())
        .groupBy(*keys, "label", "predicted")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, label, tp, fp, fn) per observed class.

    A hit adds one TP; a miss adds one FN to the true class and one FP to the
    predicted class. The confusion matrix is aggregated first, so the final
    shuffle carries at most classes² rows per evaluation.
    """
    pairs = confusion_matrix(predictions, keys)
    hit = F.col("label") == F.col("predicted")
    zero = F.lit(0).cast("long")
    as_true = F.struct(
        F.col("label").alias("cls"),
        F.when(hit, F.col("n")).otherwise(zero).alias("tp"),
        zero.alias("fp"),
        F.when(hit, zero).otherwise(F.col("n")).alias("fn"),
    )
    as_predicted = F.struct(
        F.col("predicted").alias("cls"),
        zero.alias("tp"),
        F.when(hit, zero).otherwise(F.col("n")).alias("fp"),
        zero.alias("fn"),
    )
    return (
        pairs.select(*keys, F.explode(F.array(as_true, as_predicted)).alias("c"))
        .groupBy(*keys, F.col("c.cls").alias("label"))
        .agg(
            F.sum("c.tp").cast("long").alias("tp"),
            F.sum("c.fp").cast("long").alias("fp"),
            F.sum("c.fn").cast("long").alias("fn"),
        )
    )


def observed_classes(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct union of true and predicted labels."""
    scored = predictions.where(F.col("label").isNotNull())
    return (
        scored.select(*keys, "label")
        .unionByName(scored.select(*keys, F.col("predicted").alias("label")))
        .distinct()
    )


def _with_ratios(counts: DataFrame) -> DataFrame:
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", f1_score(F.col("precision"), F.col("recall")))
    )


def class_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, label, tp, fp, fn, precision, recall, f1) per observed class."""
    return _with_ratios(confusion_counts(predictions, keys))


def macro_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Plain means of the per-class metrics; macro F1 is the mean of class
    F1 values, not the harmonic mean of macro precision and recall."""
    return class_metrics(predictions, keys).groupBy(*keys).agg(
        *[F.avg(m).alias(m) for m in METRICS]
    )


def micro_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The class formulas applied to counts summed over all classes."""
    pooled = confusion_counts(predictions, keys).groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("tp", "fp", "fn")]
    )
    return _with_ratios(pooled)


def evaluation_report(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, scope, label, metric, value): three metrics per class, three
    macro and three micro, the last two with a NULL label."""
    k = list(keys)
    per_class = class_metrics(predictions, k).cache()
    classes = per_class.select(*k, F.lit("class").alias("scope"), "label", *METRICS)
    macro = per_class.groupBy(*k).agg(*[F.avg(m).alias(m) for m in METRICS]).select(
        *k, F.lit("macro").alias("scope"), F.lit(None).cast("string").alias("label"), *METRICS
    )
    pooled = _with_ratios(
        per_class.groupBy(*k).agg(*[F.sum(c).cast("long").alias(c) for c in ("tp", "fp", "fn")])
    ).select(*k, F.lit("micro").alias("scope"), F.lit(None).cast("string").alias("label"), *METRICS)
    wide = classes.unionByName(macro).unionByName(pooled)
    return wide.unpivot([*k, "scope", "label"], list(METRICS), "metric", "value")


RESAMPLES = 20_000


def _f1_limits(batches: Iterator[pa.RecordBatch], tails: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            name = f"{row['scope']} {row['label']}".encode()
            rng = np.random.default_rng(zlib.crc32(name))
            hits = 2 * rng.poisson(row["tp"], RESAMPLES)
            misses = rng.poisson(row["misses"], RESAMPLES) * row["per_miss"]
            values = (hits / np.maximum(hits + misses, 1))[hits + misses > 0]
            known = len(values) and not np.isnan(row["f1"])
            found.append(np.quantile(values, tails, method="inverted_cdf") if known else (np.nan, np.nan))
        low, high = (pa.array([float(f[i]) for f in found], pa.float64()) for i in (0, 1))
        yield pa.record_batch([*(batch.column(c) for c in ("scope", "label", "f1")), low, high], ["scope", "label", "f1", "low", "high"])


def f1_intervals(predictions: DataFrame, share: float = 0.95) -> DataFrame:
    """(scope, label, f1, low, high): per observed class and over all rows, the F1 and the
    limits of the middle ``share`` of its values on resampled predictions.

    A resample counts each row as often as a Poisson draw with mean 1 says. Sums of
    such draws are Poisson draws too, with the number of rows as their mean. So each
    resample needs two draws for a class, one for its hits and one for its misses, and no row is drawn by itself.
    Draws are seeded by the class's name. Where F1 is NaN, so are the limits.
    """
    per_class = class_metrics(predictions).select(
        F.lit("class").alias("scope"), "label", "tp", (F.col("fp") + F.col("fn")).alias("misses"), F.lit(1).alias("per_miss"), "f1"
    )
    # Over all classes each miss is a false positive and a false negative at once.
    pooled = micro_metrics(predictions).where(F.col("tp").isNotNull()).select(
        F.lit("micro").alias("scope"), F.lit(None).cast("string").alias("label"), "tp", F.col("fn").alias("misses"), F.lit(2).alias("per_miss"), "f1"
    )
    tails = ((1 - share) / 2, (1 + share) / 2)
    return per_class.unionByName(pooled).mapInArrow(
        lambda batches: _f1_limits(batches, tails), "scope string, label string, f1 double, low double, high double"
    )
