"""A linear text classifier, trained by perceptrons that are averaged after each round.

Every partition of the training documents runs its own perceptron: a wrongly
classified document's features are added to the weights of its class and taken
from those of the predicted one. After a round the partitions' changes are
averaged, and all go on from there. The result is the mean of the weights that
the documents of all rounds met, which is steadier than the last ones.

Tokens are hashed to a fixed number of features, so the weights have a bounded
size however large the vocabulary. All arithmetic is in whole numbers: sums
don't depend on their order, and repeated runs give the same weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.operators.scoring import LENGTH_TERMS, is_token, predict, score_terms, terms_of_texts

# Features that tokens are hashed to, and the weights of all classes together. With
# many classes there are fewer features.
FEATURES = 1 << 18
MAX_WEIGHTS = 1 << 25

# Length of a document's feature vector, and the scale of a weight.
UNIT = 1024

DOCS_PER_PARTITION = 50_000


def _feature(features: int) -> Column:
    """The feature of a term. Number 0 is one that every document has."""
    return F.when(is_token(F.col("term")), F.pmod(F.xxhash64("term"), F.lit(features - 1)) + 1).otherwise(0).cast("int")


def _number_of_features(classes: int) -> int:
    features = min(FEATURES, MAX_WEIGHTS // max(1, classes))
    if features < 2:
        raise ValueError(f"{classes} classes are too many for {MAX_WEIGHTS} weights")
    return features


def _value() -> Column:
    """How much a term counts before scaling; repeats count less and less."""
    return F.when(is_token(F.col("term")), F.round(16 * (1 + F.log("tf")))).otherwise(16).cast("long")


def _examples(train: DataFrame, classes: list[str], features: int, docs_per_partition: int) -> DataFrame:
    """(class, features, values) of each training document with text, in random but fixed order."""
    doc = ["path", "label"]
    parts = terms_of_texts(train, doc).groupBy(*doc, _feature(features).alias("_f")).agg(F.sum(_value()).alias("_v"))
    listed = parts.groupBy(*doc).agg(
        F.array_sort(F.collect_list(F.struct("_f", "_v"))).alias("_x"),
        F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("_length"),
    )
    n = train.count()
    number = F.array_position(F.array(*map(F.lit, classes)), F.col("label")).cast("int") - 1
    return (
        listed.repartition(max(1, -(-n // docs_per_partition)), "path")
        .sortWithinPartitions(F.xxhash64("path"), "path")
        .select(
            number.alias("class"),
            F.col("_x._f").alias("features"),
            F.transform("_x._v", lambda v: F.round(v * UNIT / F.col("_length")).cast("long")).alias("values"),
        )
    )


def _round(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One perceptron's pass over a partition: the change of each weight, and its
    changes times the documents that came after them."""
    now, early, seen = weights.copy(), np.zeros_like(weights), 0
    for batch in batches:
        at = batch.column("features").offsets.to_numpy()
        features = batch.column("features").values.to_numpy()
        values = batch.column("values").values.to_numpy()
        for row, own in enumerate(batch.column("class").to_pylist()):
            x, v = features[at[row] : at[row + 1]], values[at[row] : at[row + 1]]
            guess, seen = int((v @ now[x]).argmax()), seen + 1
            if guess != own:
                now[x, own] += v
                now[x, guess] -= v
                early[x, own] += v * seen
                early[x, guess] -= v * seen
    feature, number = np.nonzero((now != weights) | (early != 0))
    change = now[feature, number] - weights[feature, number]
    # A change counts for the documents after it.
    later = change * seen - early[feature, number]
    yield pa.record_batch(
        {"feature": feature.astype(np.int32), "class": number.astype(np.int32), "change": change, "later": later}
    )


def train_linear(train: DataFrame, rounds: int = 10, docs_per_partition: int = DOCS_PER_PARTITION) -> DataFrame:
    """(label, feature, weight) of a classifier of ``train``'s labels, with a row for each
    weight that isn't 0 and for feature 0 of every label. ``train`` has path, label and text;
    documents with empty text are ignored.

    The weights, at most ``MAX_WEIGHTS``, are held by the driver and every task.
    """
    spark = train.sparkSession
    classes = [r[0] for r in train.where(F.col("text") != "").select("label").distinct().orderBy("label").collect()]
    if not classes:
        return spark.createDataFrame([], "label string, feature int, weight long")
    features = _number_of_features(len(classes))
    examples = _examples(train, classes, features, docs_per_partition).persist(StorageLevel.MEMORY_AND_DISK)
    n, partitions = examples.count(), examples.rdd.getNumPartitions()
    weights = np.zeros((features, len(classes)), np.int64)
    total = np.zeros_like(weights)
    for _ in range(rounds):
        start = spark.sparkContext.broadcast(weights)
        changed = examples.mapInArrow(
            lambda batches: _round(start.value, batches), "feature int, class int, change long, later long"
        )
        sums = changed.groupBy("feature", "class").agg(F.sum("change").alias("change"), F.sum("later").alias("later")).toArrow()
        start.unpersist()
        at = sums["feature"].to_numpy(), sums["class"].to_numpy()
        total += weights * n
        total[at] += sums["later"].to_numpy()
        if not sums["change"].to_numpy().any():
            break
        weights = weights.copy()
        weights[at] += sums["change"].to_numpy() // partitions
    examples.unpersist()
    mean = total // n
    used = mean != 0
    used[0] = True
    feature, number = np.nonzero(used)
    found = pa.table({"label": pa.array(classes).take(pa.array(number)), "feature": feature.astype(np.int32), "weight": mean[feature, number]})
    return spark.createDataFrame(found)


def predict_linear(weights: DataFrame, docs: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """(doc_keys, predicted) for every document whose ``text`` isn't empty, by the
    weights of :func:`train_linear`. Ties go to the smallest label."""
    keys = list(doc_keys)
    features = _number_of_features(weights.where(F.col("feature") == 0).count())
    # Feature 0 is dealt out over the length terms, so that a join doesn't bring all documents together.
    common = -1 - F.ltrim("term").try_cast("int")
    term = F.when(is_token(F.col("term")), _feature(features)).otherwise(common)
    terms = terms_of_texts(docs, keys).groupBy(*keys, term.alias("_f")).agg(F.sum(_value()).alias("tf")).withColumnRenamed("_f", "term")
    dealt = F.when(F.col("feature") == 0, F.sequence(F.lit(-LENGTH_TERMS), F.lit(-1))).otherwise(F.array("feature"))
    per_term = weights.select(
        F.explode(dealt).alias("term"), F.col("label").alias("candidate"), F.col("weight").alias("per_use"), F.lit(0).alias("once")
    )
    return predict(score_terms(terms, per_term, keys), keys).select(*keys, "predicted")
