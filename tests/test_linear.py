"""The linear classifier: accuracy, whole-number training and repeatable weights."""

import numpy as np
import pytest

import brute
from textbayes.operators import linear
from textbayes.plans.corpus import training_documents


def _weights(df):
    return {(r["label"], r["feature"]): r["weight"] for r in df.collect()}


def test_weights_are_the_mean_over_all_documents_met(spark, small_folder):
    train = training_documents(spark, small_folder)
    classes = sorted({d["label"] for d in brute.training(small_folder) if d["text"]})
    rows = linear._examples(train, classes, linear.FEATURES, linear.DOCS_PER_PARTITION).collect()
    weights = np.zeros((linear.FEATURES, len(classes)), np.int64)
    total = np.zeros_like(weights)
    for _ in range(2):
        for r in rows:
            total += weights
            scores = sum(v * weights[f] for f, v in zip(r["features"], r["values"]))
            guess = int(np.argmax(scores))
            for f, v in zip(r["features"], r["values"]):
                weights[f, r["class"]] += v
                weights[f, guess] -= v
    mean = total // len(rows)
    want = {(classes[c], int(f)): int(mean[f, c]) for f, c in zip(*np.nonzero(mean))}
    want |= {(c, 0): int(mean[0, i]) for i, c in enumerate(classes)}
    assert _weights(linear.train_linear(train, rounds=2)) == want


def test_order_and_files_of_the_input_do_not_matter(spark, small_folder):
    train = training_documents(spark, small_folder)
    first = _weights(linear.train_linear(train, 3, docs_per_partition=60))
    assert first == _weights(linear.train_linear(train.repartition(7).orderBy("text"), 3, docs_per_partition=60))


def test_few_or_no_documents(spark):
    docs = spark.createDataFrame([("p", "a", "x y"), ("q", "b", "z"), ("r", "b", "")], "path string, label string, text string")
    weights = linear.train_linear(docs)
    asked = spark.createDataFrame([(1, "y y"), (2, "z"), (3, " \n"), (4, ""), (5, None), (6, "new")], "id int, text string")
    got = dict(map(tuple, linear.predict_linear(weights, asked, ["id"]).collect()))
    assert set(got) == {1, 2, 3, 6} and (got[1], got[2]) == ("a", "b")
    assert linear.train_linear(docs.limit(0)).count() == 0
