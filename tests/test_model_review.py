"""Tuning, comparing and explaining models, against plain Python."""

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from textbayes.operators import scoring
from textbayes.operators.model import NaiveBayesModel
from textbayes.plans import corpus_queries as Q


def _model(folder):
    n_docs, n_tok = brute.counts(brute.training(folder))
    return brute.model_table(n_docs, n_tok), n_tok


def _scores(folder):
    model, n_tok = _model(folder)
    return {k: brute.score(t, model, n_tok) for k, t in brute.prepared(folder).items()}


def test_vocabulary_modes(spark, small_folder):
    a, b = brute.predictions(small_folder), brute.predictions(small_folder, "global")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for key in a:
        row, p, q = want[key[0]], a[key][0], b[key][0]
        for i, hit in enumerate((True, p == key[0], q == key[0], p == q)):
            row[i] += hit
    got = {r[0]: list(r[1:]) for r in Q.compare_vocabulary_modes(spark, small_folder).collect()}
    assert got == dict(want)


def test_texts_are_tokenized_once(spark):
    docs = spark.createDataFrame([("A", 50)], "label string, n_docs long")
    tokens = spark.createDataFrame([("A", "the", 50), ("A", "w", 50)], "label string, token string, n long")
    model = NaiveBayesModel(docs, tokens)
    number = F.col("id").cast("string")
    new = spark.range(3000).select(F.lit("?").alias("label"), number.alias("doc_id"), F.concat(F.lit("the the x"), number).alias("text"))
    scores = scoring.score_texts(model, new, ["label", "doc_id"])
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
    # One token stands in all documents.
    assert scores.count() == 3000
    want = 2 * math.log(51 / 102) + math.log(1 / 102)
    assert scores.agg(F.min("log_score"), F.max("log_score")).first()[:] == pytest.approx((want, want))
