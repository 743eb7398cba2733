"""Laws the model and the metrics must obey, on the small tables and on
random corpora."""

import math
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from textbayes.operators.counting import class_doc_counts, class_token_counts
from textbayes.operators.evaluation import confusion_counts, micro_metrics
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict, score_texts
from textbayes.plans import corpus as corpus_plan
from textbayes.plans.corpus import corpus_model

DOC = ["label", "doc_id"]


@pytest.fixture(scope="module")
def model(spark, small_folder):
    return corpus_model(spark, small_folder)


def test_priors_and_likelihoods_sum_to_one(model):
    assert model.priors().agg(F.sum("prior")).first()[0] == pytest.approx(1.0)
    sums = model.token_likelihoods().groupBy("label").agg(F.sum("p").alias("s")).collect()
    assert sums and all(r["s"] == pytest.approx(1.0) for r in sums)
    unseen = {r["label"]: r["p_unseen"] for r in model.unseen_likelihoods().collect()}
    low = model.token_likelihoods().groupBy("label").agg(F.min("p").alias("m")).collect()
    assert all(r["m"] > unseen[r["label"]] for r in low)


def test_error_counts_balance_and_micro_is_accuracy(spark, small_folder, model):
    predictions = predict(score_texts(model, corpus_plan.test_documents(spark, small_folder), DOC), DOC).cache()
    counts = confusion_counts(predictions).agg(F.sum("fp"), F.sum("fn")).first()
    assert counts[0] == counts[1]
    micro = micro_metrics(predictions).first()
    accuracy = predictions.where(F.col("label") == F.col("predicted")).count() / predictions.count()
    assert micro["precision"] == pytest.approx(accuracy) and micro["recall"] == pytest.approx(accuracy)


# Made-up vocabulary and labels for random corpora.
WORDS = st.sampled_from(["a", "b", "c", "d", "ee", "F", "g.", "é"])
TEXT = st.lists(WORDS, min_size=0, max_size=8).map(" ".join)
TRAIN = st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), TEXT), min_size=2, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(train=TRAIN, tests=st.lists(TEXT, min_size=1, max_size=5))
def test_random_corpora_match_the_direct_formula(spark, train, tests):
    rows = [(label, str(i), text) for i, (label, text) in enumerate(train)]
    n_docs, n_tok = brute.counts([{"label": l, "text": t} for l, _, t in rows])
    if any(sum(n_tok.get(c, {}).values()) == 0 for c in n_docs):
        return
    docs = spark.createDataFrame(rows, "label string, doc_id string, text string")
    model = NaiveBayesModel(class_doc_counts(docs), class_token_counts(docs)).materialize().check()
    test_rows = [("t", str(i), t) for i, t in enumerate(tests)]
    test_df = spark.createDataFrame(test_rows, "label string, doc_id string, text string")
    got = {r["doc_id"]: (r["predicted"], r["log_score"]) for r in predict(score_texts(model, test_df, DOC), DOC).collect()}
    table = brute.model_table(n_docs, n_tok)
    for _, doc_id, text in test_rows:
        if text == "":
            assert doc_id not in got
            continue
        label, score = brute.best(brute.score(brute.tokens(text), table, n_tok))
        assert got[doc_id][1] == pytest.approx(score, rel=1e-9, abs=1e-9)
        scores = brute.score(brute.tokens(text), table, n_tok)
        ranked = sorted(scores.values(), reverse=True)
        if len(ranked) < 2 or not math.isclose(ranked[0], ranked[1], rel_tol=1e-12, abs_tol=1e-12):
            assert got[doc_id][0] == label
    model.release()
