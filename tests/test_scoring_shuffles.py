"""What scoring shuffles, and that common and rare terms add up to the same scores."""

import pytest

from textbayes.operators import analysis, scoring
from textbayes.operators.counting import class_doc_counts, class_token_counts
from textbayes.operators.model import NaiveBayesModel

DOC = ["label", "doc_id"]
TRAIN = [("a", "1", "x x x y"), ("a", "2", "x z"), ("b", "3", "x y y w w w"), ("b", "4", "v x")]


def _docs(spark, rows=TRAIN):
    return spark.createDataFrame([(f"/{d}", label, d, t) for label, d, t in rows], "path string, label string, doc_id string, text string")


def _model(spark):
    return NaiveBayesModel(class_doc_counts(_docs(spark)), class_token_counts(_docs(spark))).materialize()


@pytest.mark.parametrize("max_common", [0, 520, 100_000])
def test_rare_terms_count_as_common_ones_do(spark, max_common):
    model = _model(spark)
    # Two rows of one document are pooled, and its prior counts once.
    uses = scoring.uses_in_texts(_docs(spark, [("a", "5", "x y new"), ("a", "5", "w"), ("b", "6", " ")]), DOC)
    scores = scoring.score_terms(uses, scoring.class_weights(model), DOC, max_common=max_common)
    got = {(r["doc_id"], r["candidate"]): r["log_score"] for r in scores.collect()}
    pooled = spark.createDataFrame([("a", "5", ["new", "w", "x", "y"])], "label string, doc_id string, tokens array<string>")
    priors = {r["candidate"]: r["log_prior"] for r in model.class_scoring_table().collect()}
    want = {("6", c): p for c, p in priors.items()} | {("5", c): p for c, p in priors.items()}
    for r in scoring.token_scores(model, pooled, DOC).collect():
        want[r["doc_id"], r["candidate"]] += r["tf"] * r["log_p"]
    assert got == pytest.approx(want, abs=1e-9)


def test_common_terms_are_not_shuffled(spark):
    plan = scoring.score_texts(_model(spark), _docs(spark), DOC)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(term" not in plan.split("InMemoryRelation")[0]


def test_rare_terms_meet_their_classes_after_the_last_shuffle(spark):
    uses = scoring.uses_in_texts(_docs(spark), DOC)
    scores = scoring.score_terms(uses, scoring.class_weights(_model(spark)), DOC, max_common=514)
    plan = scores._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")
    assert any(part.find("inline(") < part.find("RepartitionByExpression [label") for part in plan if "inline(" in part)


def test_token_scores_are_paired_with_classes_after_the_shuffles(spark):
    prepared = scoring.prepare_documents(_docs(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = scoring.token_scores(_model(spark), prepared, DOC)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(token" in plan
    assert "hashpartitioning(candidate" not in plan


def test_smoothings_share_the_rows_that_are_shuffled(spark):
    trials = analysis.smoothing_trials(_docs(spark), [0.1, 1.0], folds=2)
    plan = trials._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "REPARTITION_BY_COL" not in plan
    rows = trials.collect()
    assert sorted((r["doc_id"], r["smoothing"]) for r in rows) == [(d, s) for d in "1234" for s in (0.1, 1.0)]


def test_trials_judge_documents_by_the_model_without_their_fold(spark):
    folds = analysis.hash_folds(_docs(spark), 2).drop("k", "n", "_h")
    want = {}
    for fold in (0, 1):
        others, held = folds.where(f"fold != {fold}"), folds.where(f"fold = {fold}")
        model = NaiveBayesModel(class_doc_counts(others), class_token_counts(others), smoothing=0.1)
        scores = {}
        for r in scoring.score_texts(model, held, DOC).collect():
            scores.setdefault((r["label"], r["doc_id"]), {})[r["candidate"]] = r["log_score"]
        for (label, doc), s in scores.items():
            best = min(s, key=lambda c: (-s[c], c))
            want[doc] = (best, pytest.approx(s[best] - s[label], abs=1e-9) if label in s else None)
    trials = analysis.smoothing_trials(_docs(spark), [1.0, 0.1], folds=2).where("smoothing = 0.1")
    assert {r["doc_id"]: (r["predicted"], r["margin"]) for r in trials.collect()} == want
