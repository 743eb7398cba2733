"""Hand-computed cases: smoothing, ties, unseen tokens, metrics, edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from textbayes.functions.text import split_lines, tokenize
from textbayes.operators.counting import class_doc_counts, class_token_counts
from textbayes.operators.evaluation import (
    class_metrics,
    evaluation_report,
    macro_metrics,
    micro_metrics,
)
from textbayes.operators.model import EmptyClassError, NaiveBayesModel
from textbayes.operators.scoring import (
    class_posteriors,
    predict,
    prediction_margins,
    score_documents,
    token_scores,
)

DOC = ["label", "doc_id"]


def _model(spark, train_rows, vocabulary="class"):
    train = spark.createDataFrame(train_rows, "label string, doc_id string, text string")
    return NaiveBayesModel(class_doc_counts(train), class_token_counts(train), (), vocabulary)


def _prepared(spark, rows):
    docs = spark.createDataFrame(rows, "label string, doc_id string, text string")
    return docs.select(*DOC, tokenize(F.col("text")).alias("tokens"))


# The worked example of multinomial naive Bayes in Manning, Raghavan and
# Schütze, Introduction to Information Retrieval (2008), Example 13.1.
TEXTBOOK_TRAIN = [
    ("yes", "1", "chinese beijing chinese"),
    ("yes", "2", "chinese chinese shanghai"),
    ("yes", "3", "chinese macao"),
    ("no", "4", "tokyo japan chinese"),
]
TEXTBOOK_TEST = [("yes", "5", "chinese chinese chinese tokyo japan")]


@pytest.mark.parametrize(
    "vocabulary, expected, scores",
    [
        ("class", "no", {"yes": -7.336937, "no": -6.879356}),
        ("global", "yes", {"yes": -8.107690, "no": -8.906681}),
    ],
)
def test_smoothing_decides_the_winner(spark, vocabulary, expected, scores):
    model = _model(spark, TEXTBOOK_TRAIN, vocabulary)
    s = score_documents(model, _prepared(spark, TEXTBOOK_TEST), DOC)
    got = {r["candidate"]: r["log_score"] for r in s.collect()}
    for label, value in scores.items():
        assert got[label] == pytest.approx(value, abs=1e-6)
    (row,) = predict(s, DOC).collect()
    assert row["predicted"] == expected


def test_priors_are_not_smoothed(spark):
    model = _model(spark, TEXTBOOK_TRAIN)
    priors = {r["label"]: r["prior"] for r in model.priors().collect()}
    assert priors == {"yes": 0.75, "no": 0.25}


def test_ties_go_to_the_smallest_label(spark):
    model = _model(spark, [("b", "1", "x"), ("a", "2", "x")])
    s = score_documents(model, _prepared(spark, [("t", "9", "x")]), DOC)
    (row,) = predict(s, DOC).collect()
    assert row["predicted"] == "a"
    assert row["log_score"] == pytest.approx(math.log(0.5))
    (margin,) = prediction_margins(s, DOC).collect()
    assert margin["runner_up"] == "b" and margin["margin"] == 0.0


def test_unseen_tokens_cost_one_over_the_class_denominator(spark):
    model = _model(spark, [("a", "1", "x x x"), ("b", "2", "y")])
    s = score_documents(model, _prepared(spark, [("t", "9", "z z")]), DOC)
    got = {r["candidate"]: r["log_score"] for r in s.collect()}
    assert got["a"] == pytest.approx(math.log(0.5) + 2 * math.log(1 / 4))
    assert got["b"] == pytest.approx(math.log(0.5) + 2 * math.log(1 / 2))
    assert predict(s, DOC).first()["predicted"] == "b"


def test_token_view_adds_up_to_the_score(spark):
    model = _model(spark, TEXTBOOK_TRAIN)
    prepared = _prepared(spark, TEXTBOOK_TEST + [("no", "6", "tokyo unseen unseen")])
    per_token = token_scores(model, prepared, DOC)
    summed = per_token.groupBy(*DOC, "candidate").agg(F.sum(F.col("tf") * F.col("log_p")).alias("s"))
    priors = model.priors().select(F.col("label").alias("candidate"), F.log("prior").alias("lp"))
    direct = {(r["doc_id"], r["candidate"]): r["s"] + r["lp"] for r in summed.join(priors, "candidate").collect()}
    sparse = {(r["doc_id"], r["candidate"]): r["log_score"] for r in score_documents(model, prepared, DOC).collect()}
    assert direct.keys() == sparse.keys()
    for k in direct:
        assert direct[k] == pytest.approx(sparse[k], abs=1e-9)


def test_empty_token_array_scores_the_prior(spark):
    model = _model(spark, TEXTBOOK_TRAIN)
    s = score_documents(model, _prepared(spark, [("x", "7", " \t\r\n ")]), DOC)
    got = {r["candidate"]: r["log_score"] for r in s.collect()}
    assert got == {"yes": pytest.approx(math.log(0.75)), "no": pytest.approx(math.log(0.25))}


def test_posteriors_sum_to_one(spark):
    model = _model(spark, TEXTBOOK_TRAIN)
    s = score_documents(model, _prepared(spark, TEXTBOOK_TEST), DOC)
    post = {r["candidate"]: r["posterior"] for r in class_posteriors(s, DOC).collect()}
    assert sum(post.values()) == pytest.approx(1.0, abs=1e-12)
    assert max(post, key=post.get) == "no"


def test_class_without_tokens_fails_naming_it(spark):
    model = _model(spark, [("a", "1", "x"), ("quiet", "2", "  "), ("quiet", "3", "")])
    with pytest.raises(EmptyClassError, match="quiet"):
        model.check()


THREE_CLASS = (
    [("a", "a")] * 3 + [("a", "b")] + [("b", "b")] * 2 + [("b", "c")] + [("c", "c")] + [("c", "a")] * 2
)


def test_three_class_metrics(spark):
    pred = spark.createDataFrame(THREE_CLASS, "label string, predicted string")
    got = {r["label"]: r for r in class_metrics(pred).collect()}
    assert (got["a"]["tp"], got["a"]["fp"], got["a"]["fn"]) == (3, 2, 1)
    assert got["a"]["precision"] == pytest.approx(3 / 5)
    assert got["b"]["f1"] == pytest.approx(2 / 3)
    assert got["c"]["recall"] == pytest.approx(1 / 3)
    assert got["c"]["f1"] == pytest.approx(2 / 5)
    macro = macro_metrics(pred).first()
    assert macro["precision"] == pytest.approx(53 / 90)
    assert macro["recall"] == pytest.approx(7 / 12)
    assert macro["f1"] == pytest.approx(26 / 45)
    micro = micro_metrics(pred).first()
    assert (micro["tp"], micro["fp"], micro["fn"]) == (6, 4, 4)
    assert micro["precision"] == micro["recall"] == pytest.approx(3 / 5)


def test_undefined_metrics_are_nan_and_spread(spark):
    pred = spark.createDataFrame([("a", "a"), ("b", "a")], "label string, predicted string")
    got = {r["label"]: r for r in class_metrics(pred).collect()}
    assert got["a"]["precision"] == 0.5 and got["a"]["recall"] == 1.0
    assert math.isnan(got["b"]["precision"]) and got["b"]["recall"] == 0.0 and math.isnan(got["b"]["f1"])
    macro = macro_metrics(pred).first()
    assert math.isnan(macro["precision"]) and macro["recall"] == 0.5 and math.isnan(macro["f1"])
    report = {(r["scope"], r["label"], r["metric"]): r["value"] for r in evaluation_report(pred).collect()}
    assert len(report) == 2 * 3 + 3 + 3
    assert report[("micro", None, "f1")] == pytest.approx(0.5)

    misses = spark.createDataFrame([("a", "b"), ("b", "a")], "label string, predicted string")
    for r in class_metrics(misses).collect():
        assert r["precision"] == 0.0 and r["recall"] == 0.0 and math.isnan(r["f1"])


def test_tokenizer_and_lines(spark):
    # Made-up text mixing every separator, blank lines and punctuation.
    df = spark.createDataFrame([("a  b\n\nA b.\x0b\x0cc\u00a0d\ufeffe",)], "text string")
    row = df.select(tokenize(F.col("text")).alias("t"), split_lines(F.col("text")).alias("l")).first()
    assert row["t"] == ["a", "b", "A", "b.", "c\u00a0d\ufeffe"]
    assert row["l"] == ["a  b", "", "A b.\x0b\x0cc\u00a0d\ufeffe"]
    lines = spark.createDataFrame([("x\r\ny\r\n\r\nz",), ("p\rq\n",), ("",)], "text string")
    got = [r["l"] for r in lines.select(split_lines(F.col("text")).alias("l")).collect()]
    assert got == [["x", "y", "", "z"], ["p", "q"], []]


def test_dataframe_api_matches_the_worked_example(spark, tmp_path):
    from textbayes.plans.classifier import classify, train, train_and_report
    from textbayes.operators.scoring import assemble_documents

    train_docs = spark.createDataFrame(TEXTBOOK_TRAIN, "label string, doc_id string, text string")
    test_docs = spark.createDataFrame(TEXTBOOK_TEST, "label string, doc_id string, text string")
    model = train(train_docs)
    (row,) = classify(test_docs, model).collect()
    assert row["predicted"] == "no" and row["log_score"] == pytest.approx(-6.879356, abs=1e-6)
    only_yes = train(train_docs, labels=["yes"])
    assert [r["label"] for r in only_yes.classes().collect()] == ["yes"]
    report = {(r["scope"], r["label"], r["metric"]): r["value"]
              for r in train_and_report(train_docs, test_docs, out=str(tmp_path / "run")).collect()}
    assert report[("micro", None, "precision")] == 0.0
    assert sorted(p.name for p in (tmp_path / "run").iterdir()) == ["doc_count", "prediction", "word_count"]
    tokens = spark.createDataFrame(
        [("a", "1", "y"), ("a", "1", "x"), ("a", "1", "y"), ("b", "2", None)], "label string, doc_id string, token string"
    )
    got = {(r["label"], r["doc_id"]): list(r["tokens"]) for r in assemble_documents(tokens).collect()}
    assert got == {("a", "1"): ["x", "y", "y"], ("b", "2"): []}
