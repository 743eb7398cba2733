"""Inputs that readers and models must take as they come. All of them are
made up for the tests."""

from textbayes.functions import joins
from textbayes.operators.analysis import most_indicative_tokens
from textbayes.operators.content import validate_corpus_files
from textbayes.operators.model import fit
from textbayes.operators.scoring import predict, score_documents
from textbayes.plans import corpus_queries, saved_runs
from textbayes.sources.corpus import path_identity

FILES = "path string, modification_time timestamp, length long, content binary"


def corpus(spark, tmp_path, files, labels):
    rows = [(path, None, len(text), bytearray(text)) for path, text in files]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/corpus_files.parquet")
    catalog = spark.createDataFrame([(label, True) for label in labels], "label string, selected boolean")
    catalog.write.parquet(f"{tmp_path}/class_catalog.parquet")
    return str(tmp_path)


def test_paths_of_one_segment(spark):
    files = spark.createDataFrame([(p, 1, bytearray(b"a")) for p in ("/corpus/_SUCCESS", "/stray.txt")], "path string, length long, content binary")
    assert {r["label"] for r in path_identity(files).collect()} == {None}
    catalog = spark.createDataFrame([("A",)], "label string")
    found = {r["path"]: r["reason"] for r in validate_corpus_files(files, catalog).collect()}
    assert found == {"/corpus/_SUCCESS": "hidden", "/stray.txt": "outside_root"}


def test_word_count_keeps_byte_order_marks(spark, tmp_path):
    folder = corpus(spark, tmp_path, [("/corpus/train/A/1", "﻿hello".encode())], ["A"])
    assert [tuple(r) for r in corpus_queries.corpus_word_count(spark, folder).collect()] == [("﻿hello", 1)]


def test_a_class_without_tokens_still_counts(spark, tmp_path):
    folder = corpus(spark, tmp_path, [("/corpus/train/A/1", b"x y"), ("/corpus/train/B/1", b" ")], ["A", "B"])
    assert {r["label"]: r["prior"] for r in corpus_queries.class_priors(spark, folder).collect()} == {"A": 0.5, "B": 0.5}
    assert [r["label"] for r in corpus_queries.class_totals(spark, folder).collect()] == ["A"]


def models(spark, docs, tokens):
    return fit(spark.createDataFrame(docs, "label string, n_docs long"), spark.createDataFrame(tokens, "label string, token string, n long"))


def test_a_class_saved_without_documents_never_wins(spark):
    model = models(spark, [("A", 0), ("B", 5)], [("A", "x", 1000), ("B", "y", 1)])
    docs = spark.createDataFrame([("d", ["x", "x"])], "doc_id string, tokens array<string>")
    assert predict(score_documents(model, docs, ["doc_id"]), ["doc_id"]).first()["predicted"] == "B"


def test_no_complete_run_gives_no_predictions(spark, tmp_path):
    rows = [("/runs/r1/intermediate/doc_count/part-r-00000", 1, "A\t3")]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(f"{tmp_path}/saved_outputs.parquet")
    assert saved_runs.predict_saved_run(spark, str(tmp_path)).collect() == []


def test_long_class_lists(spark, monkeypatch):
    classes = [f"c{i:03}" for i in range(30)]
    model = models(spark, [(c, 1) for c in classes], [(c, t, i + 1) for i, c in enumerate(classes) for t in (c, "all")])
    docs = spark.createDataFrame([("d", ["c007", "all"]), ("e", [])], "doc_id string, tokens array<string>")
    scores = lambda: sorted((r["doc_id"], r["candidate"], round(r["log_score"], 9)) for r in score_documents(model, docs, ["doc_id"]).collect())
    short = scores()
    indicative = sorted(most_indicative_tokens(model).collect())
    monkeypatch.setattr(joins, "MAX_LITERAL_CLASSES", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    assert scores() == short and len(short) == 60
    assert sorted(most_indicative_tokens(model).collect()) == indicative
