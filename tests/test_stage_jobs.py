"""Jobs that return one step of the classifier, against plain Python."""

import math
from collections import Counter

import pytest

import brute
from textbayes.plans import corpus_queries as Q
from textbayes.plans import saved_runs


@pytest.fixture(params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def _token_counts(folder):
    _, n_tok = brute.counts(brute.training(folder))
    return {(c, t): n for c, seen in n_tok.items() for t, n in seen.items()}


def test_selected_documents(spark, folder):
    got = sorted(tuple(r) for r in Q.select_training_classes(spark, folder).collect())
    assert got == sorted((d["path"], d["label"], d["doc_id"]) for d in brute.training(folder))


def test_candidate_classes(spark, folder):
    n_docs, _ = brute.counts(brute.training(folder))
    total = sum(n_docs.values())
    want = {(*doc, c): pytest.approx(math.log(n / total)) for doc in brute.prepared(folder) for c, n in n_docs.items()}
    rows = Q.candidate_classes(spark, folder).collect()
    assert len(rows) == len(want)
    assert {tuple(r[:3]): r[3] for r in rows} == want


def test_observed_classes_and_confusion_matrix(spark, folder):
    pairs = Counter((label, found) for (label, _), (found, _) in brute.predictions(folder).items())
    observed = [r[0] for r in Q.observed_classes(spark, folder).collect()]
    assert sorted(observed) == sorted({c for pair in pairs for c in pair})
    matrix = {tuple(r[:2]): r[2] for r in Q.confusion_matrix(spark, folder).collect()}
    assert {pair: n for pair, n in matrix.items() if n} == pairs


def test_exported_lines(spark, folder):
    want = sorted(f"{c}\t{t}\t{n}" for (c, t), n in _token_counts(folder).items())
    assert sorted(r["line"] for r in Q.write_tsv_export(spark, folder).collect()) == want


def test_resumed_run_reports_the_same(spark, small_folder):
    report = lambda df: {tuple(r[:3]): r[3] for r in df.collect()}
    whole = report(Q.train_and_evaluate(spark, small_folder))
    assert report(Q.resume_interrupted_run(spark, small_folder)) == pytest.approx(whole, nan_ok=True)


def test_saved_prepared_lines(spark, folder):
    want = Counter()
    # A line may be there twice.
    for path, _, line in {(r["file_path"], r["line_no"], r["line"]) for r in brute.rows(folder, "saved_outputs")}:
        fields = line.removesuffix("\r").split("\t", 2)
        if path.split("/")[4] == "preparation" and len(fields) == 3 and all(fields[:2]):
            want[path.split("/")[2], *fields[:2], tuple(sorted(brute.tokens(fields[2])))] += 1
    rows = saved_runs.read_prepared(spark, folder).select("run", "label", "doc_id", "tokens").collect()
    assert Counter((*r[:3], tuple(r["tokens"])) for r in rows) == want
