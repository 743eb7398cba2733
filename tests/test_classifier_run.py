"""The five-stage run: resuming, half-written outputs, exports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textbayes.plans.classifier_run import ClassifierRun, RunInputs
from textbayes.plans.corpus import table
from textbayes.sources.tsv import read_text_folder, tsv_line, write_tsv


def _inputs(spark, folder, key="corpus-v1"):
    return RunInputs(table(spark, folder, "corpus_files").select("path", "content"),
                     table(spark, folder, "class_catalog"), key)


def _report(df):
    return {(r["scope"], r["label"], r["metric"]): r["value"] for r in df.collect()}


def test_resume_skips_complete_stages_and_ignores_half_written_ones(spark, small_folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ClassifierRun(spark, out, _inputs(spark, small_folder))
    first.run(stop_after="word_count")
    done = first.commits()
    assert set(done) == {"doc_count", "word_count"}

    # A preparation attempt that stopped part way: some lines written, no
    # commit, as after a crash.
    partial = first.stage_path("preparation", "crashed")
    spark.createDataFrame([("X\tq\tjunk",)], "value string").write.text(partial)

    resumed = ClassifierRun(spark, out, _inputs(spark, small_folder))
    report = _report(resumed.run())
    after = resumed.commits()
    assert after["doc_count"] == done["doc_count"]
    assert after["word_count"] == done["word_count"]
    assert after["preparation"][0] != "crashed"
    prepared = resumed.saved_prepared().where(F.col("label") == "X").count()
    assert prepared == 0

    clean = ClassifierRun(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), _inputs(spark, small_folder))
    assert _report(clean.run()) == pytest.approx(report, nan_ok=True)

    again = ClassifierRun(spark, out, _inputs(spark, small_folder))
    again.run()
    assert again.commits() == resumed.commits()

    changed = ClassifierRun(spark, out, _inputs(spark, small_folder, key="corpus-v2"))
    changed.run()
    assert all(changed.commits()[s][0] != resumed.commits()[s][0] for s in resumed.commits())


def test_stage_needs_its_saved_inputs(spark, small_folder):
    run = ClassifierRun(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), _inputs(spark, small_folder))
    with pytest.raises(RuntimeError, match="doc_count"):
        run.run_stage("prediction")


def test_saved_model_gives_the_same_predictions(spark, small_folder):
    run = ClassifierRun(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), _inputs(spark, small_folder))
    run.run(stop_after="prediction")
    first = {(r["label"], r["doc_id"]): (r["predicted"], r["log_score"]) for r in run.saved_predictions().collect()}
    run.run_stage("prediction")
    second = {(r["label"], r["doc_id"]): (r["predicted"], r["log_score"]) for r in run.saved_predictions().collect()}
    assert first == second


def test_tsv_round_trip_and_rejection(spark):
    # Made-up counts, including a token holding a double quote.
    rows = [("A", 'say"hi', 3), ("B", "x", 10)]
    df = spark.createDataFrame(rows, "label string, token string, n long")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    write_tsv(df, ["label", "token", "n"], path, sort_by=["label", "token"])
    lines = sorted(r["line"] for r in read_text_folder(spark, path).collect())
    assert lines == ['A\tsay"hi\t3', "B\tx\t10"]
    bad = spark.createDataFrame([("A", "tab\there", 1)], "label string, token string, n long")
    with pytest.raises(Exception, match="cannot be exported"):
        tsv_line(bad, ["label", "token", "n"]).collect()
