"""Plan shapes of the main jobs, and reading a corpus from a directory tree."""

import os
import tempfile

import pytest
from textbayes.operators.scoring import prepare_documents
from textbayes.plans import corpus_queries as Q
from textbayes.plans import labelled_tables
from textbayes.sources.corpus import read_corpus_tree, read_documents

FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [Q.score_documents, Q.predict_global_vocabulary, Q.class_metrics, Q.kfold_cross_validation,
     labelled_tables.classify_documents_by_lang],
)
def test_no_python_or_cartesian_in_plans(spark, small_folder, job):
    plan = _plan(job(spark, small_folder))
    for bad in FORBIDDEN:
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, small_folder):
    plan = _plan(Q.train_model(spark, small_folder))
    assert "StringStartsWith(path,/corpus/)" in plan


def _tree(root):
    # Made-up files in the corpus layout, with odd names and line ends.
    files = {
        "train/A/1.txt": b"x\r\ny\r\n\r\nz",
        "train/A/e.txt": b"",
        "train/A/_h.txt": b"h",
        "train/A/.h": b"h",
        "train/A/sub/n.txt": b"n\n",
        "train/c++ \u00e9/a b.txt": b"p\rq\n",
        "train/B/q.txt": b'"q"\n',
        "test/A/t.txt": b"x z\n",
        "test/A/archive/old.txt": b"y\n",
    }
    for rel, data in files.items():
        path = os.path.join(root, *rel.split("/"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
