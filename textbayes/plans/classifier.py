"""The classifier as three DataFrame calls: train, classify, evaluate.

``docs`` DataFrames have ``label``, ``doc_id`` and ``text`` columns. The
whole plan stays lazy until a result is written or collected, except for the
small checks a model runs on its class table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from textbayes.operators.counting import class_doc_counts, class_token_counts
from textbayes.operators.evaluation import evaluation_report
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict, score_texts
from textbayes.operators.selection import select_classes
from textbayes.sources.tsv import write_tsv


def train(docs: DataFrame, labels: Sequence[str] | None = None, vocabulary: str = "class") -> NaiveBayesModel:
    """Counts documents and tokens per class (of ``labels`` only, if given)
    and returns the checked model. Empty documents count in the priors."""
    chosen = select_classes(docs, list(labels)) if labels is not None else docs
    model = NaiveBayesModel(class_doc_counts(chosen), class_token_counts(chosen), (), vocabulary)
    return model.materialize().check()


def classify(docs: DataFrame, model: NaiveBayesModel, doc_keys: Sequence[str] = ("label", "doc_id")) -> DataFrame:
    """(doc_keys, predicted, log_score) for every document with non-empty
    text; documents sharing a key are pooled."""
    return predict(score_texts(model, docs, list(doc_keys)), list(doc_keys))


def train_and_report(
    train_docs: DataFrame,
    test_docs: DataFrame,
    labels: Sequence[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Trains, classifies the test documents and returns the evaluation
    report; with ``out``, also saves the count tables and predictions as
    tab-separated text folders below it."""
    model = train(train_docs, labels)
    predictions = classify(test_docs, model)
    if out is not None:
        write_tsv(model.doc_counts, ["label", "n_docs"], f"{out}/doc_count", sort_by=["label"])
        write_tsv(model.token_counts, ["label", "token", "n"], f"{out}/word_count", sort_by=["label", "token"])
        write_tsv(predictions, ["label", "doc_id", "predicted", "log_score"], f"{out}/prediction", sort_by=["label", "doc_id"])
    return evaluation_report(predictions)
