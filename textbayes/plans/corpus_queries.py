"""Jobs over a corpus stored as Parquet tables in one folder.

Every function takes a session and the folder holding ``corpus_files`` (the
corpus tree as a file listing: path, modification_time, length, content) and
``class_catalog`` (label, title, selected, created_at, retired_at), and
returns a DataFrame. Jobs that save outputs write below the session's shared
folder (see :mod:`textbayes.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators import analysis, content, evaluation, scoring
from textbayes.operators.counting import class_token_counts, tokenize_documents, word_count
from textbayes.operators.selection import approx_stratified_split, stratified_split
from textbayes.plans.classifier_run import ClassifierRun, RunInputs
from textbayes.plans.corpus import (
    corpus_documents,
    corpus_counts,
    corpus_model,
    prepared_test_documents,
    table,
    test_documents,
    training_documents,
)
from textbayes.session import new_output_dir
from textbayes.sources import corpus as corpus_source
from textbayes.sources.tsv import read_text_folder, tsv_line

DOC = ["label", "doc_id"]


def _run(spark: SparkSession, folder: str, job: str) -> ClassifierRun:
    inputs = RunInputs(
        table(spark, folder, "corpus_files").select("path", "content"),
        table(spark, folder, "class_catalog"),
        input_key=folder,
    )
    return ClassifierRun(spark, new_output_dir(spark, job), inputs)


# -- reading the corpus ------------------------------------------------------


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_documents(spark, folder)


def path_identity(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_source.path_identity(table(spark, folder, "corpus_files"))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize_documents(corpus_documents(spark, folder))


def select_training_classes(spark: SparkSession, folder: str) -> DataFrame:
    return training_documents(spark, folder).select("path", "label", "doc_id")


def read_token_lines(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_source.read_token_lines(training_documents(spark, folder))


def read_corpus_tree(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_source.read_corpus_tree(corpus_documents(spark, folder), "test")


def split_training_documents(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(
        training_documents(spark, folder).select("path", "label", "doc_id")
    ).select("path", "label", "doc_id", "split")


def approx_split_training_documents(spark: SparkSession, folder: str) -> DataFrame:
    return approx_stratified_split(
        training_documents(spark, folder).select("path", "label", "doc_id")
    )


# -- the classifier stages ---------------------------------------------------


def count_class_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 1 on its own: saves label⇥count lines and returns them parsed."""
    run = _run(spark, folder, "count_class_documents")
    run.run_stage("doc_count")
    return run.saved_doc_counts()


def count_class_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2 on its own: saves label⇥token⇥count lines, returns them parsed."""
    run = _run(spark, folder, "count_class_tokens")
    run.run_stage("word_count")
    return run.saved_token_counts()


def prepare_test_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 on its own: saves one line per test document."""
    run = _run(spark, folder, "prepare_test_documents")
    run.run_stage("preparation")
    return run.saved_prepared()


def predict_test_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stages 1 to 4: predictions scored from the saved count tables."""
    run = _run(spark, folder, "predict_test_documents")
    run.run(stop_after="prediction")
    return run.saved_predictions()


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run; every intermediate table is saved."""
    return _run(spark, folder, "train_and_evaluate").run()


def resume_interrupted_run(spark: SparkSession, folder: str) -> DataFrame:
    """A run that stopped after two stages, finished by a new one in the same
    folder, which learns from the commit log what is left to do."""
    stopped = _run(spark, folder, "resume_interrupted_run")
    stopped.run(stop_after="word_count")
    return ClassifierRun(spark, stopped.out, stopped.inputs).run()


# -- the model ----------------------------------------------------------------


def class_priors(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_counts(spark, folder).priors()


def class_totals(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_counts(spark, folder).class_totals()


def token_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_counts(spark, folder).token_likelihoods()


def unseen_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_counts(spark, folder).unseen_likelihoods()


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_model(spark, folder).classes()


# -- scoring --------------------------------------------------------------------


def candidate_classes(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.candidate_classes(
        corpus_model(spark, folder), prepared_test_documents(spark, folder), DOC
    )


def token_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.token_scores(
        corpus_model(spark, folder), prepared_test_documents(spark, folder), DOC
    )


def _test_scores(spark: SparkSession, folder: str, vocabulary: str = "class") -> DataFrame:
    """Scores of every test document (non-empty text, files sharing label
    and name pooled) under every trained class."""
    model = corpus_model(spark, folder, vocabulary)
    return scoring.score_texts(model, test_documents(spark, folder), DOC)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _test_scores(spark, folder)


def _predictions(spark: SparkSession, folder: str, vocabulary: str = "class") -> DataFrame:
    return scoring.predict(_test_scores(spark, folder, vocabulary), DOC)


def predict_global_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions(spark, folder, "global")


def prediction_margins(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.prediction_margins(score_documents(spark, folder), DOC)


def class_posteriors(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.class_posteriors(score_documents(spark, folder), DOC)


def compare_vocabulary_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Per true class, test documents right under each kind of smoothing. The
    documents are read once and meet both models in one join."""
    model = corpus_model(spark, folder)
    weights = [
        scoring.class_weights(model.with_vocabulary(v)).withColumn("vocabulary", F.lit(v)) for v in ("class", "global")
    ]
    terms = scoring.terms_of_texts(test_documents(spark, folder), DOC)
    scores = scoring.score_terms(terms, weights[0].unionByName(weights[1]), DOC, candidate=["vocabulary", "candidate"])
    predicted = scoring.predict(scores, [*DOC, "vocabulary"])
    under = lambda v: F.max(F.when(F.col("vocabulary") == v, F.col("predicted")))
    both = predicted.groupBy(*DOC).agg(under("class").alias("p_class"), under("global").alias("p_global"))
    return both.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("p_class") == F.col("label")).alias("correct_per_class"),
        F.count_if(F.col("p_global") == F.col("label")).alias("correct_global"),
        F.count_if(F.col("p_class") == F.col("p_global")).alias("n_agree"),
    )


# -- evaluation -------------------------------------------------------------------


def observed_classes(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.observed_classes(_predictions(spark, folder))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_counts(_predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(_predictions(spark, folder))


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.class_metrics(_predictions(spark, folder))


def macro_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.macro_metrics(_predictions(spark, folder))


def micro_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.micro_metrics(_predictions(spark, folder))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 5 from saved prediction lines (stages 1 to 4 run first)."""
    run = _run(spark, folder, "evaluation_report")
    return run.run()


# -- exports ---------------------------------------------------------------------------


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts in (label, token) code-point order with 1-based positions."""
    counts = class_token_counts(training_documents(spark, folder))
    return analysis.with_global_position(counts, ["label", "token"], "pos").select(
        "pos", "label", "token", "n"
    )


def write_tsv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token counts as label⇥token⇥n lines; returns the lines read back."""
    counts = class_token_counts(training_documents(spark, folder))
    path = new_output_dir(spark, "write_tsv_export")
    tsv_line(counts.orderBy("label", "token"), ["label", "token", "n"]).write.mode(
        "errorifexists"
    ).text(path)
    return read_text_folder(spark, path).select("line")


def corpus_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over every readable corpus file; saved as token⇥count lines.

    The result comes from a table saved beside the lines: a text reader takes
    a byte-order mark at the start of a file for no part of its first token.
    """
    path = new_output_dir(spark, "corpus_word_count")
    word_count(corpus_documents(spark, folder)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    tsv_line(counts, ["token", "n"]).write.text(f"{path}/lines")
    return counts


# -- analysis ---------------------------------------------------------------------------


def top_tokens_per_class(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.top_tokens(class_token_counts(training_documents(spark, folder)), 20)


def most_indicative_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.most_indicative_tokens(corpus_model(spark, folder), 20)


def oov_rates(spark: SparkSession, folder: str) -> DataFrame:
    counts = class_token_counts(training_documents(spark, folder))
    return analysis.oov_rates(prepared_test_documents(spark, folder), counts, DOC)


def corpus_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.corpus_statistics(
        corpus_source.corpus_entries(table(spark, folder, "corpus_files").select("path", "content"))
    )


def approx_class_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_class_vocabulary(training_documents(spark, folder))


def approx_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_top_tokens(training_documents(spark, folder), 20)


def approx_document_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_length_quantiles(training_documents(spark, folder))


# -- content checks ---------------------------------------------------------------------


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_source.corpus_entries(
        table(spark, folder, "corpus_files").select("path", "content")
    )


def train_test_leakage(spark: SparkSession, folder: str) -> DataFrame:
    return content.train_test_leakage(_entries(spark, folder))


def duplicate_content_groups(spark: SparkSession, folder: str) -> DataFrame:
    return content.duplicate_content_groups(_entries(spark, folder))


def duplicate_content_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every file that has a byte-identical copy, with its group's first path."""
    return content.duplicate_content_members(_entries(spark, folder))


def validate_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of corpus files with the first reason that applies;
    saved as Parquet below the shared folder and returned from there."""
    flagged = content.validate_corpus_files(
        table(spark, folder, "corpus_files"), table(spark, folder, "class_catalog")
    )
    path = new_output_dir(spark, "validate_corpus_files")
    flagged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- model selection --------------------------------------------------------------------


def kfold_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.kfold_cross_validation(training_documents(spark, folder), folds=5)


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.learning_curve(training_documents(spark, folder), list(range(10, 100, 10)))

