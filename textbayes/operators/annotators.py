"""How far annotators can be trusted, from where they agree and differ.

Dawid and Skene's model: each document has one true label that nobody sees, and
annotator ``a`` gives a document of true label ``k`` the label ``l`` with
probability ``e(a, k, l)``. Rounds of expectation maximisation estimate both the error rates
and the documents' true labels.

Documents with the same votes have the same probabilities. So the rounds run over the different patterns of
votes, with the number of documents that have them. Most documents have a single vote, whose patterns
are no more than annotators times labels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textbayes.operators.feed import deduplicate_feedback


@dataclass(frozen=True)
class AnnotatorModel:
    """``documents`` (doc_key, label, probability) has the labels that a document may truly have,
    ``error_rates`` (annotator, true_label, label, rate) how often an annotator gives which
    label, and ``reliability`` (annotator, label, n_votes, reliability) the mean probability that
    an annotator's label is the true one."""

    documents: DataFrame
    error_rates: DataFrame
    reliability: DataFrame


def vote_patterns(feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pattern of each document's votes (doc_key, pattern), and the different patterns
    (pattern, n_docs, votes). ``votes`` lists annotators and labels with their numbers of votes."""
    votes = deduplicate_feedback(feedback).where(F.col("label").isNotNull())
    counts = votes.groupBy("doc_key", "annotator", "label").agg(F.count(F.lit(1)).alias("n"))
    listed = counts.groupBy("doc_key").agg(F.array_sort(F.collect_list(F.struct("annotator", "label", "n"))).alias("votes"))
    named = listed.withColumn("pattern", F.sha2(F.to_json("votes"), 256))
    patterns = named.groupBy("pattern").agg(F.count(F.lit(1)).alias("n_docs"), F.first("votes").alias("votes"))
    return named.select("doc_key", "pattern"), patterns


def _error_rates(votes: DataFrame, truths: DataFrame) -> DataFrame:
    """(annotator, true_label, label, rate) from the labels that patterns may truly have."""
    uses = votes.join(truths.select("pattern", "true_label", "probability"), "pattern")
    weights = uses.groupBy("annotator", "true_label", "label").agg(F.sum(F.col("n") * F.col("n_docs") * F.col("probability")).alias("_w"))
    every = F.sum("_w").over(Window.partitionBy("annotator", "true_label"))
    return weights.select("annotator", "true_label", "label", (F.col("_w") / every).alias("rate"))


def _truths(votes: DataFrame, truths: DataFrame, rates: DataFrame) -> DataFrame:
    """One round's probabilities. A label is possible if no vote of the pattern speaks against it entirely."""
    priors = truths.groupBy("true_label").agg(F.sum(F.col("n_docs") * F.col("probability")).alias("_prior"))
    pattern = Window.partitionBy("pattern")
    scores = (
        votes.join(rates, ["annotator", "label"])
        .repartition("pattern")
        .groupBy("pattern", "n_docs", "n_kinds", "true_label")
        .agg(F.sum(F.col("n") * F.log("rate")).alias("_log"), F.count(F.lit(1)).alias("_kinds"))
        .where(F.col("_kinds") == F.col("n_kinds"))
        .join(priors, "true_label")
        .withColumn("_log", F.col("_log") + F.log("_prior"))
        .withColumn("_share", F.exp(F.col("_log") - F.max("_log").over(pattern)))
    )
    share = F.col("_share") / F.sum("_share").over(pattern)
    return scores.select("pattern", "n_docs", "true_label", share.alias("probability")).where(F.col("probability") > 0)


def annotator_model(feedback: DataFrame, save: Callable[[DataFrame, str], DataFrame], rounds: int = 20) -> AnnotatorModel:
    """Fits the model to all votes: each feedback event with a label counts once, also if the
    label was withdrawn later. Labels compare byte for byte.

    The first guess for a document is the share of its votes for each label. ``save`` writes a table
    under a name and reads it back; each round is saved, so plans stay short and a
    lost executor costs no earlier round.
    """
    documents, patterns = vote_patterns(feedback)
    documents, patterns = save(documents, "patterns_of_documents"), save(patterns, "patterns")
    votes = patterns.select("pattern", "n_docs", F.size("votes").alias("n_kinds"), F.inline("votes"))
    every = F.sum("n").over(Window.partitionBy("pattern"))
    first = votes.groupBy("pattern", "n_docs", F.col("label").alias("true_label")).agg(F.sum("n").alias("n"))
    truths = first.select("pattern", "n_docs", "true_label", (F.col("n") / every).alias("probability"))
    truths = save(truths, "round_00")
    for n in range(1, rounds + 1):
        rates = _error_rates(votes, truths)
        truths = save(_truths(votes, truths, rates), f"round_{n:02}")
    right = votes.join(truths.select("pattern", F.col("true_label").alias("label"), "probability"), ["pattern", "label"], "left")
    n_votes = F.col("n") * F.col("n_docs")
    reliability = right.groupBy("annotator", "label").agg(
        F.sum(n_votes).cast("long").alias("n_votes"),
        (F.sum(n_votes * F.coalesce("probability", F.lit(0.0))) / F.sum(n_votes)).alias("reliability"),
    )
    by_document = documents.join(truths, "pattern").select("doc_key", F.col("true_label").alias("label"), "probability")
    return AnnotatorModel(by_document, rates, reliability)
