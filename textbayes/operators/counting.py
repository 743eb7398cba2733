"""Tokenizing documents and counting documents and tokens per class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import tokenize


def tokenize_documents(docs: DataFrame, keys: Sequence[str] = ("path", "label", "doc_id")) -> DataFrame:
    """One row per token occurrence with its 1-based position ``pos``.

    The single tokenizer shared by training and scoring: maximal runs of
    characters other than the six ASCII separators. Documents without tokens
    give no rows.
    """
    return docs.select(
        *keys, F.posexplode(tokenize(F.col("text"))).alias("_i", "token")
    ).select(*keys, (F.col("_i") + 1).cast("int").alias("pos"), "token")


def class_doc_counts(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``n_docs`` per label: every file counts once, empty ones included."""
    return docs.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_docs"))


def class_token_counts(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``n`` per (label, token): occurrences, repeats and copies included.

    The explode happens before the shuffle and the count is combined
    map-side, so a hot token ships at most one row per input partition.
    """
    return (
        docs.select(*keys, "label", F.explode(tokenize(F.col("text"))).alias("token"))
        .groupBy(*keys, "label", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count(docs: DataFrame) -> DataFrame:
    """Corpus-wide occurrences per token, labels ignored."""
    return (
        docs.select(F.explode(tokenize(F.col("text"))).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
