"""Typical two-word phrases of each class, and texts in which they are single tokens."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.text import tokenize

# Joins the words of a phrase. It's no separator, so the tokenizer keeps them together.
JOINER = "\x1f"


def _part(observed: Column, row: Column, column: Column, n: Column) -> Column:
    """``O ln(O / E)`` of one cell of a two-by-two table, with E from its totals."""
    return F.when(observed > 0, observed * F.log(observed * n / (row.cast("double") * column))).otherwise(0.0)


def class_phrases(docs: DataFrame, k: int = 20, least_docs: int = 5) -> DataFrame:
    """(label, rank, a, b, score): per class the ``k`` pairs of neighbouring tokens that are more frequent
    than their tokens would let expect, by Dunning's log-likelihood ratio. ``docs`` has path, label and text.

    A pair counts if ``least_docs`` documents of the class have it. Ties go to the smaller pair.
    """
    t = F.col("_tokens")
    follow = F.arrays_zip(F.slice(t, F.lit(1), F.size(t) - 1).alias("a"), F.slice(t, F.lit(2), F.size(t) - 1).alias("b"))
    several = docs.select("path", "label", tokenize(F.col("text")).alias("_tokens")).where(F.size("_tokens") > 1)
    per_doc = several.select("path", "label", F.inline(follow)).groupBy("path", "label", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_doc.groupBy("label", "a", "b").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("_docs")).persist()
    total = lambda keys, name: pairs.groupBy(*keys).agg(F.sum("n").alias(name))
    counts = (
        pairs.where(F.col("_docs") >= least_docs)
        .join(total(["label", "a"], "r"), ["label", "a"])
        .join(total(["label", "b"], "s"), ["label", "b"])
        .join(total(["label"], "_all"), "label")
    )
    n, r, s, every = (F.col(c) for c in ("n", "r", "s", "_all"))
    cells = [(n, r, s), (r - n, r, every - s), (s - n, every - r, s), (every - r - s + n, every - r, every - s)]
    score = F.round(2 * sum((_part(*cell, every) for cell in cells), F.lit(0.0)), 6)
    found = counts.where(n * every > r * s).select("label", "a", "b", score.alias("score"))
    order = Window.partitionBy("label").orderBy(F.desc("score"), F.concat_ws(" ", "a", "b"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("label", "rank", "a", "b", "score")


def join_phrases(text: Column, phrases: Iterable[tuple[str, str]]) -> Column:
    """``text`` with each of ``phrases`` made one token, from the start on and without overlap.

    The list becomes a regular expression, so it should have hundreds of phrases rather than many thousands.
    """
    seconds = defaultdict(set)
    for a, b in phrases:
        seconds[a].add(b)
    if not seconds:
        return text
    known = "|".join(f"{re.escape(a)} (?:{'|'.join(map(re.escape, sorted(bs)))})" for a, bs in sorted(seconds.items()))
    spaced = F.concat(F.lit(" "), F.array_join(tokenize(text), " "), F.lit(" "))
    joined = F.regexp_replace(spaced, f"(?<= )(?=(?:{known}) )([^ ]+) ([^ ]+)", f"$1{JOINER}$2")
    # Empty texts stay empty, which isn't the same as white space.
    return F.when(text == "", text).otherwise(joined)
