"""Scoring documents against a model and choosing the best class.

The score of document ``d`` under class ``c`` is

    ln prior_c + Σ over every token occurrence t of ln((n_ct + 1) / D_c)

An unseen token is the case ``n_ct = 0`` of the same term and ``ln 1 = 0``,
so the sum splits into a dense part that needs only the document's length
and a sparse part over the tokens ``c`` has seen:

    ln prior_c − len(d) · ln D_c + Σ over t seen in c of tf(d, t) · ln(n_ct + 1)

Both parts are a sum over terms of a document: its tokens with their
frequencies, and one term of its own that stands for its length. The model
lists, for each term, what one use of it adds to every class that knows it.
So scoring is one equi-join on the term and one sum per document and class.
Common terms, which make up most of any text, meet a broadcast part of the
model where the text is read; only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small, pair_with_classes
from textbayes.functions.text import tokenize
from textbayes.operators.model import NaiveBayesModel

LENGTH_TERMS = 256

# Rows of the model, one for each term and class, that are broadcast for scoring.
MAX_COMMON_WEIGHTS = 500_000


def prepare_documents(docs: DataFrame, doc_keys: Sequence[str] = ("label", "doc_id")) -> DataFrame:
    """One record per document with all its token occurrences, sorted.

    Files sharing the document key are pooled. Documents with empty text are
    dropped; white-space-only ones keep an empty array.
    """
    return (
        docs.where(F.col("text") != "")
        .groupBy(*doc_keys)
        .agg(F.flatten(F.collect_list(tokenize(F.col("text")))).alias("tokens"))
        .select(*doc_keys, F.array_sort("tokens").alias("tokens"))
    )


def assemble_documents(tokens: DataFrame, doc_keys: Sequence[str] = ("label", "doc_id")) -> DataFrame:
    """One record per document from one-token-per-row input (as a line scan
    yields after tokenizing each line): all its tokens, repeats kept, sorted.

    Rows with a NULL token mark documents without tokens and give an empty
    array.
    """
    return tokens.groupBy(*doc_keys).agg(
        F.array_sort(F.collect_list("token")).alias("tokens")
    )


def candidate_classes(
    model: NaiveBayesModel, prepared: DataFrame, doc_keys: Sequence[str]
) -> DataFrame:
    """Every prepared document paired with every class of its model and the
    class's log prior; documents with empty token arrays included."""
    k = list(model.keys)
    classes = model.class_scoring_table().select(*k, "candidate", "log_prior")
    return pair_with_classes(prepared.select(*k, *doc_keys), classes, k).select(
        *k, *doc_keys, "candidate", "log_prior"
    )


def term_uses(docs: DataFrame, doc_keys: Sequence[str], tokens: Column) -> DataFrame:
    """(doc_keys, term, tf): every token occurrence with a ``tf`` of 1, without a shuffle.

    ``tokens`` is the array of a row's tokens. One more term per row, a length
    term, has the number of its tokens as ``tf``, so a document without tokens
    has a row as well. Length terms start with a space, which no token holds.
    There are ``LENGTH_TERMS`` of them, dealt out by document key, so that a
    join on the term doesn't bring all documents together.
    """
    number = F.pmod(F.xxhash64(*doc_keys), F.lit(LENGTH_TERMS))
    rows = docs.select(*doc_keys, tokens.alias("_tokens")).select(
        *doc_keys,
        F.size("_tokens").alias("_n"),
        F.explode(F.concat(F.array(F.concat(F.lit(" "), number)), "_tokens")).alias("term"),
    )
    uses = F.when(is_token(F.col("term")), 1).otherwise(F.col("_n"))
    return rows.select(*doc_keys, "term", uses.alias("tf"))


def document_terms(docs: DataFrame, doc_keys: Sequence[str], tokens: Column) -> DataFrame:
    """:func:`term_uses` added up: one row for each term of a document. Rows of
    ``docs`` that share a document key are pooled."""
    return term_uses(docs, doc_keys, tokens).groupBy(*doc_keys, "term").agg(F.sum("tf").alias("tf"))


def is_token(term: Column) -> Column:
    """Whether a term is a token rather than a document's length."""
    return ~term.startswith(" ")


def terms_of_texts(docs: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """:func:`document_terms` of all documents whose ``text`` is not empty."""
    return document_terms(docs.where(F.col("text") != ""), doc_keys, tokenize(F.col("text")))


def uses_in_texts(docs: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """:func:`term_uses` of all documents whose ``text`` is not empty."""
    return term_uses(docs.where(F.col("text") != ""), doc_keys, tokenize(F.col("text")))


def weight_per_use(smoothing: float) -> Column:
    """What each use of a term adds to the score of a class, from a row of :func:`class_counts`."""
    alpha = F.lit(float(smoothing))
    length = F.log(alpha) - F.log(F.col("n_tokens") + alpha * F.col("vocabulary"))
    return F.when(F.col("n").isNotNull(), F.log1p(F.col("n") / alpha)).otherwise(length)


def class_weights(model: NaiveBayesModel) -> DataFrame:
    """(keys, term, candidate, per_use, once): what a term adds to the score of
    a class, for each use and once per document.

    A class that can't be predicted, for want of documents or tokens, has no rows.
    """
    per_use = weight_per_use(model.smoothing).alias("per_use")
    return class_counts(model).select(*model.keys, "term", "candidate", per_use, "once")


def class_counts(model: NaiveBayesModel) -> DataFrame:
    """(keys, term, candidate, n, n_tokens, vocabulary, once): the rows of :func:`class_weights`
    with the counts that their weights follow from, whatever the smoothing.

    A token has its count ``n`` in the class, a length term the class's ``n_tokens`` and ``vocabulary``.
    """
    k = list(model.keys)
    classes = model.class_scoring_table()
    # Saved counts may name classes without documents, which have no prior.
    known = broadcast_if_small(classes.select(*k, F.col("candidate").alias("label")))
    nothing = F.lit(None).cast("double")
    seen = model.token_counts.join(known, [*k, "label"], "left_semi").select(
        *k,
        F.col("token").alias("term"),
        F.col("label").alias("candidate"),
        F.col("n").cast("double").alias("n"),
        nothing.alias("n_tokens"),
        nothing.alias("vocabulary"),
        F.lit(0.0).alias("once"),
    )
    number = F.explode(F.sequence(F.lit(0), F.lit(LENGTH_TERMS - 1)))
    lengths = classes.select("*", number.alias("_number")).select(
        *k,
        F.concat(F.lit(" "), F.col("_number")).alias("term"),
        "candidate",
        nothing.alias("n"),
        F.col("n_tokens").cast("double").alias("n_tokens"),
        F.col("vocabulary").cast("double").alias("vocabulary"),
        F.col("log_prior").alias("once"),
    )
    return seen.unionByName(lengths)


def token_scores(
    model: NaiveBayesModel, prepared: DataFrame, doc_keys: Sequence[str]
) -> DataFrame:
    """Per distinct token of each document and each class: its ``tf`` and
    ``log_p = ln((n_ct + 1) / D_c)``, unseen tokens included.

    This is the dense, per-token view used to explain and cross-check scores;
    its size is distinct tokens × classes per document. A token meets its counts in
    all classes at once, before it is paired with them, so the shuffles move only one
    row for each token of a document.
    """
    k = list(model.keys)
    dk = list(doc_keys)
    classes = model.class_scoring_table().select(*k, "candidate", "log_denom")
    terms = document_terms(prepared, [*k, *dk], F.col("tokens")).where(is_token(F.col("term")))
    weight = F.struct("label", F.log1p(F.col("n").cast("double")))
    seen = model.token_counts.groupBy(*k, "token").agg(F.map_from_entries(F.collect_list(weight)).alias("_seen"))
    found = terms.withColumnRenamed("term", "token").join(seen, [*k, "token"], "left")
    return pair_with_classes(found, classes, k).withColumn("_w", F.try_element_at("_seen", "candidate")).select(
        *k,
        *dk,
        "candidate",
        "token",
        F.col("tf").cast("long").alias("tf"),
        (F.coalesce(F.col("_w"), F.lit(0.0)) - F.col("log_denom")).alias("log_p"),
    )


def score_documents(
    model: NaiveBayesModel, prepared: DataFrame, doc_keys: Sequence[str]
) -> DataFrame:
    """(keys, doc_keys, candidate, log_score) for every document and class.

    ``prepared`` holds one row per document with a ``tokens`` array (and the
    model key columns when the model has keys).
    """
    terms = term_uses(prepared, [*model.keys, *doc_keys], F.col("tokens"))
    return score_terms(terms, class_weights(model), doc_keys, model.keys)


def score_texts(model: NaiveBayesModel, docs: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """As :func:`score_documents` for documents given as ``text``."""
    terms = uses_in_texts(docs, [*model.keys, *doc_keys])
    return score_terms(terms, class_weights(model), doc_keys, model.keys)


def _common_and_rare(
    weights: DataFrame, keys: Sequence[str], per_use: Column, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """``weights`` in two parts: the heaviest terms, with ``max_rows`` rows at most, and
    all others, or None if there are none. A token's weight grows with its use.

    The others have one row for each term, with the rest of the columns in the list ``_classes``."""
    on = [*keys, "term"]
    columns = [c for c in weights.columns if c not in on]
    level = F.floor(F.log1p(F.max(F.abs(per_use))) * 20).alias("_level")
    by_level = weights.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"), level).groupBy("_level")
    lowest, n = None, 0
    for heavy, size in by_level.agg(F.sum("_n")).orderBy(F.desc("_level")).collect():
        n += size
        if n > max_rows:
            break
        lowest = heavy
    if n <= max_rows:
        return weights, None
    # Both parts and the list of common terms are taken from it.
    by_term = weights.groupBy(*on).agg(F.collect_list(F.struct(*columns)).alias("_classes"), level).persist(StorageLevel.MEMORY_AND_DISK)
    is_common = F.lit(False) if lowest is None else F.col("_level") >= lowest
    return by_term.where(is_common).select(*on, F.inline("_classes")), by_term.where(~is_common).select(*on, "_classes")


def score_terms(
    terms: DataFrame,
    weights: DataFrame,
    doc_keys: Sequence[str],
    keys: Sequence[str] = (),
    candidate: Sequence[str] = ("candidate",),
    per_use: dict[str, Column] | None = None,
    max_common: int = MAX_COMMON_WEIGHTS,
) -> DataFrame:
    """(keys, doc_keys, candidate, log_score) from :func:`term_uses` or
    :func:`document_terms` and :func:`class_weights`.

    ``keys`` are columns of both sides that say which model a document meets.
    To score every document with several models at once, leave them out and
    name the column that tells the models apart in ``candidate``. Models that
    differ in nothing but what a use adds can share rows of ``weights``:
    ``per_use`` maps the name of each score to its weights, computed from a row.

    The model's heaviest terms, ``max_common`` rows of ``weights`` at most, are
    broadcast. What they add to a document is summed up before any shuffle, if
    its terms lie together. Only uses of other terms are shuffled to the model
    and back to their document, as one row each for all classes.
    """
    per_use = per_use or {"log_score": F.col("per_use")}
    key, on = [*keys, *doc_keys], [*keys, "term"]
    group = [*key, *candidate]
    weighed = lambda rows, *others: rows.select(*others, *candidate, "once", *[w.alias(name) for name, w in per_use.items()])
    added = lambda rows: rows.select(*group, "once", *[(F.col("tf") * F.col(name)).alias(name) for name in per_use])
    # Pooled rows have a length term each, but the prior, which is never above 0, counts once.
    once = F.min("once")
    common, rare = _common_and_rare(weights, keys, next(iter(per_use.values())), max_common)
    used = added(terms.join(F.broadcast(weighed(common, *on)), on))
    if rare is not None:
        others = terms.join(F.broadcast(common.select(*on).distinct()), on, "left_anti")
        met = others.join(rare, on).select(*key, "tf", "_classes").repartition(*key)
        sums = added(weighed(met.select(*key, "tf", F.inline("_classes")), *key, "tf")).groupBy(*group)
        used = used.unionByName(sums.agg(once.alias("once"), *[F.sum(name).alias(name) for name in per_use]))
    return used.groupBy(*group).agg(*[(F.sum(name) + once).alias(name) for name in per_use])


def predict(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Best class per document: highest ``log_score``, an exact tie going to
    the smallest label in code-point order."""
    best = F.min(F.struct((-F.col("log_score")).alias("neg"), F.col("candidate")))
    return (
        scores.groupBy(*group_keys)
        .agg(best.alias("_best"))
        .select(
            *group_keys,
            F.col("_best.candidate").alias("predicted"),
            (-F.col("_best.neg")).alias("log_score"),
        )
    )


def prediction_margins(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Best and runner-up class per document and the gap between their scores.

    Each document has one score per class, so the per-document list that is
    sorted here is bounded by the number of classes.
    """
    ranked = F.array_sort(
        F.collect_list(F.struct((-F.col("log_score")).alias("neg"), F.col("candidate")))
    )
    agg = scores.groupBy(*group_keys).agg(F.slice(ranked, 1, 2).alias("_top"))
    best = F.col("_top").getItem(0)
    second = F.get(F.col("_top"), 1)
    return agg.select(
        *group_keys,
        best["candidate"].alias("predicted"),
        (-best["neg"]).alias("best_score"),
        second["candidate"].alias("runner_up"),
        (second["neg"] - best["neg"]).alias("margin"),
    )


def class_posteriors(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Normalised posterior per document and class, computed stably as
    ``exp(s − m − ln Σ exp(s − m))`` with ``m`` the document's best score."""
    doc = Window.partitionBy(*group_keys)
    m = F.max("log_score").over(doc)
    shifted = scores.withColumn("_d", F.col("log_score") - m)
    lse = F.log(F.sum(F.exp("_d")).over(doc))
    return shifted.select(
        *group_keys, "candidate", F.exp(F.col("_d") - lse).alias("posterior")
    )
