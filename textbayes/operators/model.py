"""The multinomial naive Bayes model, kept as two distributed count tables.

For class ``c`` with ``N_c`` training documents and ``n_ct`` occurrences of
token ``t``:

* prior ``N_c / Σ N``, not smoothed;
* denominator ``D_c = Σ_t (n_ct + 1)``, i.e. the tokens of ``c`` plus the
  distinct tokens *of c* (the class's own vocabulary). The textbook variant,
  ``vocabulary="global"``, uses the distinct tokens of all classes instead;
* likelihood ``(n_ct + 1) / D_c``, and ``1 / D_c`` for a token ``c`` never
  saw, even one no class saw.

Several models can live in one pair of tables: ``keys`` name the columns that
say which model a row belongs to (a fold, a training share, a saved run), so
that cross-validation fits all folds in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small


class EmptyClassError(ValueError):
    """A class has training documents but not a single token."""


@dataclass(frozen=True)
class NaiveBayesModel:
    """``doc_counts`` (keys, label, n_docs) and ``token_counts`` (keys, label,
    token, n) are the whole model; everything else derives from them.
    ``smoothing`` is what each count is raised by, 1 unless tuned."""

    doc_counts: DataFrame
    token_counts: DataFrame
    keys: tuple[str, ...] = field(default=())
    vocabulary: str = "class"
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if self.vocabulary not in ("class", "global"):
            raise ValueError("vocabulary must be 'class' or 'global'")
        if not self.smoothing > 0:
            raise ValueError("smoothing must be above 0")

    def with_vocabulary(self, vocabulary: str) -> NaiveBayesModel:
        return replace(self, vocabulary=vocabulary)

    def with_smoothing(self, smoothing: float) -> NaiveBayesModel:
        return replace(self, smoothing=smoothing)

    def materialize(self) -> NaiveBayesModel:
        """The same model with both count tables persisted (memory, spilling
        to disk), so that scoring, checks and per-class tables reuse one
        count of the training data instead of recounting it per action.

        The per-class table is derived from the persisted counts and kept
        too; it has one row per class and model.
        """
        doc_counts = self.doc_counts.persist(StorageLevel.MEMORY_AND_DISK)
        token_counts = self.token_counts.persist(StorageLevel.MEMORY_AND_DISK)
        model = replace(self, doc_counts=doc_counts, token_counts=token_counts)
        classes = model._class_table().persist(StorageLevel.MEMORY_AND_DISK)
        classes.count()
        object.__setattr__(model, "_classes", classes)
        return model

    # -- per-class statistics --------------------------------------------

    def priors(self) -> DataFrame:
        """(keys, label, prior): each class's unsmoothed share of documents.

        The total is a window sum over the class table of each model, which
        has one row per class.
        """
        k = list(self.keys)
        total = F.sum("n_docs").over(Window.partitionBy(*k))
        return self.doc_counts.select(*k, "label", (F.col("n_docs") / total).alias("prior"))

    def class_totals(self) -> DataFrame:
        """(keys, label, n_tokens, n_distinct, denom) for classes with tokens."""
        k = list(self.keys)
        totals = self.token_counts.groupBy(*k, "label").agg(
            F.sum("n").cast("long").alias("n_tokens"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        if self.vocabulary == "class":
            extra = F.col("n_distinct")
        elif k:
            vocab = self.token_counts.select(*k, "token").distinct().groupBy(*k).agg(
                F.count(F.lit(1)).alias("_vocab")
            )
            totals = totals.join(broadcast_if_small(vocab), k)
            extra = F.col("_vocab")
        else:
            # One number: the distinct tokens over all classes together.
            extra = F.lit(self.token_counts.select("token").distinct().count())
        return totals.select(
            *k,
            "label",
            "n_tokens",
            "n_distinct",
            (F.col("n_tokens") + (extra if self.smoothing == 1 else extra * self.smoothing)).alias("denom"),
        )

    def unseen_likelihoods(self) -> DataFrame:
        """(keys, label, p_unseen = smoothing / denom)."""
        return self.class_totals().select(
            *self.keys, "label", (F.lit(float(self.smoothing)) / F.col("denom")).alias("p_unseen")
        )

    def token_likelihoods(self) -> DataFrame:
        """(keys, label, token, p = (n + smoothing) / denom) for every seen pair.

        The class side of the join has one row per class and is broadcast.
        """
        k = list(self.keys)
        totals = broadcast_if_small(self.class_totals().select(*k, "label", "denom"))
        return self.token_counts.join(totals, [*k, "label"]).select(
            *k, "label", "token", ((F.col("n") + F.lit(float(self.smoothing))) / F.col("denom")).alias("p")
        )

    def classes(self) -> DataFrame:
        """One row per class with documents: n_docs, prior, n_tokens,
        n_distinct, denom and p_unseen (NULL token figures for a class
        without tokens; :meth:`check` rejects those)."""
        cached = self.__dict__.get("_classes")
        return cached if cached is not None else self._class_table()

    def release(self) -> None:
        """Drops the tables :meth:`materialize` persisted."""
        for df in (self.doc_counts, self.token_counts, self.__dict__.get("_classes")):
            if df is not None:
                df.unpersist()

    def _class_table(self) -> DataFrame:
        k = list(self.keys)
        return (
            self.priors()
            .join(self.doc_counts, [*k, "label"])
            .join(self.class_totals(), [*k, "label"], "left")
            .select(
                *k,
                "label",
                "n_docs",
                "prior",
                "n_tokens",
                "n_distinct",
                "denom",
                (F.lit(float(self.smoothing)) / F.col("denom")).alias("p_unseen"),
            )
        )

    def check(self) -> NaiveBayesModel:
        """Fails, naming them, if classes have documents but no tokens.

        Such a class would have no denominator, so no document could be
        scored against it. Runs a small job over the class table.
        """
        k = list(self.keys)
        bad = (
            self.classes()
            .where((F.col("n_docs") > 0) & F.col("denom").isNull())
            .select(*k, "label")
            .orderBy(*k, "label")
            .limit(20)
            .collect()
        )
        if bad:
            names = ", ".join(
                "/".join(str(r[c]) for c in k) + ("/" if k else "") + repr(r["label"])
                for r in bad
            )
            raise EmptyClassError(f"class has documents but no tokens: {names}")
        return self

    def class_scoring_table(self) -> DataFrame:
        """(keys, candidate, log_prior, log_denom, n_tokens, vocabulary): what scoring
        needs per class. ``vocabulary`` is the number of tokens that are smoothed.

        A class without tokens has no denominator and is not a candidate; its
        documents still count in the other classes' priors. Models that must
        not contain such classes are rejected by :meth:`check` first.
        """
        k = list(self.keys)
        return self.classes().where(F.col("denom").isNotNull()).select(
            *k,
            F.col("label").alias("candidate"),
            # A class saved with no documents is never the best one.
            F.when(F.col("prior") > 0, F.log("prior")).otherwise(float("-inf")).alias("log_prior"),
            F.log(F.col("denom")).alias("log_denom"),
            "n_tokens",
            F.round((F.col("denom") - F.col("n_tokens")) / float(self.smoothing)).alias("vocabulary"),
        )


def fit(
    doc_counts: DataFrame,
    token_counts: DataFrame,
    keys: Sequence[str] = (),
    vocabulary: str = "class",
) -> NaiveBayesModel:
    """Builds a model from its two count tables (saved or freshly counted)."""
    return NaiveBayesModel(doc_counts, token_counts, tuple(keys), vocabulary)
