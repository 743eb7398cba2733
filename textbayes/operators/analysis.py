"""Inspecting corpora and models, and estimating a model's accuracy.

Model-selection jobs (k-fold cross-validation, learning curves) fit all their
models in one job: each training document is tagged with the models it
trains, token counts are taken once per distinct tag, and only those count
rows (never the texts) are fanned out to the models. Scoring and evaluation
then run once, keyed by the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small, small_table
from textbayes.functions.ranking import hash_order_cuts, rank_by_hash
from textbayes.functions.text import hex_md5, tokenize
from textbayes.operators.evaluation import macro_metrics
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import (
    class_counts,
    class_weights,
    is_token,
    predict,
    prediction_margins,
    score_terms,
    terms_of_texts,
    uses_in_texts,
    weight_per_use,
)
from textbayes.session import shared_dir

# ---------------------------------------------------------------------------
# Positions and rankings


def with_global_position(df: DataFrame, order_cols: Sequence[str], name: str = "pos") -> DataFrame:
    """Adds the 1-based position of each row in the order of ``order_cols``
    (which must identify rows uniquely).

    ``orderBy`` range-partitions and sorts rows over all tasks. Each row then
    gets its partition's offset (rows in earlier partitions, a table of one
    row per partition) plus its place inside the partition. The sorted rows
    are checkpointed first so that both uses see the same partitioning.
    """
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_off")
    )


def top_tokens(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens per label, ties by token code point.

    A row-number filter over a window lets Spark cut each group to ``k``
    rows before the shuffle, so a large class ships only its local top ``k``.
    """
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("token"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "token", "n")
    )


def most_indicative_tokens(model: NaiveBayesModel, k: int = 20) -> DataFrame:
    """Per class, the ``k`` seen tokens whose log likelihood most exceeds
    the best log likelihood any *other* class gives them.

    For a token, the best other class is either another class that saw it
    (the top two seen values per token decide) or the class with the
    smallest denominator among those that never saw it (``1 / D``). Both
    are found per token from at most one row per class.
    """
    # Classes by increasing denominator: the first one that did not see a
    # token gives it the best unseen likelihood.
    place = F.row_number().over(Window.orderBy("denom", "label"))
    totals = model.class_totals().select("label", "denom", place.alias("place"))
    seen = model.token_counts.join(broadcast_if_small(totals), "label").select(
        "label", "token", "place", (F.log1p(F.col("n").cast("double")) - F.log(F.col("denom"))).alias("v")
    )
    missing = F.aggregate(F.array_sort(F.collect_list("place")), F.lit(1), lambda first, p: F.when(p == first, first + 1).otherwise(first))
    per_token = seen.groupBy("token").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("v")).alias("neg"), F.col("label").alias("l")))), 1, 2).alias("top"),
        missing.alias("place"),
    )
    unseen = broadcast_if_small(totals.select("place", F.col("denom").alias("_unseen_denom")))
    per_token = per_token.join(unseen, "place", "left").drop("place")
    best_seen_other = F.when(
        F.col("top").getItem(0)["l"] == F.col("label"), -F.get(F.col("top"), 1)["neg"]
    ).otherwise(-F.col("top").getItem(0)["neg"])
    unseen_other = -F.log(F.col("_unseen_denom"))
    other = F.greatest(best_seen_other, unseen_other)
    lifts = seen.join(per_token, "token").select("label", "token", (F.col("v") - other).alias("lift")).where("lift IS NOT NULL")
    w = Window.partitionBy("label").orderBy(F.col("lift").desc(), F.col("token"))
    return (
        lifts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "token", "lift")
    )


# ---------------------------------------------------------------------------
# Coverage and profiles


def oov_rates(prepared: DataFrame, counts: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Per document: tokens, occurrences of tokens no class has seen, and
    their share (NULL for a document without tokens)."""
    dk = list(doc_keys)
    vocab = counts.select("token").distinct()
    tf = (
        prepared.select(*dk, F.explode("tokens").alias("token"))
        .groupBy(*dk, "token")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    unseen = tf.join(vocab, "token", "left_anti").groupBy(*dk).agg(F.sum("tf").alias("_u"))
    return (
        prepared.select(*dk, F.size("tokens").cast("long").alias("n_tokens"))
        .join(unseen, dk, "left")
        .select(
            *dk,
            "n_tokens",
            F.coalesce(F.col("_u"), F.lit(0)).cast("long").alias("n_unseen"),
        )
        .withColumn(
            "unseen_share",
            F.when(F.col("n_tokens") > 0, F.col("n_unseen") / F.col("n_tokens")),
        )
    )


def corpus_statistics(entries: DataFrame) -> DataFrame:
    """Per (split, label): files, files without tokens, bytes of content
    (NULL content counts 0), token occurrences and distinct tokens."""
    with_tokens = entries.select(
        "split",
        "label",
        F.coalesce(F.octet_length("content"), F.lit(0)).alias("_bytes"),
        tokenize(F.col("text")).alias("_tokens"),
    )
    files = with_tokens.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.size("_tokens") == 0).alias("n_empty"),
        F.sum("_bytes").cast("long").alias("n_bytes"),
        F.sum(F.size("_tokens")).cast("long").alias("n_tokens"),
    )
    distinct = (
        with_tokens.select("split", "label", F.explode("_tokens").alias("token"))
        .distinct()
        .groupBy("split", "label")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return files.join(distinct, ["split", "label"], "left").select(
        "split",
        "label",
        "n_files",
        "n_empty",
        "n_bytes",
        "n_tokens",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
    )


# ---------------------------------------------------------------------------
# Sketches


def approx_class_vocabulary(train: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct tokens per label estimated with HyperLogLog++.

    Labels whose estimate is below ``exact_below`` are counted exactly in a
    second pass over those labels only, so small classes get exact figures.
    """
    tokens = train.select("label", F.explode(tokenize(F.col("text"))).alias("token"))
    approx = tokens.groupBy("label").agg(F.approx_count_distinct("token", rsd).alias("approx_distinct"))
    small = approx.where(F.col("approx_distinct") < exact_below).select("label")
    exact = (
        tokens.join(broadcast_if_small(small), "label", "left_semi")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return approx.join(exact, "label", "left").select(
        "label", F.coalesce(F.col("_exact"), F.col("approx_distinct")).cast("long").alias("approx_distinct")
    )


def approx_top_tokens(train: DataFrame, k: int = 20, tracked: int = 10_000, min_share: float = 0.007) -> DataFrame:
    """Heavy-hitter tokens per label from one mergeable frequency sketch.

    The sketch follows ``tracked`` tokens of each label, whatever its size;
    an estimate is off by about ``1 / tracked`` of the label's occurrences at
    most. Tokens estimated under ``min_share`` of them are not reported.
    """
    found = (
        train.select("label", F.explode(tokenize(F.col("text"))).alias("token"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("_N"), F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("_top"))
    )
    return found.select("label", "_N", F.inline("_top").alias("token", "est_n")).where(
        F.col("est_n") >= F.col("_N") * min_share
    ).drop("_N")


def approx_length_quantiles(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of document length in tokens per label,
    from Spark's mergeable quantile sketch (rank error ``1 / accuracy``)."""
    lengths = train.select("label", F.size(tokenize(F.col("text"))).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9], accuracy)
    return lengths.groupBy("label").agg(q.alias("_q")).select(
        "label", F.col("_q").getItem(0).cast("long").alias("p50"), F.col("_q").getItem(1).cast("long").alias("p90")
    )


# ---------------------------------------------------------------------------
# Model selection


def _hash_ranked(train: DataFrame) -> DataFrame:
    """Training documents numbered per label by MD5 of doc_id, then doc_id."""
    keyed = train.select("path", "label", "doc_id", "text", hex_md5(F.col("doc_id")).alias("_h"))
    # Used to fit the models, to pick the held-out documents and to count
    # them, so the ranking is computed once.
    return rank_by_hash(keyed, ["label"], "_h", ["doc_id"], position="k", group_size="n").persist(
        StorageLevel.MEMORY_AND_DISK
    )


def hash_folds(train: DataFrame, folds: int = 5) -> DataFrame:
    """Training documents with the ``fold`` that :func:`kfold_cross_validation` puts them into."""
    return _hash_ranked(train).withColumn("fold", ((F.col("k") - 1) % folds).cast("int"))


def _fit_tagged(
    tagged: DataFrame, model_col: str, train_models: Column, *, strict: bool = True
) -> NaiveBayesModel:
    """Fits one model per value of ``model_col``. ``train_models`` is each
    document's array of models it trains. Counts are taken once per
    distinct array and only the count rows are fanned out."""
    base = tagged.select("label", "text", train_models.alias("_models"))
    doc_counts = (
        base.groupBy("label", "_models").agg(F.count(F.lit(1)).alias("_n"))
        .select("label", "_n", F.explode("_models").alias(model_col))
        .groupBy(model_col, "label").agg(F.sum("_n").cast("long").alias("n_docs"))
    )
    token_counts = (
        base.select("label", "_models", F.explode(tokenize(F.col("text"))).alias("token"))
        .groupBy("label", "_models", "token").agg(F.count(F.lit(1)).alias("_n"))
        .select("label", "token", "_n", F.explode("_models").alias(model_col))
        .groupBy(model_col, "label", "token").agg(F.sum("_n").cast("long").alias("n"))
    )
    model = NaiveBayesModel(doc_counts, token_counts, (model_col,)).materialize()
    return model.check() if strict else model


def _held_out_terms(tagged: DataFrame, model_col: str, test_models: Column) -> DataFrame:
    """Terms of the held-out documents with non-empty text, once for each model
    that tests them."""
    terms = uses_in_texts(tagged.select("label", "doc_id", "text", test_models.alias("_models")), ["label", "doc_id", "_models"])
    return terms.select("label", "doc_id", "term", "tf", F.explode("_models").alias(model_col))


def kfold_cross_validation(train: DataFrame, folds: int = 5) -> DataFrame:
    """Accuracy and macro F1 per fold; fold = (k − 1) mod ``folds`` with ``k``
    the document's number in its class by MD5 of doc_id."""
    ranked = _hash_ranked(train).withColumn("_fold", ((F.col("k") - 1) % folds).cast("int"))
    all_folds = F.sequence(F.lit(0), F.lit(folds - 1))
    trains = F.filter(all_folds, lambda f: f != F.col("_fold"))
    model = _fit_tagged(ranked, "fold", trains)
    held = _held_out_terms(ranked, "fold", F.array(F.col("_fold")))
    scores = score_terms(held, class_weights(model), ["label", "doc_id"], ["fold"])
    predictions = predict(scores, ["fold", "label", "doc_id"]).cache()
    counts = predictions.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("predicted") == F.col("label")).alias("n_correct")
    )
    macro = macro_metrics(predictions, ["fold"]).select("fold", F.col("f1").alias("macro_f1"))
    return counts.join(macro, "fold").select(
        F.col("fold").cast("int"),
        "n_docs",
        "n_correct",
        (F.col("n_correct") / F.col("n_docs")).alias("accuracy"),
        "macro_f1",
    )


def smoothing_trials(train: DataFrame, smoothings: Sequence[float], folds: int = 5) -> DataFrame:
    """Every training document with non-empty text as the model without its
    fold predicts it, once per smoothing: (path, label, doc_id, smoothing,
    predicted, margin).

    ``margin`` is the score of the predicted class minus that of the document's
    own, or NULL if the model can't predict that one, because no document of it
    outside the fold has a token. The folds are those of
    :func:`kfold_cross_validation`. All smoothings share one count of the
    training documents, one join and one row for each document and class.
    """
    ranked = hash_folds(train, folds)
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    model = _fit_tagged(ranked, "fold", others, strict=False)
    names = [f"_score_{i}" for i in range(len(smoothings))]
    doc = ["path", "label", "doc_id"]
    per_use = {name: weight_per_use(s) for name, s in zip(names, smoothings)}
    scores = score_terms(uses_in_texts(ranked, ["fold", *doc]), class_counts(model), doc, ["fold"], per_use=per_use)

    def trial(name: str, smoothing: float) -> Column:
        best = F.min(F.struct((-F.col(name)).alias("neg"), F.col("candidate")))
        own = F.max(F.when(F.col("candidate") == F.col("label"), F.col(name)))
        return F.struct(F.lit(float(smoothing)).alias("smoothing"), best.alias("_best"), own.alias("_own"))

    trials = scores.groupBy("fold", *doc).agg(F.array(*map(trial, names, smoothings)).alias("_trials"))
    return trials.select(*doc, F.inline("_trials")).select(
        *doc, "smoothing", F.col("_best.candidate").alias("predicted"), (-F.col("_best.neg") - F.col("_own")).alias("margin")
    )


def held_out_margins(train: DataFrame, folds: int = 5) -> DataFrame:
    """Every training document with non-empty text as the model without its fold predicts it:
    (path, label, doc_id, predicted, margin), with the folds of :func:`kfold_cross_validation`.

    ``margin`` is the score of the predicted class minus that of the runner-up, NULL without one.
    """
    ranked = hash_folds(train, folds)
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    model = _fit_tagged(ranked, "fold", others, strict=False)
    doc = ["path", "label", "doc_id"]
    scores = score_terms(uses_in_texts(ranked, ["fold", *doc]), class_weights(model), doc, ["fold"])
    return prediction_margins(scores, ["fold", *doc]).select(*doc, "predicted", "margin")


def accuracy_by_coverage(margins: DataFrame) -> DataFrame:
    """Accuracy over the surest 10%, 20%, ... 100% of predictions.

    ``margins`` has label, doc_id, predicted and margin, as from
    :func:`prediction_margins`; rows without a margin are left out.
    """
    ranked = margins.where(F.col("margin").isNotNull()).select(
        (-F.round("margin", 6)).alias("_order"), "label", "doc_id", "predicted"
    )
    placed = with_global_position(ranked, ["_order", "label", "doc_id"], "pos")
    n = placed.count()
    tenth = F.floor((F.col("pos") - 1) * 10 / F.lit(n)).cast("int")
    tenths = placed.groupBy(tenth.alias("_tenth")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_order").alias("_last"),
        F.count_if(F.col("predicted") == F.col("label")).alias("_correct"),
    )
    within = F.explode(F.sequence((F.col("_tenth") + 1) * 10, F.lit(100), F.lit(10)))
    return tenths.select("*", within.alias("coverage_pct")).groupBy("coverage_pct").agg(
        F.sum("_n").alias("n_kept"),
        # 0.0 rather than -0.0 for a tie.
        (F.lit(0.0) - F.max("_last")).alias("min_margin"),
        F.sum("_correct").alias("n_correct"),
        (F.sum("_correct") / F.sum("_n")).alias("accuracy"),
    )


def misleading_tokens(model: NaiveBayesModel, docs: DataFrame, k: int = 10) -> DataFrame:
    """For each wrongly predicted document of a class that the model knows, the
    ``k`` tokens that spoke most for the predicted class and against its own.

    ``pull`` is what all uses of a token add to the gap between both classes'
    scores; only tokens with a positive pull are listed.
    """
    doc = ["label", "doc_id"]
    terms = terms_of_texts(docs, doc)
    classes = model.class_scoring_table().select("candidate", "log_denom")
    classes = small_table(classes)
    wrong = (
        predict(score_terms(terms, class_weights(model), doc), doc)
        .where(F.col("predicted") != F.col("label"))
        .join(classes.toDF("label", "_own_denom"), "label")
        .join(classes.toDF("predicted", "_denom"), "predicted")
    )
    counts = model.token_counts
    used = (
        terms.where(is_token(F.col("term")))
        .join(wrong, doc)
        .join(counts.select(F.col("label").alias("predicted"), F.col("token").alias("term"), F.col("n").alias("_n")), ["predicted", "term"], "left")
        .join(counts.select("label", F.col("token").alias("term"), F.col("n").alias("_own_n")), ["label", "term"], "left")
    )
    smoothing = F.lit(float(model.smoothing))
    log_p = lambda n, denom: F.log(F.coalesce(F.col(n), F.lit(0)) + smoothing) - F.col(denom)
    pull = F.round(F.col("tf") * (log_p("_n", "_denom") - log_p("_own_n", "_own_denom")), 6)
    order = Window.partitionBy(*doc).orderBy(F.col("pull").desc(), "token")
    return (
        used.select(*doc, "predicted", F.col("term").alias("token"), "tf", pull.alias("pull"))
        .where(F.col("pull") > 0)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*doc, "predicted", "rank", "token", "tf", "pull")
    )


def learning_curve(train: DataFrame, train_pcts: Sequence[int]) -> DataFrame:
    """Held-out accuracy per training share. For share ``p`` a document with
    number ``k`` in a class of ``n`` trains when ``(k − 1)·100 < p·n``, that
    is when its (MD5 of doc_id, doc_id) is at most the class's cut key for
    ``p``; the cuts (one per class and share) are found from key columns
    alone and compared row by row."""
    keyed = train.select("path", "label", "doc_id", "text", hex_md5(F.col("doc_id")).alias("_h"))
    cuts = hash_order_cuts(keyed, ["label"], "_h", "doc_id", train_pcts)
    per_label = small_table(
        cuts.groupBy("label").agg(F.collect_list(F.struct("share", "cut_hash", "cut_tie")).alias("_cuts"))
    )
    # Read to fit the models, to pick the held-out documents and to count
    # them: persisted so the texts are scanned once.
    tagged = keyed.join(per_label, "label").persist(StorageLevel.MEMORY_AND_DISK)
    key = F.struct(F.col("_h"), F.col("doc_id"))

    def trains_at(c: Column) -> Column:
        return F.coalesce(c["cut_hash"].isNotNull() & (key <= F.struct(c["cut_hash"], c["cut_tie"])), F.lit(False))

    trains = F.transform(F.filter("_cuts", trains_at), lambda c: c["share"])
    tests = F.transform(F.filter("_cuts", lambda c: ~trains_at(c)), lambda c: c["share"])
    # A small share may hold only empty documents of a class; that class
    # then cannot be scored at that share and is left out of its candidates.
    model = _fit_tagged(tagged, "train_pct", trains, strict=False)
    held = _held_out_terms(tagged, "train_pct", tests)
    scores = score_terms(held, class_weights(model), ["label", "doc_id"], ["train_pct"])
    predictions = predict(scores, ["train_pct", "label", "doc_id"])
    n_train = tagged.select(F.explode(trains).alias("train_pct")).groupBy("train_pct").agg(
        F.count(F.lit(1)).alias("n_train")
    )
    tested = predictions.groupBy("train_pct").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("predicted") == F.col("label")).alias("n_correct")
    )
    shares = train.sparkSession.createDataFrame([(int(p),) for p in train_pcts], "train_pct int")
    return (
        shares.join(n_train, "train_pct", "left")
        .join(tested, "train_pct", "left")
        .select(
            F.col("train_pct").cast("int"),
            F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
            F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
            F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        )
        .withColumn(
            "accuracy",
            F.when(F.col("n_test") == 0, F.lit(float("nan"))).otherwise(F.col("n_correct") / F.col("n_test")),
        )
    )
