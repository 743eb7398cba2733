"""Choosing training documents and splitting them into train and test parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small, small_table
from textbayes.functions.ranking import hash_fraction, hash_order_cuts
from textbayes.functions.text import hex_md5


def selected_labels(catalog: DataFrame) -> DataFrame:
    """Labels the class catalogue marks as selected for training."""
    return catalog.where(F.col("selected")).select("label").distinct()


def select_classes(docs: DataFrame, labels: list[str]) -> DataFrame:
    """Documents whose label is one of ``labels`` (byte-exact)."""
    return docs.where(F.col("label").isin(list(labels)))


def select_training_classes(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Training documents: files directly under ``train/<label>/`` whose label
    equals a selected catalogue label byte for byte.

    Deeper files (``train/<label>/archive/...``) and directories missing from
    the catalogue are left out; empty and unreadable files stay in, since
    they count towards the priors.
    """
    labels = broadcast_if_small(selected_labels(catalog))
    return docs.where((F.col("split") == "train") & (F.col("depth") == 1)).join(
        labels, "label", "left_semi"
    )


def stratified_split(
    docs: DataFrame,
    train_pct: int = 70,
    *,
    label: str = "label",
    order_key: str = "doc_id",
) -> DataFrame:
    """Adds ``split`` = 'train' or 'test', exactly ``ceil(train_pct% · n)`` of
    each class's ``n`` documents going to train.

    Within a class documents are numbered from 1 by the hex MD5 of
    ``order_key`` then ``order_key``; number ``k`` is for training when
    ``(k - 1) · 100 < train_pct · n``, i.e. when its key is at most the
    class's cut key (see :func:`hash_order_cuts`). The cuts, one row per
    class, are computed once, broadcast and compared row by row, so the
    documents themselves are never shuffled or sorted.
    """
    keyed = docs.withColumn("_h", hex_md5(F.col(order_key).cast("string")))
    cuts = small_table(
        hash_order_cuts(keyed, [label], "_h", order_key, [train_pct]).select(label, "cut_hash", "cut_tie")
    )
    is_train = F.struct(F.col("_h"), F.col(order_key)) <= F.struct(F.col("cut_hash"), F.col("cut_tie"))
    return (
        keyed.join(cuts, label)
        .withColumn("split", F.when(F.coalesce(is_train, F.lit(False)), "train").otherwise("test"))
        .drop("_h", "cut_hash", "cut_tie")
    )


def approx_stratified_split(
    docs: DataFrame, train_pct: int = 70, *, label: str = "label", doc_id: str = "doc_id"
) -> DataFrame:
    """Shuffle-free split: a document goes to train when the MD5 of its
    (label, doc_id) falls below ``train_pct``%.

    Each document's side depends on its own key only, so the split is stable
    as the corpus grows; class shares are exact only in expectation.
    """
    key = F.concat_ws("\u0000", F.col(label), F.col(doc_id))
    is_train = hash_fraction(key) < train_pct / 100.0
    return docs.withColumn("split", F.when(is_train, "train").otherwise("test"))
