"""Checks on corpus files: exact copies, train/test leakage, quarantine.

Copies are found by grouping on a SHA-256 digest and the byte length of the
content, so only 40-byte keys are shuffled, never the file bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.functions.joins import broadcast_if_small
from textbayes.functions.text import tokenize
from textbayes.sources.corpus import DEFAULT_ROOT, _is_hidden, _segments


def _content_key(content: Column) -> Column:
    return F.struct(F.sha2(content, 256).alias("sha"), F.octet_length(content).alias("len"))


def _with_bytes(entries: DataFrame) -> DataFrame:
    """Entries with non-NULL, non-empty content and their content key."""
    return entries.where(F.col("content").isNotNull() & (F.octet_length("content") > 0)).select(
        "path", "split", "label", _content_key(F.col("content")).alias("_key")
    )


def duplicate_content_groups(entries: DataFrame) -> DataFrame:
    """Groups of two or more files with identical bytes: first path (code
    point order), size, all paths sorted, and how many labels they span."""
    return (
        _with_bytes(entries)
        .groupBy("_key")
        .agg(
            F.min("path").alias("first_path"),
            F.count(F.lit(1)).alias("n_files"),
            F.array_sort(F.collect_list("path")).alias("paths"),
            F.count_distinct("label").alias("n_labels"),
        )
        .where(F.col("n_files") >= 2)
        .select("first_path", "n_files", "paths", "n_labels")
    )


def duplicate_content_members(entries: DataFrame) -> DataFrame:
    """(first_path, path, label) for every file in a group of identical
    content: the row-per-member form of :func:`duplicate_content_groups`,
    which keeps even a group holding a large share of the corpus spread
    over many tasks instead of one array."""
    keyed = _with_bytes(entries)
    groups = (
        keyed.groupBy("_key")
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .drop("_n")
    )
    return keyed.join(groups, "_key").select("first_path", "path", "label")


def train_test_leakage(entries: DataFrame) -> DataFrame:
    """Test files whose bytes equal those of at least one training file,
    with the number of such training copies and the first of them."""
    keyed = _with_bytes(entries)
    train = (
        keyed.where(F.col("split") == "train")
        .groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("n_train_copies"),
            F.min(F.struct("path", "label")).alias("_first"),
        )
    )
    return (
        keyed.where(F.col("split") == "test")
        .join(train, "_key")
        .select(
            F.col("path").alias("test_path"),
            F.col("label").alias("test_label"),
            "n_train_copies",
            F.col("_first.path").alias("first_train_path"),
            F.col("_first.label").alias("first_train_label"),
        )
    )


REASONS = (
    "outside_root",
    "hidden",
    "bad_split",
    "unreadable",
    "length_mismatch",
    "empty",
    "invalid_utf8",
    "no_tokens",
    "nested",
    "uncatalogued",
)


def validate_corpus_files(files: DataFrame, catalog: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """(path, reason) for every listed file a reader skips or cannot trust,
    with the first reason that applies in the order of ``REASONS``."""
    prefix = root.rstrip("/") + "/"
    labels = broadcast_if_small(catalog.select(F.col("label").alias("_cat")).distinct())
    segs = _segments(F.col("path"), root)
    listed = files.select(
        "path",
        "length",
        "content",
        segs.alias("_segs"),
    ).join(labels, F.try_element_at(F.col("_segs"), F.lit(-2)) == F.col("_cat"), "left")
    content = F.col("content")
    as_text = content.cast("string")
    checks = [
        ("outside_root", ~F.col("path").startswith(prefix)),
        ("hidden", _is_hidden(F.col("_segs"))),
        ("bad_split", ~F.col("_segs").getItem(0).isin("train", "test")),
        ("unreadable", content.isNull()),
        ("length_mismatch", F.col("length") != F.octet_length(content)),
        ("empty", F.octet_length(content) == 0),
        ("invalid_utf8", ~F.is_valid_utf8(as_text)),
        ("no_tokens", F.size(tokenize(F.make_valid_utf8(as_text))) == 0),
        ("nested", F.size("_segs") - 2 > 1),
        ("uncatalogued", F.col("_cat").isNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return listed.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())
