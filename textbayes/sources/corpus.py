"""The labelled corpus: one file per document, its class is its directory.

A corpus is laid out as ``<root>/<split>/<class>/<file>``. It reaches these
functions as a *file listing*: a DataFrame with ``path`` (string) and
``content`` (binary), which is what ``spark.read.format("binaryFile")``
yields for a directory tree (see :mod:`textbayes.sources.files`) and what a
table of harvested files holds.

Paths are taken byte for byte: no percent-decoding, case folding, trimming
or Unicode normalisation, so a decomposed and a composed spelling of one
directory name are two different classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import decode_utf8, split_lines

DEFAULT_ROOT = "/corpus"


def _segments(path: Column, root: str) -> Column:
    """Path segments below ``root``; the whole path's segments elsewhere."""
    prefix = root.rstrip("/") + "/"
    below = F.substring(path, len(prefix) + 1, 1 << 30)
    outside = F.regexp_replace(path, "^/+", "")
    return F.split(F.when(path.startswith(prefix), below).otherwise(outside), "/", -1)


def _is_hidden(segments: Column) -> Column:
    """A segment starting with '_' or '.' hides everything below it."""
    return F.exists(segments, lambda s: s.startswith("_") | s.startswith("."))


def path_identity(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Split, class label, document id, depth and a hidden flag per path.

    One row per listed file, hidden or not. ``depth`` counts the directories
    between the split and the file (1 for ``<root>/train/X/f``).
    """
    segs = _segments(F.col("path"), root)
    return files.select(
        "path",
        segs.getItem(0).alias("split"),
        F.try_element_at(segs, F.lit(-2)).alias("label"),
        F.element_at(segs, -1).alias("doc_id"),
        (F.size(segs) - 2).cast("int").alias("depth"),
        _is_hidden(segs).alias("hidden"),
    )


def corpus_entries(files: DataFrame, root: str = DEFAULT_ROOT, keep: Sequence[str] = ()) -> DataFrame:
    """Visible files under ``root`` with identity, raw ``content`` and ``text``,
    and the columns of the listing that ``keep`` names.

    The building block of :func:`read_documents` for jobs that also need the
    bytes (copy detection, validation).
    """
    prefix = root.rstrip("/") + "/"
    segs = _segments(F.col("path"), root)
    return (
        files.where(F.col("path").startswith(prefix))
        .select("path", "content", *keep, segs.alias("_segs"))
        .where(~_is_hidden(F.col("_segs")))
        .select(
            "path",
            F.col("_segs").getItem(0).alias("split"),
            F.try_element_at("_segs", F.lit(-2)).alias("label"),
            F.element_at("_segs", -1).alias("doc_id"),
            (F.size("_segs") - 2).cast("int").alias("depth"),
            "content",
            decode_utf8(F.col("content")).alias("text"),
            *keep,
        )
    )


def read_documents(files: DataFrame, root: str = DEFAULT_ROOT, keep: Sequence[str] = ()) -> DataFrame:
    """One document per visible file below ``root``, labelled by its directory.

    ``text`` is the content decoded as UTF-8 with invalid bytes replaced by
    U+FFFD. Zero-byte and unreadable (NULL content) files stay in as empty
    documents, because they still count towards class priors.
    """
    return corpus_entries(files, root, keep).drop("content")


def token_lines(docs: DataFrame) -> DataFrame:
    """One row per line of each document with its 1-based ``line_no``.

    Lines end at CRLF, LF or CR; line ends are dropped, blank lines kept, and
    a final line end does not add an empty line.
    """
    return docs.select(
        "path",
        "label",
        "doc_id",
        F.posexplode(split_lines(F.col("text"))).alias("_i", "line"),
    ).select(
        "path",
        "label",
        "doc_id",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_token_lines(training_docs: DataFrame) -> DataFrame:
    """Line scan of the chosen training documents (from ``select_training_classes``
    joined back to their text)."""
    return token_lines(training_docs)


def read_corpus_tree(docs: DataFrame, split: str = "test") -> DataFrame:
    """Line scan of every visible file of one split at any depth.

    The label is the immediate parent directory, so files under
    ``<class>/archive/`` are labelled ``archive``.
    """
    return token_lines(docs.where(F.col("split") == split))
