"""Building blocks shared by the corpus jobs: loading the tables, the
training and test document sets, and the model counted from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.partitioning import spread
from textbayes.operators.counting import class_doc_counts, class_token_counts
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import prepare_documents
from textbayes.operators.selection import select_training_classes
from textbayes.sources.corpus import read_documents


# Tables whose rows carry whole texts; the work per row is large, so their
# scans are spread over all cores when they arrive in few splits.
TEXT_TABLES = ("corpus_files", "documents", "incoming_docs", "saved_outputs")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return spread(df) if name in TEXT_TABLES else df


def corpus_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All visible corpus documents (path, split, label, doc_id, depth, text)."""
    return read_documents(table(spark, folder, "corpus_files").select("path", "content"))


def training_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the selected classes directly in their train folders."""
    return select_training_classes(
        corpus_documents(spark, folder), table(spark, folder, "class_catalog")
    )


def test_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every visible document of the test split, any depth, any label."""
    return corpus_documents(spark, folder).where(F.col("split") == "test")


def corpus_counts(spark: SparkSession, folder: str, vocabulary: str = "class") -> NaiveBayesModel:
    """The counts of the training documents. They may hold a class without
    tokens, which has a prior but can't be scored."""
    train = training_documents(spark, folder)
    return NaiveBayesModel(
        class_doc_counts(train), class_token_counts(train), (), vocabulary
    ).materialize()


def corpus_model(spark: SparkSession, folder: str, vocabulary: str = "class") -> NaiveBayesModel:
    """The model counted from the training documents, checked for classes
    with documents but no tokens."""
    return corpus_counts(spark, folder, vocabulary).check()


def prepared_test_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(label, doc_id, tokens) per test document with non-empty text."""
    return prepare_documents(test_documents(spark, folder))
