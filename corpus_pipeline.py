"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, folder of tables) and returns a
DataFrame; its result, written as a table, is the next stage's input. All but
the last return the columns that they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.decontamination import without_benchmark
from textbayes.llm.packing import pack_documents
from textbayes.llm.quality import CUT, fit_quality, with_quality
from textbayes.llm.repeats import without_repeats
from textbayes.llm.simhash import near_duplicates
from textbayes.llm.tables import saved
from textbayes.llm.tokens import default_tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_quality(docs, model).filter(F.col("score") >= CUT).select("row.*")


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest
    id. Rows that repeat both id and text count as one; rows without id stay
    unless they repeat."""
    copies = near_duplicates(docs, shingle_words=4, max_bits=4).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that earlier documents have. A document of
    which nothing is left goes; one that was empty before stays."""
    found = without_repeats(docs, whole_characters=True).filter("n_bytes = 0 OR length(kept) > 0")
    text = F.col("kept").cast("string")
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("text", "n_chars")]
    new = found.select(*columns, text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    return new.select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of at most 4096 tokens."""
    return pack_documents(docs, default_tokenizer(), end_id=1, capacity=4096)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", different_documents),
    ("repeated passages", unrepeated_passages),
    ("benchmark decontamination", uncontaminated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
