"""Corpus preparation over a folder of tables: each function takes a session
and the folder, and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.alignment import align_tokens
from textbayes.llm.decontamination import benchmark_hits
from textbayes.llm.embedding_dedup import embedding_groups
from textbayes.llm.mixing import mix_sources
from textbayes.llm.packing import pack_documents
from textbayes.llm.phrases import collocations
from textbayes.llm.quality import CUT, fit_quality, with_quality
from textbayes.llm.repeats import without_repeats
from textbayes.llm.simhash import near_duplicates
from textbayes.llm.token_files import token_checksums, write_tokens
from textbayes.llm.tokens import default_tokenizer
from textbayes.llm.url_rules import judge_urls
from textbayes.session import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    found = without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token files, read back: place, length and checksum of each document's ids."""
    out = new_output_dir(spark, "token-files")
    write_tokens(_table(spark, folder, "documents"), out, default_tokenizer(), end_id=2)
    return token_checksums(spark, out)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer(), end_id=1, capacity=4096)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share ten words in a row with a benchmark item, and with which."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    n_hit = F.size("hit_words").cast("long")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned without the labels of a fixed quarter of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, _table(spark, folder, "labels").filter(~held_out))
    return with_quality(docs, model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding with a cosine of 0.95 or more to others."""
    return embedding_groups(_table(spark, folder, "embeddings"), min_cosine=0.95)


# Hosts and path starts of the pages to keep and to leave out.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules keep, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    found = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return found.select("row.page_id", "host", "path", "rule", "verdict")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how common
    the pairs of tokens that meet in it are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = align_tokens(docs, default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))
    return found.select(
        "row.doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = collocations(_table(spark, folder, "documents"), min_count=100, max_words=5, top=2000)
    return found.select(
        "lang",
        "rank",
        "phrase",
        F.col("count").alias("a"),
        F.col("left_count").alias("l"),
        F.col("right_count").alias("r"),
        F.col("n_words").alias("n"),
        "score",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mix = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"), weights=[5, 2, 1], most=3, keep=["doc_id"])
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("n_words")).otherwise(0)).alias("taken")
    alike = [F.first(c).alias(c) for c in ("size", "source_size", "target")]
    return mix.groupBy("number").agg(F.first("row.doc_id").alias("doc_id"), *alike, taken).drop("number")
