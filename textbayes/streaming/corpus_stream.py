"""Keeping a model's counts current as corpus files appear.

Files arrive as a stream of file-listing rows (path, modification_time,
length, content), as Spark's ``binaryFile`` source or a harvested file table
yields them. Each micro-batch keeps the training files of selected classes,
counts their tokens per file and appends the per-file counts to a change log
together with the file's path and modification time. It also logs by how much
it changes the counts of each class: a new file adds to them, and a later
version of a known path takes the counts of the earlier one back. The current
model is the sum of those changes, so old files are never added up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textbayes.functions.text import tokenize
from textbayes.operators.feed import utc_day
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.selection import select_training_classes
from textbayes.sources.corpus import DEFAULT_ROOT, read_documents
from textbayes.streaming.changelog import ChangeLog

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class CorpusState:
    """Change logs of seen training files, their token counts, and the changes
    of each class's counts. A change without a token is one of documents."""

    def __init__(self, state_dir: str):
        self.dir = state_dir.rstrip("/")
        self.files = ChangeLog(f"{self.dir}/files", "path string, modification_time timestamp, label string")
        self.tokens = ChangeLog(
            f"{self.dir}/tokens",
            "path string, modification_time timestamp, label string, token string, n bigint",
        )
        self.counts = ChangeLog(f"{self.dir}/counts", "label string, token string, n bigint")

    def checkpoint(self) -> str:
        return f"{self.dir}/_checkpoints/corpus"

    def compact(self, spark: SparkSession) -> None:
        """Folds the logs into snapshots: distinct files and token counts, and
        one sum for each class and token."""
        first = F.min("batch_id").alias("batch_id")
        self.files.compact(spark, lambda log: log.groupBy("path", "modification_time", "label").agg(first))
        self.tokens.compact(spark, lambda log: log.drop("batch_id").distinct())
        self.counts.compact(spark, _summed)


def _summed(changes: DataFrame) -> DataFrame:
    """The sum of all changes per class and token. A batch has one change for
    each, so a replayed batch only repeats rows."""
    once = changes.select("batch_id", "label", "token", "n").distinct()
    return once.groupBy("label", "token").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") != 0)


def _log_count_changes(spark: SparkSession, state: CorpusState, batch_id: int) -> None:
    """Logs by how much a batch, whose files are logged, changes the counts of
    each class. Counts of earlier batches are only read for revised files."""
    version = ["path", "modification_time"]
    new = state.files.batch(spark, batch_id).groupBy("path", "label").agg(F.max("modification_time").alias("_now"))
    earlier = state.files.read(spark).where(F.col("batch_id") < batch_id).join(new.select("path"), "path", "left_semi")
    known = earlier.groupBy("path").agg(F.max("modification_time").alias("_before"))
    current = new.join(known, "path", "left").where("_before IS NULL OR _now > _before").persist()

    def counts(column: str, tokens: DataFrame, sign: int) -> DataFrame:
        files = current.where(F.col(column).isNotNull()).select("path", F.col(column).alias("modification_time"), "label")
        used = tokens.select(*version, "token", "n").distinct().join(files, version)
        documents = files.select("label", F.lit(None).cast("string").alias("token"), F.lit(sign).alias("n"))
        return documents.unionByName(used.select("label", "token", (F.col("n") * sign).alias("n")))

    changes = counts("_now", state.tokens.batch(spark, batch_id), 1)
    if not current.where("_before IS NOT NULL").isEmpty():
        changes = changes.unionByName(counts("_before", state.tokens.read(spark), -1))
    total = changes.groupBy("label", "token").agg(F.sum("n").cast("long").alias("n"))
    state.counts.append(total.where(F.col("n") != 0), batch_id)
    current.unpersist()


def start_corpus_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    state: CorpusState,
    *,
    root: str = DEFAULT_ROOT,
    source_format: str = "parquet",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams file-listing rows from ``source`` into the state's logs.

    ``source`` is a folder (or path pattern) of Parquet file-listing tables,
    or, with ``source_format="binaryFile"``, the corpus directory itself,
    whose new files are picked up as they appear (``root`` is then the
    directory's URI as it appears in ``path``, for example ``file:/data/corpus``;
    zero-byte files yield no row from this source). Hidden files, files
    outside the train folders of selected classes and deeper files are
    skipped, as in :func:`select_training_classes`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        listed = batch.select("path", "modification_time", "content")
        docs = select_training_classes(read_documents(listed, root, keep=["modification_time"]), catalog)
        train = docs.dropDuplicates(["path", "modification_time"]).persist()
        state.files.append(train.select("path", "modification_time", "label"), batch_id)
        counts = (
            train.select("path", "modification_time", "label", F.explode(tokenize(F.col("text"))).alias("token"))
            .groupBy("path", "modification_time", "label", "token")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        state.tokens.append(counts, batch_id)
        train.unpersist()
        _log_count_changes(batch.sparkSession, state, batch_id)

    if source_format == "binaryFile":
        # New files of a directory tree, oldest first; each file once.
        reader = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.load(source).withColumnRenamed("modificationTime", "modification_time")
    else:
        reader = spark.readStream.schema(FILE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.format(source_format).load(source)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", state.checkpoint())
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _current_files(spark: SparkSession, state: CorpusState) -> tuple[DataFrame, DataFrame]:
    """(files, tokens): the latest version of every file and its token counts."""
    files = state.files.read(spark).select("path", "modification_time", "label").distinct()
    latest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    tokens = (
        state.tokens.read(spark)
        .select("path", "modification_time", "label", "token", "n")
        .distinct()
        .join(latest, ["path", "modification_time"], "left_semi")
    )
    return files.join(latest, ["path", "modification_time"]), tokens


def current_model(spark: SparkSession, state: CorpusState) -> NaiveBayesModel:
    """Document and token counts over the latest version of every file."""
    counts = _summed(state.counts.read(spark))
    return NaiveBayesModel(
        counts.where("token IS NULL").select("label", F.col("n").alias("n_docs")), counts.where("token IS NOT NULL")
    )


def growth_by_day(spark: SparkSession, state: CorpusState) -> DataFrame:
    """(day, label, n_docs, prior, n_tokens, n_distinct) over all files up to
    and including each day (UTC date of the modification time)
    on which some file appeared.

    A file that arrives late counts from its own day on.
    """
    files, tokens = _current_files(spark, state)
    day = utc_day(F.col("modification_time")).alias("day")
    zero = F.lit(0).cast("long")
    new_docs = files.groupBy(day, "label").agg(F.count(F.lit(1)).alias("n_docs"))
    # A token is new to its class on the first day that has it.
    used = tokens.groupBy("label", "token", day).agg(F.sum("n").alias("n"))
    first = used.groupBy("label", "token").agg(F.min("day").alias("day"))
    changes = (
        new_docs.select("day", "label", "n_docs", zero.alias("n_tokens"), zero.alias("n_distinct"))
        .unionByName(used.groupBy("day", "label").agg(F.sum("n").alias("n_tokens"), zero.alias("n_docs"), zero.alias("n_distinct")))
        .unionByName(first.groupBy("day", "label").agg(F.count(F.lit(1)).alias("n_distinct"), zero.alias("n_docs"), zero.alias("n_tokens")))
        .groupBy("day", "label")
        .agg(*[F.sum(c).alias(c) for c in ("n_docs", "n_tokens", "n_distinct")])
    )
    # One row per class and day is left: each day's change counts on that day and all later ones.
    days = F.array_sort(F.collect_set("day").over(Window.partitionBy()))
    later = changes.withColumn("_days", days).withColumn("day", F.explode(F.filter("_days", lambda d: d >= F.col("day"))))
    totals = later.groupBy("day", "label").agg(*[F.sum(c).alias(c) for c in ("n_docs", "n_tokens", "n_distinct")])
    prior = F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy("day"))
    return totals.select("day", "label", "n_docs", prior.alias("prior"), "n_tokens", "n_distinct")
