"""Hourly delivery volume per feed, emitted window by window as the feed runs.

A window is closed once a delivery was sent later than the window's end by
more than the allowed lateness. The batch that closes it emits it. A delivery
that comes later still makes its batch emit the corrected window, and
:func:`emit_open_windows` emits those that are open when the input ends. The
latest emission of a window counts.

Only the keys of deliveries are kept, in a change log (see
:mod:`textbayes.streaming.changelog`), so a replayed batch or a redelivered
copy doesn't count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textbayes.operators.feed import hourly_volume
from textbayes.streaming.changelog import ChangeLog
from textbayes.streaming.feed_stream import DELIVERY_SCHEMA

WINDOW = ["feed", "window_start"]


class VolumeState:
    """Seen deliveries and emitted windows below one state folder."""

    def __init__(self, state_dir: str, lateness: str = "3 days"):
        self.dir = state_dir.rstrip("/")
        self.lateness = lateness
        self.deliveries = ChangeLog(
            f"{self.dir}/deliveries",
            "feed string, window_start timestamp, delivery_id bigint, doc_key string, sent_at timestamp",
        )
        self.windows = ChangeLog(
            f"{self.dir}/windows",
            "feed string, window_start timestamp, n_deliveries bigint, n_documents bigint, closed boolean",
        )

    def is_closed(self, newest: int | None) -> Column:
        """Whether a window is closed if the latest ``sent_at`` is ``newest``,
        in microseconds since 1970."""
        if newest is None:
            return F.lit(False)
        last_end = F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {self.lateness}")
        return F.col("window_start") < last_end - F.expr("INTERVAL 1 HOUR")


def start_volume_stream(
    spark: SparkSession,
    source: str,
    state: VolumeState,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams deliveries from ``source`` (a folder or path pattern of Parquet
    files) and emits windows to the state's log as they close."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("sent_at", "1 hour").start.alias("window_start")
        state.deliveries.append(batch.select("feed", hour, "delivery_id", "doc_key", "sent_at"), batch_id)
        log = state.deliveries.read(batch.sparkSession)
        sent, is_new = F.unix_micros("sent_at"), F.col("batch_id") == batch_id
        before, now = log.agg(F.max(F.when(~is_new, sent)), F.max(sent)).first()
        was_closed = state.is_closed(before)
        closing = log.where(state.is_closed(now) & ~was_closed)
        touched = log.where(is_new & was_closed).select(*WINDOW)
        corrected = log.where(was_closed).join(touched, WINDOW, "left_semi")
        emitted = hourly_volume(closing.unionByName(corrected.select(*log.columns)))
        state.windows.append(emitted.withColumn("closed", F.lit(True)), batch_id)

    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", f"{state.dir}/_checkpoints/volume")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def emit_open_windows(spark: SparkSession, state: VolumeState) -> None:
    """Emits the windows that are still open, once the input has ended. If it
    goes on after all, later emissions replace these."""
    log = state.deliveries.read(spark)
    last = log.agg(F.max("batch_id")).first()[0]
    if last is not None:
        closed = state.windows.read(spark).where("closed").select(*WINDOW)
        still_open = hourly_volume(log.join(closed, WINDOW, "left_anti"))
        state.windows.append(still_open.withColumn("closed", F.lit(False)), last)


def emitted_windows(spark: SparkSession, state: VolumeState) -> DataFrame:
    """(feed, window_start, n_deliveries, n_documents): the latest emission of each window."""
    latest = F.max(F.struct("batch_id", "n_deliveries", "n_documents")).alias("_w")
    windows = state.windows.read(spark).groupBy(*WINDOW).agg(latest)
    return windows.select(*WINDOW, "_w.n_deliveries", "_w.n_documents")
