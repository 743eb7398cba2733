"""Deliveries that no annotator labelled in time, reported while the feed runs.

Deliveries and labels are joined as streams. Spark keeps a delivery in its state until the
watermark, the earlier of both streams' latest times minus the allowed lateness, has passed the
day it was due. Then it's reported, unless a label was given by that day. Labels stay in
the state, as a label may come before its delivery; of each only an id and a time are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textbayes.streaming.feed_stream import DELIVERY_SCHEMA, FEEDBACK_SCHEMA

REPORT_SCHEMA = "delivery_id bigint, doc_key string, feed string, received_at timestamp, due_at timestamp"


def overdue_deliveries(deliveries: DataFrame, feedback: DataFrame, days: int, lateness: str) -> DataFrame:
    """The report as a stream, from both tables as streams. Copies of a delivery count once."""
    due = F.expr(f"received_at + INTERVAL {days} DAYS")
    sent = deliveries.select("delivery_id", "doc_key", "feed", "received_at").withWatermark("received_at", lateness)
    # Withdrawals move the watermark too. A condition on the label alone would be
    # applied before the watermark is taken, so it's tied to the time.
    is_label = F.unix_micros("assigned_at") >= F.when(F.col("label").isNull(), F.lit((1 << 63) - 1)).otherwise(F.lit(-(1 << 63)))
    labels = (
        feedback.select(F.col("delivery_id").alias("labelled_id"), "label", "assigned_at")
        .withWatermark("assigned_at", lateness)
        .where(is_label)
        .select("labelled_id", "assigned_at")
    )
    in_time = (F.col("delivery_id") == F.col("labelled_id")) & (F.col("assigned_at") <= due)
    return (
        sent.dropDuplicates(["delivery_id", "received_at"])
        .join(labels, in_time, "left_outer")
        .where(F.col("labelled_id").isNull())
        .select("delivery_id", "doc_key", "feed", "received_at", due.alias("due_at"))
    )


def start_overdue_stream(
    spark: SparkSession,
    deliveries: str,
    feedback: str,
    state_dir: str,
    *,
    days: int = 31,
    lateness: str = "3 days",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Reads both folders or path patterns of Parquet files and appends each delivery that is
    overdue to the report below ``state_dir``, once. A restart with the same folder goes on where it stopped."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    sources = [
        spark.readStream.schema(schema).options(**options).parquet(path)
        for path, schema in ((deliveries, DELIVERY_SCHEMA), (feedback, FEEDBACK_SCHEMA))
    ]
    writer = overdue_deliveries(*sources, days, lateness).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", f"{state_dir}/overdue").option("checkpointLocation", f"{state_dir}/_checkpoints/overdue")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def reported_deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """All deliveries reported so far."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{state_dir}/overdue")
