"""The delivery feed of new documents and the labels annotators give later.

Deliveries arrive at least once: a redelivered copy repeats the whole row,
so the ``delivery_id`` identifies it. A document (``doc_key``) is revised by
new deliveries with a later ``sent_at``; the greatest (sent_at, delivery_id)
is its current version, whatever order the rows arrive in. Keeping the
greatest struct per key is idempotent, so redelivered copies need no
separate pass before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.functions.asof import with_last_fact
from textbayes.functions.joins import broadcast_if_small
from textbayes.functions.text import trim_ascii_space

DELIVERY_COLUMNS = ("delivery_id", "doc_key", "feed", "sent_at", "received_at", "title", "body")
FEEDBACK_COLUMNS = ("feedback_id", "delivery_id", "doc_key", "label", "annotator", "assigned_at")


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery once; revisions of a document are all kept."""
    return deliveries.dropDuplicates(["delivery_id"])


def latest_by(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``key``, as a partial
    aggregate (map-side combine), so a hot key never gathers its rows."""
    others = [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + others])).alias("_best")
    return df.groupBy(key).agg(best).select(*[F.col(f"_best.{c}").alias(c) for c in columns])


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Current version per doc_key: greatest sent_at, then delivery_id."""
    cols = ["doc_key", "delivery_id", "feed", "sent_at", "received_at", "title", "body"]
    return latest_by(deliveries, "doc_key", ["sent_at", "delivery_id"], cols)


def current_labels(feedback: DataFrame) -> DataFrame:
    """Label in force per doc_key: latest assigned_at, then feedback_id; a
    NULL winning label is a withdrawal and leaves no row."""
    cols = ["doc_key", "label", "feedback_id", "annotator", "assigned_at"]
    return latest_by(feedback, "doc_key", ["assigned_at", "feedback_id"], cols).where(
        F.col("label").isNotNull()
    )


def validate_feedback_labels(feedback: DataFrame, catalog: DataFrame) -> DataFrame:
    """Entered labels that are not catalogue codes byte for byte. A label
    that matches a code after trimming ASCII white space and lower-casing
    both sides is a 'near_match' with that code suggested; others are
    'unknown'."""
    codes = catalog.select("label").distinct()
    exact = broadcast_if_small(codes.select(F.col("label").alias("_code")))
    folded = broadcast_if_small(
        codes.groupBy(F.lower(F.col("label")).alias("_folded")).agg(F.min("label").alias("suggested"))
    )
    entered = deduplicate_feedback(feedback).where(F.col("label").isNotNull())
    return (
        entered.join(exact, F.col("label") == F.col("_code"), "left_anti")
        .join(folded, F.lower(trim_ascii_space(F.col("label"))) == F.col("_folded"), "left")
        .select(
            "feedback_id",
            "doc_key",
            "label",
            F.when(F.col("suggested").isNotNull(), "near_match").otherwise("unknown").alias("reason"),
            "suggested",
        )
    )


def deduplicate_feedback(feedback: DataFrame) -> DataFrame:
    """Replayed labelling events (same feedback_id) once."""
    return feedback.dropDuplicates(["feedback_id"])


def label_disagreement(feedback: DataFrame) -> DataFrame:
    """Documents that were given at least two different labels, with all their
    feedback in order of ``assigned_at``, then ``feedback_id``.

    Labels compare byte for byte. A withdrawal stays as a NULL among
    ``labels``; ``n_labels`` counts the different labels without it.
    """
    events = F.array_sort(F.collect_list(F.struct("assigned_at", "feedback_id", "label", "annotator")))
    found = deduplicate_feedback(feedback).groupBy("doc_key").agg(
        F.count_distinct("label").alias("n_labels"), events.alias("_events")
    )
    return found.where(F.col("n_labels") > 1).select(
        "doc_key",
        "n_labels",
        F.col("_events.label").alias("labels"),
        F.col("_events.annotator").alias("annotators"),
        F.col("_events.assigned_at").alias("assigned_at"),
    )


def labels_at_delivery(deliveries: DataFrame, feedback: DataFrame) -> DataFrame:
    """Each delivery with the last feedback on its document given by the time it arrived.

    At equal times the greater ``feedback_id`` counts. A withdrawal gives a NULL label with its own id and time.
    """
    rows = deduplicate_deliveries(deliveries.select("delivery_id", "doc_key", "received_at"))
    facts = feedback.select("doc_key", "assigned_at", "feedback_id", "label")
    found = with_last_fact(rows, "received_at", facts, ["assigned_at", "feedback_id"], utc_day, ["doc_key"])
    return found.select("row.*", *(f"fact.{c}" for c in ("label", "feedback_id", "assigned_at")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def hourly_volume(deliveries: DataFrame) -> DataFrame:
    """Deliveries and documents per feed and hour of ``sent_at``, in UTC;
    redelivered copies count once. The hour may be given as ``window_start``."""
    if "window_start" not in deliveries.columns:
        deliveries = deliveries.withColumn("window_start", F.window("sent_at", "1 hour").start)
    return deliveries.groupBy("feed", "window_start").agg(
        F.count_distinct("delivery_id").alias("n_deliveries"),
        F.count_distinct("doc_key").alias("n_documents"),
    )


def late_arrivals(deliveries: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per feed and UTC day of sent_at: deliveries, late ones (received more
    than ``late_after_s`` after sent_at), clock-skewed ones (received before
    sent) and the largest delay in seconds."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6
    return (
        deduplicate_deliveries(deliveries)
        .select("feed", utc_day(F.col("sent_at")).alias("day"), delay.alias("_delay"))
        .groupBy("feed", "day")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_if(F.col("_delay") > late_after_s).alias("n_late"),
            F.count_if(F.col("_delay") < 0).alias("n_skewed"),
            F.max("_delay").alias("max_delay_s"),
        )
    )
