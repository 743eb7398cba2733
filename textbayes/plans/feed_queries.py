"""Batch jobs over the delivery feed (``incoming_docs``) and annotator labels
(``label_feedback``), stored as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.text import tokenize
from textbayes.operators import annotators, drift, feed, scoring
from textbayes.plans.corpus import corpus_model, table
from textbayes.session import new_output_dir

DELIVERY = ["delivery_id", "doc_key"]

# DuckDB statements over the tables registered as views under their names,
# stating what the jobs below return.
DEDUPLICATED_DELIVERIES_SQL = """
SELECT DISTINCT delivery_id, doc_key, feed, sent_at, received_at, title, body
FROM incoming_docs
"""

LATEST_VERSIONS_SQL = """
SELECT doc_key, delivery_id, feed, sent_at, received_at, title, body
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY doc_key ORDER BY sent_at DESC, delivery_id DESC) AS rn
  FROM incoming_docs)
WHERE rn = 1
"""

CURRENT_LABELS_SQL = """
SELECT doc_key, label, feedback_id, annotator, assigned_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY doc_key ORDER BY assigned_at DESC, feedback_id DESC) AS rn
  FROM label_feedback)
WHERE rn = 1 AND label IS NOT NULL
"""

FLAGGED_LABELS_SQL = """
WITH entered AS (
  SELECT DISTINCT feedback_id, doc_key, label FROM label_feedback
  WHERE label IS NOT NULL),
codes AS (SELECT DISTINCT label FROM class_catalog),
folded AS (SELECT lower(label) AS folded, min(label) AS suggested FROM codes GROUP BY 1)
SELECT e.feedback_id, e.doc_key, e.label,
       CASE WHEN f.suggested IS NULL THEN 'unknown' ELSE 'near_match' END AS reason,
       f.suggested
FROM entered e
LEFT JOIN folded f
  ON lower(regexp_replace(e.label, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) = f.folded
WHERE e.label NOT IN (SELECT label FROM codes)
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, feed, sent_at, received_at FROM incoming_docs)
SELECT feed,
       CAST(timezone('UTC', sent_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE received_at < sent_at) AS BIGINT) AS n_skewed,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 1e6) AS max_delay_s
FROM d GROUP BY 1, 2
"""

LABELS_AT_DELIVERY_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, doc_key, received_at FROM incoming_docs),
f AS (SELECT DISTINCT feedback_id, doc_key, label, assigned_at FROM label_feedback)
SELECT d.delivery_id, d.doc_key, d.received_at, f.label, f.feedback_id, f.assigned_at
FROM d LEFT JOIN f ON f.doc_key = d.doc_key AND f.assigned_at <= d.received_at
QUALIFY row_number() OVER (
  PARTITION BY d.delivery_id ORDER BY f.assigned_at DESC NULLS LAST, f.feedback_id DESC) = 1
"""


def _saved(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as a Parquet table below the shared folder; returns it
    read back."""
    path = new_output_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def classify_deliveries(model, deliveries: DataFrame) -> DataFrame:
    """Predicted class and score per distinct delivery with a non-empty body
    (title ignored). A white-space-only body scores on the priors."""
    docs = (
        feed.deduplicate_deliveries(deliveries)
        .where(F.col("body").isNotNull() & (F.col("body") != ""))
        .select(*DELIVERY, tokenize(F.col("body")).alias("tokens"))
    )
    scores = scoring.score_documents(model, docs, DELIVERY)
    return scoring.predict(scores, DELIVERY)


def incoming_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    deliveries = table(spark, folder, "incoming_docs")
    return _saved(spark, feed.deduplicate_deliveries(deliveries), "incoming_deduplicated")


def incoming_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version per document, saved as a table keyed by doc_key."""
    deliveries = table(spark, folder, "incoming_docs")
    return _saved(spark, feed.latest_versions(deliveries), "incoming_latest_versions")


def current_feedback_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = feed.current_labels(table(spark, folder, "label_feedback"))
    return _saved(spark, labels, "current_feedback_labels")


def label_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose annotators disagreed or changed their mind, for audits."""
    return feed.label_disagreement(table(spark, folder, "label_feedback"))


def validate_feedback_labels(spark: SparkSession, folder: str) -> DataFrame:
    flagged = feed.validate_feedback_labels(
        table(spark, folder, "label_feedback"), table(spark, folder, "class_catalog")
    )
    return _saved(spark, flagged, "validate_feedback_labels")


def incoming_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_arrivals(table(spark, folder, "incoming_docs"))


def classify_incoming_documents(spark: SparkSession, folder: str) -> DataFrame:
    predictions = classify_deliveries(corpus_model(spark, folder), table(spark, folder, "incoming_docs"))
    return predictions.select("delivery_id", "doc_key", "predicted", "log_score")


def label_in_force_at_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The label that each delivery's document carried when it arrived, to find
    revisions that need a second look."""
    return feed.labels_at_delivery(table(spark, folder, "incoming_docs"), table(spark, folder, "label_feedback"))


def annotator_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How often each annotator's labels are right, label by label. The likely labels of each
    document and the annotators' error rates are saved with it."""
    path = new_output_dir(spark, "annotator_reliability")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    model = annotators.annotator_model(table(spark, folder, "label_feedback"), save)
    save(model.documents, "document_labels")
    save(model.error_rates, "error_rates")
    return save(model.reliability, "reliability")


def vocabulary_drift_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feed's vocabulary moved week by week, and when it changed for good."""
    return drift.vocabulary_drift(feed.latest_versions(table(spark, folder, "incoming_docs")))
