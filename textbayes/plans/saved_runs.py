"""Jobs over text left by earlier runs (the ``saved_outputs`` line table:
file_path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.evaluation import evaluation_report
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict, score_documents
from textbayes.plans.corpus import table
from textbayes.session import new_output_dir
from textbayes.sources import saved_outputs as so
from textbayes.sources.tsv import tsv_line

LINE = ["file_path", "line_no"]

# DuckDB statements over the saved_outputs table, stating what the readers
# below return. Fields are split on tabs after one trailing CR is removed.
SAVED_DOC_COUNTS_SQL = """
WITH s AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM saved_outputs
  WHERE regexp_matches(file_path, '^/runs/[^/]+/intermediate/doc_count/[^/]+$'))
SELECT file_path, line_no, regexp_extract(file_path, '^/runs/([^/]+)/', 1) AS run,
       f[1] AS label, CAST(f[2] AS BIGINT) AS n
FROM s
WHERE len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
"""

SAVED_TOKEN_COUNTS_SQL = """
WITH s AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM saved_outputs
  WHERE regexp_matches(file_path, '^/runs/[^/]+/intermediate/word_count/[^/]+$'))
SELECT file_path, line_no, regexp_extract(file_path, '^/runs/([^/]+)/', 1) AS run,
       f[1] AS label, f[2] AS token, CAST(f[3] AS BIGINT) AS n
FROM s
WHERE len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
"""

SAVED_PREDICTIONS_SQL = """
WITH s AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM saved_outputs
  WHERE regexp_matches(file_path, '^/runs/[^/]+/result/prediction/[^/]+$'))
SELECT file_path, line_no, regexp_extract(file_path, '^/runs/([^/]+)/', 1) AS run,
       f[1] AS label, f[2] AS doc_id, f[3] AS predicted, CAST(f[4] AS DOUBLE) AS log_score
FROM s
WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND f[3] <> ''
  AND (regexp_full_match(f[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR f[4] = 'NaN')
"""


def _saved(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "saved_outputs")


def read_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    return so.read_doc_counts(_saved(spark, folder))


def read_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return so.read_token_counts(_saved(spark, folder))


def read_prepared(spark: SparkSession, folder: str) -> DataFrame:
    return so.read_prepared(_saved(spark, folder))


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return so.read_predictions(_saved(spark, folder))


def validate_saved_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines, saved as a quarantine table and returned from it."""
    rejected = so.validate_saved_outputs(_saved(spark, folder))
    path = new_output_dir(spark, "validate_saved_outputs")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def predict_runs(saved: DataFrame) -> DataFrame:
    """Each run's prepared lines scored with that run's own saved counts.

    All runs are scored in one job: the model tables are keyed by run. Runs
    lacking doc_count, word_count or preparation lines give no rows; a
    doc_count class without word_count lines fails the job.
    """
    docs = so.read_doc_counts(saved).groupBy("run", "label").agg(F.sum("n").cast("long").alias("n_docs"))
    tokens = so.read_token_counts(saved).groupBy("run", "label", "token").agg(F.sum("n").cast("long").alias("n"))
    prepared = so.read_prepared(saved)
    complete = (
        docs.select("run").distinct()
        .join(tokens.select("run").distinct(), "run", "left_semi")
        .join(prepared.select("run").distinct(), "run", "left_semi")
    )
    model = NaiveBayesModel(
        docs.join(complete, "run", "left_semi"), tokens.join(complete, "run", "left_semi"), ("run",)
    ).materialize().check()
    keys = [*LINE, "label", "doc_id"]
    scores = score_documents(model, prepared.join(complete, "run", "left_semi"), keys)
    return predict(scores, ["run", *keys]).select("run", "label", "doc_id", "predicted", "log_score")


def predict_saved_run(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions per run, written as label⇥doc_id⇥predicted⇥score lines in
    one folder per run, and returned as read back from them. Without a
    complete run there are none. Saved lines that can't be read are put into
    a quarantine table beside the predictions."""
    saved = _saved(spark, folder)
    predictions = predict_runs(saved)
    out_dir = new_output_dir(spark, "predict_saved_run")
    so.validate_saved_outputs(saved).write.parquet(f"{out_dir}/quarantine")
    path = f"{out_dir}/predictions"
    lines = tsv_line(predictions, ["run", "label", "doc_id", "predicted", "log_score"])
    out = lines.select(
        F.split(F.col("line"), "\t", 2).getItem(0).alias("run"),
        F.split(F.col("line"), "\t", 2).getItem(1).alias("value"),
    )
    out.write.partitionBy("run").mode("errorifexists").text(path)
    if "run" not in spark.read.text(path).columns:
        return predictions.limit(0)
    back = spark.read.schema("value string, run string").text(path)
    parsed = so.parse_prediction(F.col("value"))
    return back.select(F.col("run").cast("string").alias("run"), parsed.alias("r")).select(
        "run", "r.label", "r.doc_id", "r.predicted", "r.log_score"
    )


def evaluate_saved_run(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation report per run from its saved prediction lines."""
    predictions = so.read_predictions(_saved(spark, folder))
    return evaluation_report(predictions, ["run"])
