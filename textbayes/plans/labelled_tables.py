"""Training and testing the classifier on a labelled table of texts.

A table with a key, a text and a label column (for example documents
labelled by language, or joined to quality judgements) is split 70/30 per
label by a fixed hash order, the model is counted from the training rows and
the held-out rows are predicted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.text import tokenize
from textbayes.operators.counting import class_doc_counts, class_token_counts
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict, score_documents
from textbayes.operators.selection import stratified_split
from textbayes.plans.corpus import table

# DuckDB statement of the held-out predictions, using the direct form of the
# score (one log term per token occurrence). {labelled} is a query yielding
# (doc_id, label, text).
_HELD_OUT_SQL_TEMPLATE = """
WITH labelled AS ({labelled}),
ranked AS (
  SELECT doc_id, label, coalesce(text, '') AS text,
         row_number() OVER (PARTITION BY label ORDER BY md5(CAST(doc_id AS VARCHAR)), doc_id) AS k,
         count(*) OVER (PARTITION BY label) AS n
  FROM labelled),
split AS (SELECT *, (k - 1) * 100 < 70 * n AS is_train FROM ranked),
train_tokens AS (
  SELECT label, unnest(regexp_extract_all(text, '[^ \t\n\r\x0B\f]+')) AS token
  FROM split WHERE is_train),
token_counts AS (SELECT label, token, count(*) AS n FROM train_tokens GROUP BY 1, 2),
doc_counts AS (SELECT label, count(*) AS n_docs FROM split WHERE is_train GROUP BY 1),
totals AS (SELECT label, sum(n) AS n_tokens, count(*) AS n_distinct FROM token_counts GROUP BY 1),
classes AS (
  SELECT d.label, d.n_docs / sum(d.n_docs) OVER () AS prior, t.n_tokens + t.n_distinct AS denom
  FROM doc_counts d JOIN totals t USING (label)),
held AS (SELECT doc_id, label, text FROM split WHERE NOT is_train AND text <> ''),
held_tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\x0B\f]+')) AS token FROM held),
scores AS (
  SELECT h.doc_id, h.label, c.label AS candidate,
         ln(c.prior) + coalesce(sum(CASE WHEN ht.token IS NULL THEN 0
                                         ELSE ln((coalesce(tc.n, 0) + 1) / c.denom) END), 0) AS log_score
  FROM held h
  CROSS JOIN classes c
  LEFT JOIN held_tokens ht ON ht.doc_id = h.doc_id
  LEFT JOIN token_counts tc ON tc.label = c.label AND tc.token = ht.token
  GROUP BY h.doc_id, h.label, c.label, c.prior),
best AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY log_score DESC, candidate) AS r
  FROM scores)
SELECT doc_id, label, candidate AS predicted, log_score FROM best WHERE r = 1
"""

LANG_HELD_OUT_SQL = _HELD_OUT_SQL_TEMPLATE.format(
    labelled="SELECT doc_id, lang AS label, text FROM documents WHERE lang IS NOT NULL"
)

QUALITY_HELD_OUT_SQL = _HELD_OUT_SQL_TEMPLATE.format(
    labelled=(
        "SELECT d.doc_id, CAST(l.quality AS VARCHAR) AS label, d.text "
        "FROM documents d JOIN labels l ON d.doc_id = l.doc_id WHERE l.quality IS NOT NULL"
    )
)


def classify_held_out(labelled: DataFrame, key: str, train_pct: int = 70) -> DataFrame:
    """(key, label, predicted, log_score) for every held-out row with
    non-empty text.

    ``labelled`` has ``key``, ``text`` and a non-NULL string ``label``. NULL
    text counts as an empty document in the priors.
    """
    rows = labelled.select(key, "label", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    # Both the training counts and the held-out scores read the split rows;
    # persisting them keeps it to one scan of the texts.
    split = stratified_split(rows, train_pct, order_key=key).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    model = NaiveBayesModel(class_doc_counts(train), class_token_counts(train)).materialize().check()
    held = split.where((F.col("split") == "test") & (F.col("text") != "")).select(
        key, "label", tokenize(F.col("text")).alias("tokens")
    )
    scores = score_documents(model, held, [key, "label"])
    return predict(scores, [key, "label"]).select(key, "label", "predicted", "log_score")


def classify_documents_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Language identification: documents labelled by their ``lang``."""
    docs = table(spark, folder, "documents").where(F.col("lang").isNotNull())
    return classify_held_out(
        docs.select("doc_id", "text", F.col("lang").alias("label")), "doc_id"
    )


def classify_documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Two-class quality classifier over documents that carry a judgement."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = table(spark, folder, "labels").where(F.col("quality").isNotNull())
    labelled = docs.join(judged.select("doc_id", F.col("quality").cast("string").alias("label")), "doc_id")
    return classify_held_out(labelled, "doc_id")
