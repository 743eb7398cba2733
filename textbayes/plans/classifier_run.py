"""The classifier as five resumable stages that exchange tab-separated text.

    1. doc_count    — documents per training class        (label⇥count)
    2. word_count   — token occurrences per training class (label⇥token⇥count)
    3. preparation  — each test document's tokens          (label⇥doc_id⇥tok tok …)
    4. prediction   — best class per test document         (label⇥doc_id⇥predicted⇥score)
    5. evaluation   — precision, recall and F1             (Parquet)

Each stage reads only its inputs and the *saved* outputs of the stages before
it, so any stage can be run on its own. A stage writes into a new attempt
folder and is marked complete only after Spark has committed the whole
folder, by appending a row to the run's commit log. A half-written attempt
is therefore never read, and nothing already written is deleted: a rerun
adds a new attempt and moves the stage's pointer to it.

A commit row records a signature of what the stage was computed from (the
run's input key and the attempt of the stage before it), so resuming reruns
the first stage without a matching commit and every stage after it, and
keeps completed stages untouched.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.partitioning import spread
from textbayes.operators.counting import class_doc_counts, class_token_counts
from textbayes.operators.evaluation import evaluation_report
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict, prepare_documents, score_documents
from textbayes.operators.selection import select_training_classes
from textbayes.sources.corpus import read_documents
from textbayes.sources.files import saved_table
from textbayes.sources.saved_outputs import (
    parse_doc_count,
    parse_prediction,
    parse_preparation,
    parse_word_count,
)
from textbayes.sources.tsv import read_text_folder, write_tsv

STAGES = ("doc_count", "word_count", "preparation", "prediction", "evaluation")
_FOLDER = {
    "doc_count": "intermediate/doc_count",
    "word_count": "intermediate/word_count",
    "preparation": "result/preparation",
    "prediction": "result/prediction",
    "evaluation": "result/evaluation",
}

# Saved outputs each stage reads; the first three read only the corpus.
_READS = {
    "doc_count": (),
    "word_count": (),
    "preparation": (),
    "prediction": ("doc_count", "word_count", "preparation"),
    "evaluation": ("prediction",),
}


@dataclass(frozen=True)
class RunInputs:
    """What a run reads: the corpus file listing and the class catalogue.

    ``input_key`` names this input (for example its location and version);
    completed stages are reused only while it stays the same.
    """

    files: DataFrame
    catalog: DataFrame
    input_key: str


class ClassifierRun:
    """A run folder holding the stage outputs and their commit log."""

    def __init__(self, spark: SparkSession, out_dir: str, inputs: RunInputs):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.inputs = inputs
        self._known: dict[str, tuple[str, str]] | None = None
        self._seq = 0

    # -- commit log --------------------------------------------------------

    @property
    def _log_path(self) -> str:
        return f"{self.out}/_commits"

    def commits(self) -> dict[str, tuple[str, str]]:
        """Latest committed (attempt, signature) per stage.

        The log is read once per run object; this object's own commits are
        added as it makes them.
        """
        if self._known is None:
            self._known, self._seq = self._read_log()
        return dict(self._known)

    def _read_log(self) -> tuple[dict[str, tuple[str, str]], int]:
        log = saved_table(self.spark, self._log_path)
        if log is None:
            return {}, 0
        rows = log.groupBy("stage").agg(F.max(F.struct("seq", "attempt", "signature")).alias("c")).collect()
        known = {r["stage"]: (r["c"]["attempt"], r["c"]["signature"]) for r in rows}
        return known, max((r["c"]["seq"] for r in rows), default=0)

    def _commit(self, stage: str, attempt: str, signature: str) -> None:
        self.commits()
        self._seq += 1
        row = [(stage, attempt, signature, self._seq)]
        schema = "stage string, attempt string, signature string, seq long"
        self.spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(
            self._log_path
        )
        self._known[stage] = (attempt, signature)

    def stage_path(self, stage: str, attempt: str) -> str:
        return f"{self.out}/{_FOLDER[stage]}/{attempt}"

    def current_path(self, stage: str) -> str:
        commits = self.commits()
        if stage not in commits:
            raise RuntimeError(f"stage {stage!r} has no complete output in {self.out}")
        return self.stage_path(stage, commits[stage][0])

    def _signature(self, stage: str, upstream_attempt: str | None) -> str:
        text = "\u0000".join([stage, self.inputs.input_key, upstream_attempt or ""])
        return hashlib.sha256(text.encode()).hexdigest()

    # -- saved outputs -----------------------------------------------------

    def saved_doc_counts(self) -> DataFrame:
        return _parsed(self.spark, self.current_path("doc_count"), parse_doc_count).select(
            "label", F.col("n").alias("n_docs")
        )

    def saved_token_counts(self) -> DataFrame:
        return _parsed(self.spark, self.current_path("word_count"), parse_word_count)

    def saved_prepared(self) -> DataFrame:
        return _parsed(self.spark, self.current_path("preparation"), parse_preparation)

    def saved_predictions(self) -> DataFrame:
        return _parsed(self.spark, self.current_path("prediction"), parse_prediction)

    def saved_report(self) -> DataFrame:
        return self.spark.read.parquet(self.current_path("evaluation"))

    # -- stages ------------------------------------------------------------

    def _training(self) -> DataFrame:
        return select_training_classes(read_documents(self.inputs.files), self.inputs.catalog)

    def _write(self, stage: str, path: str) -> None:
        if stage == "doc_count":
            write_tsv(class_doc_counts(self._training()), ["label", "n_docs"], path, sort_by=["label"])
        elif stage == "word_count":
            write_tsv(
                class_token_counts(self._training()),
                ["label", "token", "n"],
                path,
                sort_by=["label", "token"],
            )
        elif stage == "preparation":
            docs = read_documents(self.inputs.files).where(F.col("split") == "test")
            prepared = prepare_documents(docs).withColumn(
                "joined", F.array_join("tokens", " ")
            )
            write_tsv(prepared, ["label", "doc_id", "joined"], path)
        elif stage == "prediction":
            model = NaiveBayesModel(self.saved_doc_counts(), self.saved_token_counts()).materialize().check()
            scores = score_documents(model, self.saved_prepared(), ["label", "doc_id"])
            predictions = predict(scores, ["label", "doc_id"])
            write_tsv(predictions, ["label", "doc_id", "predicted", "log_score"], path)
            model.release()
        elif stage == "evaluation":
            report = evaluation_report(self.saved_predictions())
            report.coalesce(1).write.mode("errorifexists").parquet(path)
        else:
            raise ValueError(f"unknown stage {stage!r}")

    def run_stage(self, stage: str) -> str:
        """Runs one stage from its inputs and the saved outputs before it,
        commits it and returns the attempt id."""
        index = STAGES.index(stage)
        commits = self.commits()
        for needed in _READS[stage]:
            if needed not in commits:
                raise RuntimeError(f"stage {stage!r} needs a complete {needed!r} output")
        previous = commits.get(STAGES[index - 1]) if index else None
        upstream = previous[0] if previous else None
        attempt = uuid.uuid4().hex
        self._write(stage, self.stage_path(stage, attempt))
        self._commit(stage, attempt, self._signature(stage, upstream))
        return attempt

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Runs or resumes every stage in order and returns the report.

        A stage is skipped when its latest commit was computed from the
        current input and the current attempt of the stage before it; the
        first stage that is not, and every stage after it, run again. An
        error stops the run at the failing stage.
        """
        upstream: str | None = None
        for stage in STAGES:
            commits = self.commits()
            done = commits.get(stage)
            if done is None or done[1] != self._signature(stage, upstream):
                self.run_stage(stage)
                done = self.commits()[stage]
            upstream = done[0]
            if stage == stop_after:
                break
        return self.saved_report() if stop_after in (None, "evaluation") else None


def _parsed(spark: SparkSession, path: str, parser) -> DataFrame:
    """The run's own lines. One that can't be read means a damaged output and
    fails the job, as leaving it out would change the results."""
    line = F.col("line")
    damaged = F.raise_error(F.concat(F.lit(f"damaged line in {path}: "), line))
    return spread(read_text_folder(spark, path)).select(F.coalesce(parser(line), damaged).alias("_r")).select("_r.*")
