"""Streaming jobs: the final state must not depend on arrival order, batch
sizes or restarts, and must equal the batch answer."""

import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from textbayes.operators import feed
from textbayes.plans import corpus_queries
from textbayes.plans.corpus import corpus_model, table
from textbayes.streaming import corpus_stream, volume_stream


def _split_into_files(src: str, parts: int, seed: int) -> list[pa.Table]:
    """Rows of a table shuffled and cut into ``parts`` pieces."""
    t = pq.read_table(src)
    order = list(range(t.num_rows))
    random.Random(seed).shuffle(order)
    t = t.take(order)
    size = -(-t.num_rows // parts)
    return [t.slice(i * size, size) for i in range(parts)]


def _write(pieces, folder, start):
    for i, piece in enumerate(pieces, start=start):
        pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def feed_model(spark, small_folder):
    return corpus_model(spark, small_folder)


def test_corpus_stream_counts_each_file_once(spark, small_folder):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "source")
    os.makedirs(source)
    pieces = _split_into_files(f"{small_folder}/corpus_files.parquet", 5, 3)
    catalog = table(spark, small_folder, "class_catalog")
    state = corpus_stream.CorpusState(os.path.join(work, "state"))
    _write(pieces[:2], source, 0)
    corpus_stream.start_corpus_stream(spark, source, catalog, state, max_files_per_trigger=1).awaitTermination()
    state.compact(spark)
    # The rest arrives, one file repeating an earlier one.
    _write(pieces[2:] + [pieces[0]], source, 2)
    corpus_stream.start_corpus_stream(spark, source, catalog, state, max_files_per_trigger=1).awaitTermination()
    model = corpus_stream.current_model(spark, state)
    got = {(r["label"], r["token"]): r["n"] for r in model.token_counts.collect()}
    want = {(r["label"], r["token"]): r["n"] for r in corpus_queries.count_class_tokens(spark, small_folder).collect()}
    assert got == want
    docs = {r["label"]: r["n_docs"] for r in model.doc_counts.collect()}
    assert docs == {r["label"]: r["n_docs"] for r in corpus_queries.count_class_documents(spark, small_folder).collect()}

    # Growth by day, recounted from all files up to each day.
    day_of = {r["path"]: r["modification_time"].date() for r in brute.rows(small_folder, "corpus_files")}
    got = {(r["day"], r["label"]): tuple(r[2:]) for r in corpus_stream.growth_by_day(spark, state).collect()}
    train, want = brute.training(small_folder), {}
    n_docs, uses = Counter(), defaultdict(Counter)
    for day in sorted({day_of[d["path"]] for d in train}):
        new_docs, new_uses = brute.counts([d for d in train if day_of[d["path"]] == day])
        n_docs += new_docs
        for label, seen in new_uses.items():
            uses[label].update(seen)
        for label, n in n_docs.items():
            want[day, label] = (n, pytest.approx(n / sum(n_docs.values())), sum(uses[label].values()), len(uses[label]))
    assert got == want


def test_revised_files_replace_their_counts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "source")
    os.makedirs(source)
    catalog = spark.createDataFrame([("A", True), ("B", True)], "label string, selected boolean")
    # Made-up files: revised within a batch and by later ones, the old version late or sent again.
    batches = [
        [("A/1", 1, "x y"), ("A/1", 2, "x x"), ("B/2", 5, "y")],
        [("A/1", 3, "z"), ("B/2", 4, "old"), ("B/3", 1, "")],
        [("A/1", 2, "x x"), ("A/1", 3, "z"), ("B/3", 2, "z z")],
    ]
    schema = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")),
                        ("length", pa.int64()), ("content", pa.binary())])
    state, latest = corpus_stream.CorpusState(os.path.join(work, "state")), {}
    for i, files in enumerate(batches):
        rows = [{"path": f"/corpus/train/{p}", "modification_time": datetime(2024, 1, day), "length": len(text),
                 "content": text.encode()} for p, day, text in files]
        _write([pa.Table.from_pylist(rows, schema)], source, i)
        corpus_stream.start_corpus_stream(spark, source, catalog, state).awaitTermination()
        for p, day, text in files:
            latest[p] = max(latest.get(p, (0, "")), (day, text))
        want_docs, want = brute.counts([{"label": p[0], "text": text} for p, (_, text) in latest.items()])
        for replayed in (False, True):
            if replayed:
                # The batch is logged again, as after a stop before its end, and compacted.
                corpus_stream._log_count_changes(spark, state, i)
                state.compact(spark)
            model = corpus_stream.current_model(spark, state)
            assert {r["label"]: r["n_docs"] for r in model.doc_counts.collect()} == want_docs
            got = {(r["label"], r["token"]): r["n"] for r in model.token_counts.collect()}
            assert got == {(c, t): n for c, seen in want.items() for t, n in seen.items()}


def test_hourly_volume_emits_closes_and_corrects_windows(spark, small_folder):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "source")
    os.makedirs(source)
    # In order of sending, but for a tenth of the rows, which come last.
    rows = sorted(brute.rows(small_folder, "incoming_docs"), key=lambda r: r["sent_at"])
    late, prompt = rows[::10], [r for i, r in enumerate(rows) if i % 10]
    half = len(prompt) // 2
    schema = pq.read_schema(f"{small_folder}/incoming_docs.parquet")

    def volume(seen):
        ids, keys = defaultdict(set), defaultdict(set)
        for r in seen:
            window = (r["feed"], r["sent_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None))
            ids[window].add(r["delivery_id"])
            keys[window].add(r["doc_key"])
        return {w: (len(ids[w]), len(keys[w])) for w in ids}

    def emitted():
        state = volume_stream.VolumeState(os.path.join(work, "state"))
        found = volume_stream.emitted_windows(spark, state)
        start = F.date_format("window_start", "yyyy-MM-dd HH").alias("start")
        return {(r["feed"], datetime.strptime(r["start"], "%Y-%m-%d %H")): (r["n_deliveries"], r["n_documents"])
                for r in found.select("feed", start, "n_deliveries", "n_documents").collect()}

    def closed(seen):
        newest = max(r["sent_at"] for r in seen).replace(tzinfo=None)
        return {w: n for w, n in volume(seen).items() if newest - w[1] > timedelta(days=3, hours=1)}

    seen = []
    for i, piece in enumerate([prompt[:half], prompt[half:], late]):
        _write([pa.Table.from_pylist(piece, schema)], source, i)
        # A new state object each time, as after a restart.
        state = volume_stream.VolumeState(os.path.join(work, "state"))
        volume_stream.start_volume_stream(spark, source, state).awaitTermination()
        seen += piece
        assert emitted() == closed(seen)
    for _ in range(2):
        volume_stream.emit_open_windows(spark, state)
        assert emitted() == volume(rows)
    # The input goes on after all, with copies only.
    _write([pa.Table.from_pylist(rows[-50:], schema)], source, 3)
    volume_stream.start_volume_stream(spark, source, state).awaitTermination()
    assert emitted() == volume(rows)


def test_corpus_stream_from_a_directory(spark):
    from pyspark.sql import Row

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(work, "corpus")
    # Made-up corpus files arriving in two waves.
    first = {"train/A/1.txt": b"x y\r\nx\r\n", "train/B/2.txt": b"y\n", "test/A/3.txt": b"x\n"}
    second = {"train/A/4.txt": b"z\n", "train/A/deep/5.txt": b"w\n", "train/C/6.txt": b"c\n"}

    def put(files):
        for rel, data in files.items():
            path = os.path.join(root, *rel.split("/"))
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as f:
                f.write(data)

    catalog = spark.createDataFrame([Row(label="A", selected=True), Row(label="B", selected=True),
                                     Row(label="C", selected=False)])
    state = corpus_stream.CorpusState(os.path.join(work, "state"))
    put(first)
    corpus_stream.start_corpus_stream(spark, root, catalog, state, root="file:" + root,
                                      source_format="binaryFile").awaitTermination()
    put(second)
    corpus_stream.start_corpus_stream(spark, root, catalog, state, root="file:" + root,
                                      source_format="binaryFile").awaitTermination()
    model = corpus_stream.current_model(spark, state)
    assert {(r["label"], r["token"]): r["n"] for r in model.token_counts.collect()} == {
        ("A", "x"): 2, ("A", "y"): 1, ("A", "z"): 1, ("B", "y"): 1}
    assert {r["label"]: r["n_docs"] for r in model.doc_counts.collect()} == {"A": 2, "B": 1}
