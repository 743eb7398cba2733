"""Overdue deliveries: the stream against a look at all rows, with a stop in between."""

import os
import tempfile
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from textbayes.streaming.overdue_stream import reported_deliveries, start_overdue_stream

DAYS, LATENESS = timedelta(days=31), timedelta(days=3)


def _overdue(folder):
    deliveries = pq.read_table(f"{folder}/incoming_docs.parquet").to_pylist()
    feedback = pq.read_table(f"{folder}/label_feedback.parquet").to_pylist()
    now = min(max(r["received_at"] for r in deliveries), max(r["assigned_at"] for r in feedback)) - LATENESS
    given = {}
    for r in feedback:
        if r["label"] is not None:
            given[r["delivery_id"]] = min(r["assigned_at"], given.get(r["delivery_id"], r["assigned_at"]))
    return {
        r["delivery_id"]: (r["doc_key"], r["feed"])
        for r in deliveries
        if r["received_at"] + DAYS < now and not (r["delivery_id"] in given and given[r["delivery_id"]] <= r["received_at"] + DAYS)
    }


def _found(rows):
    assert all(r["due_at"] - r["received_at"] == DAYS for r in rows)
    found = {r["delivery_id"]: (r["doc_key"], r["feed"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_arrival_in_batches_with_a_stop(spark, small_folder):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = {}
    for name, time in (("incoming_docs", "received_at"), ("label_feedback", "assigned_at")):
        os.makedirs(f"{work}/{name}")
        rows = pq.read_table(f"{small_folder}/{name}.parquet").sort_by(time)
        size = -(-rows.num_rows // 4)
        # Neighbouring pieces overlap: some rows arrive again in the next one.
        pieces[name] = [rows.slice(max(0, i * size - 5), size + 5) for i in range(4)]

    def arrive(numbers):
        for name, parts in pieces.items():
            for i in numbers:
                pq.write_table(pa.table(parts[i]), f"{work}/{name}/part-{i}.parquet")
        start_overdue_stream(
            spark, f"{work}/incoming_docs", f"{work}/label_feedback", f"{work}/state", max_files_per_trigger=1
        ).awaitTermination()
        return _found(reported_deliveries(spark, f"{work}/state").collect())

    early = arrive([0, 1])
    assert 0 < len(early) < len(_overdue(small_folder))
    assert arrive([2, 3]) == _overdue(small_folder)


def test_nothing_is_overdue_without_labels(spark, small_folder):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("incoming_docs", "label_feedback"):
        os.makedirs(f"{work}/{name}")
    run = lambda: start_overdue_stream(spark, f"{work}/incoming_docs", f"{work}/label_feedback", f"{work}/state").awaitTermination()
    run()
    assert reported_deliveries(spark, f"{work}/state").collect() == []
    pq.write_table(pq.read_table(f"{small_folder}/incoming_docs.parquet"), f"{work}/incoming_docs/part-0.parquet")
    pq.write_table(pq.read_table(f"{small_folder}/label_feedback.parquet").slice(0, 0), f"{work}/label_feedback/part-0.parquet")
    run()
    assert reported_deliveries(spark, f"{work}/state").collect() == []
