"""Vocabulary drift: distances against plain Python, and changes planted in the feed.

Feeds with planted changes are made up for the tests."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from textbayes.operators.drift import vocabulary_drift
from textbayes.operators.feed import latest_versions
from textbayes.plans import feed_queries
from textbayes.plans.corpus import table


def _distance(week, earlier):
    total = 0.0
    for t in week.keys() | earlier.keys():
        p, q = week[t] / week.total(), earlier[t] / earlier.total()
        total += sum(x / 2 * math.log2(2 * x / (p + q)) for x in (p, q) if x)
    return math.sqrt(max(total, 0))


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_distances(spark, request, folder):
    folder = request.getfixturevalue(folder)
    latest = {}
    for r in pq.read_table(f"{folder}/incoming_docs.parquet").to_pylist():
        if r["doc_key"] not in latest or (r["sent_at"], r["delivery_id"]) > (latest[r["doc_key"]]["sent_at"], latest[r["doc_key"]]["delivery_id"]):
            latest[r["doc_key"]] = r
    weeks = defaultdict(lambda: defaultdict(Counter))
    for r in latest.values():
        day = r["sent_at"].date()
        if tokens := brute.tokens(r["body"] or ""):
            weeks[r["feed"]][day - timedelta(days=day.weekday())].update(tokens)
    want = {}
    for feed, found in weeks.items():
        earlier = Counter()
        for week in sorted(found):
            distance = pytest.approx(_distance(found[week], earlier), abs=1e-6) if earlier else None
            want[feed, week] = (found[week].total(), distance)
            earlier += found[week]
    rows = feed_queries.vocabulary_drift_by_feed(spark, folder).collect()
    assert {(r["feed"], r["week"]): (r["n_tokens"], r["distance"]) for r in rows} == want


def test_planted_changes(spark):
    rng, start = random.Random(3), datetime(2026, 1, 7, 12, tzinfo=timezone.utc)
    words = {name: [f"{name}{i}" for i in range(400)] for name in "xyz"}
    rows = []
    for week in range(20):
        for feed, vocabulary in {
            "whole": "x" if week < 9 else "y",
            "twice": "x" if week < 6 else "y" if week < 13 else "z",
            "part": "x" if week < 11 else "xyy",
            "steady": "x",
            "early": "x" if week < 3 else "y",
        }.items():
            for doc in range(5):
                body = " ".join(rng.choice(words[rng.choice(vocabulary)]) for _ in range(60))
                rows.append((f"{feed}:{week}:{doc}", feed, start + timedelta(weeks=week), body))
        rows.append((f"same:{week}", "same", start + timedelta(weeks=week), " ".join(words["x"])))
        rows.append((f"empty:{week}", "empty", start + timedelta(weeks=week), None))
    docs = spark.createDataFrame(rows, "doc_key string, feed string, sent_at timestamp, body string").repartition(4)
    found = vocabulary_drift(docs).collect()
    first = datetime(2026, 1, 5).date()
    changes = sorted((r["feed"], (r["week"] - first).days // 7) for r in found if r["changed"])
    assert changes == [("part", 11), ("twice", 6), ("twice", 13), ("whole", 9)]
    same = [r["distance"] for r in found if r["feed"] == "same"]
    assert same.count(None) == 1 and all(d < 1e-6 for d in same if d is not None)
    assert {r["feed"] for r in found} == {"whole", "twice", "part", "steady", "early", "same"}


@pytest.mark.parametrize("seed", range(3))
def test_shuffled_bodies_seldom_look_like_a_change(spark, small_folder, seed):
    """Each feed's bodies are dealt out to its documents anew."""
    docs = latest_versions(table(spark, small_folder, "incoming_docs")).select("feed", "doc_key", "sent_at", "body")
    place = lambda order: F.row_number().over(Window.partitionBy("feed").orderBy(order, "doc_key"))
    bodies = docs.select("feed", "body", place(F.xxhash64("doc_key", F.lit(seed))).alias("n"))
    shuffled = docs.drop("body").withColumn("n", place(F.col("sent_at"))).join(bodies, ["feed", "n"])
    found = vocabulary_drift(shuffled)
    feeds, changed = found.agg(F.count_distinct("feed"), F.count_distinct(F.when(F.col("changed"), F.col("feed")))).first()
    assert changed <= feeds / 10
