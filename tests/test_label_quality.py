"""Annotators, labels at delivery, calibration and F1 intervals, against plain Python.

Labels and annotators in small tables are made up for the tests."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute
from textbayes.operators.calibration import fit_calibration, with_probability
from textbayes.operators.evaluation import f1_intervals
from textbayes.operators.feed import labels_at_delivery
from textbayes.plans import feed_queries


def _reliability(rows, rounds=20):
    votes = defaultdict(list)
    for r in {r["feedback_id"]: r for r in rows}.values():
        if r["label"] is not None:
            votes[r["doc_key"]].append((r["annotator"], r["label"]))
    t = {d: {k: n / len(v) for k, n in Counter(x for _, x in v).items()} for d, v in votes.items()}
    for _ in range(rounds):
        p, e, total = Counter(), Counter(), Counter()
        for d, probabilities in t.items():
            for k, value in probabilities.items():
                p[k] += value / len(t)
                for a, label in votes[d]:
                    e[a, k, label] += value
                    total[a, k] += value
        for d, v in votes.items():
            share = {k: p[k] * math.prod(e[a, k, x] / total[a, k] if total[a, k] else 0 for a, x in v) for k in p}
            t[d] = {k: s / sum(share.values()) for k, s in share.items() if s > 0}
    found = defaultdict(list)
    for d, v in votes.items():
        for a, label in v:
            found[a, label].append(t[d].get(label, 0.0))
    return {k: (len(x), pytest.approx(sum(x) / len(x), abs=1e-7)) for k, x in found.items()}


@pytest.mark.parametrize("folder", ["small_folder", "odd_folder"])
def test_annotator_reliability(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = _reliability(pq.read_table(f"{folder}/label_feedback.parquet").to_pylist())
    got = {(r["annotator"], r["label"]): (r["n_votes"], r["reliability"]) for r in feed_queries.annotator_reliability(spark, folder).collect()}
    assert got == want


def test_labels_at_delivery(spark):
    rng, start = random.Random(4), datetime(2026, 3, 1, 22, tzinfo=timezone.utc)
    when = lambda: start + timedelta(hours=rng.randrange(96))
    deliveries = [(i, f"d{rng.randrange(12)}", when()) for i in range(300)]
    feedback = [(i, f"d{rng.randrange(10)}", rng.choice(["A", "b ", None]), when()) for i in range(150)]
    rows = spark.createDataFrame(deliveries + deliveries[:40], "delivery_id long, doc_key string, received_at timestamp").repartition(4)
    facts = spark.createDataFrame(feedback + feedback[:30], "feedback_id long, doc_key string, label string, assigned_at timestamp").repartition(3)
    want = {}
    for i, doc, at in deliveries:
        known = max(((t, f, label) for f, d, label, t in feedback if d == doc and t <= at), key=lambda x: x[:2], default=None)
        want[i] = (doc, known[2], known[1]) if known else (doc, None, None)
    found = labels_at_delivery(rows, facts).collect()
    assert len(found) == len(want)
    assert {r["delivery_id"]: (r["doc_key"], r["label"], r["feedback_id"]) for r in found} == want
    assert all(r["assigned_at"] <= r["received_at"] for r in found if r["assigned_at"])
    assert labels_at_delivery(rows, facts.limit(0)).where("feedback_id IS NULL").count() == 300


def _isotonic(pairs):
    """For each gap the max over starts of the min over ends of the mean right share."""
    margins = sorted({m for m, _ in pairs})
    n, right = Counter(m for m, _ in pairs), Counter(m for m, r in pairs if r)
    upto = np.cumsum([[n[m], right[m]] for m in margins], axis=0)
    mean = lambda i, j: (upto[j][1] - (upto[i - 1][1] if i else 0)) / (upto[j][0] - (upto[i - 1][0] if i else 0))
    return {m: max(min(mean(i, j) for j in range(k, len(margins))) for i in range(k + 1)) for k, m in enumerate(margins)}


def test_isotonic_calibration(spark):
    rng = random.Random(6)
    pairs = [(round(rng.random() * 8, 1), rng.random() < 0.2 + 0.08 * i % 0.8) for i in range(400)]
    known = spark.createDataFrame([*pairs, (None, True)], "margin double, is_right boolean")
    want = _isotonic(pairs)
    asked = [-1.0, 0.05, *want, 100.0]
    rows = spark.createDataFrame([(m, "own") for m in asked], "margin double, fact string").repartition(3)
    steps = fit_calibration(known)
    got = {r["margin"]: r["probability"] for r in with_probability(rows, steps).collect()}
    at = lambda m: want[max((x for x in want if x <= m), default=min(want))]
    assert got == {m: pytest.approx(at(m)) for m in asked}
    assert with_probability(rows, steps.limit(0)).collect() == []


def test_f1_intervals_cover_row_by_row_resamples(spark):
    rng = np.random.default_rng(8)
    labels = ["a"] * 200 + ["b"] * 60 + ["c"] * 3 + ["gone"] * 2
    predicted = [label if rng.random() < 0.8 and label != "gone" else "a" for label in labels]
    rows = spark.createDataFrame([*zip(labels, predicted), (None, "a")], "label string, predicted string")
    got = {(r["scope"], r["label"]): r for r in f1_intervals(rows).collect()}
    assert sorted(map(str, got.values())) == sorted(map(str, f1_intervals(rows.repartition(3)).collect()))
    true, guess = np.array(labels), np.array(predicted)
    weights = rng.poisson(1, (20_000, len(labels)))
    hit = true == guess
    for (scope, label), r in got.items():
        tp = hit if scope == "micro" else hit & (true == label)
        missed = 2.0 * ~hit if scope == "micro" else 1.0 * (~hit & ((true == label) | (guess == label)))
        if not tp.any():
            assert all(math.isnan(r[c]) for c in ("f1", "low", "high"))
            continue
        assert r["f1"] == pytest.approx(2 * tp.sum() / (2 * tp.sum() + missed.sum()))
        hits, misses = 2 * weights @ tp, weights @ missed
        values = (hits / np.maximum(hits + misses, 1))[hits + misses > 0]
        assert (values < r["low"]).mean() <= 0.05 and (values <= r["low"]).mean() >= 0.01
        assert (values > r["high"]).mean() <= 0.05 and (values >= r["high"]).mean() >= 0.01
