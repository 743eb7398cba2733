"""Nearest documents against the cosine of every pair."""

import math
from collections import Counter

import pytest

import brute
from textbayes.operators import neighbours
from textbayes.operators.neighbours import nearest_documents
from textbayes.plans.corpus import test_documents as documents_to_test
from textbayes.plans.corpus import training_documents


def _nearest(asked, collection, k=5):
    """``asked`` and ``collection`` map keys to token lists."""
    uses = {key: Counter(tokens) for key, tokens in collection.items() if tokens}
    df = Counter(t for u in uses.values() for t in u)
    weigh = lambda u: {t: n * math.log(len(uses) / df[t]) for t, n in u.items() if t in df}
    weights = {key: weigh(u) for key, u in uses.items()}
    length = lambda w: math.sqrt(sum(x * x for x in w.values()))
    out = {}
    for q, tokens in asked.items():
        mine, found = weigh(Counter(tokens)), []
        for key, w in weights.items():
            both = length(mine) * length(w)
            similarity = round(sum(x * w[t] for t, x in mine.items() if t in w) / both, 6) if both else 0
            if similarity > 0:
                found.append((-similarity, key))
        out |= {(*q, rank): (key, pytest.approx(-s, abs=2e-6)) for rank, (s, key) in enumerate(sorted(found)[:k], 1)}
    return out


def _training(folder):
    return {d["path"]: brute.tokens(d["text"]) for d in brute.training(folder)}


@pytest.mark.parametrize("common_tokens", [1, 10_000])
def test_nearest_documents_of_all_test_documents(spark, small_folder, common_tokens):
    asked, train = documents_to_test(spark, small_folder), training_documents(spark, small_folder)
    found = nearest_documents(asked, ["label", "doc_id"], train, "path", 5, common_tokens).collect()
    want = _nearest(brute.prepared(small_folder), _training(small_folder))
    got = {(r["label"], r["doc_id"], r["rank"]): (r["path"], r["similarity"]) for r in found}
    assert got.keys() == want.keys()
    # Paths may change places only where the sixth decimal is a matter of rounding.
    assert all(got[k][1] == want[k][1] for k in want)
    assert sum(got[k][0] != want[k][0] for k in want) <= len(want) / 500


def _tables(spark, texts):
    docs = spark.createDataFrame([*texts.items()], "path string, text string")
    return docs.withColumnRenamed("path", "doc_id"), docs


def test_neighbours_come_from_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    monkeypatch.setattr(neighbours, "MAX_PARTS", 2)
    # Each text has nine copies, so that places are given by path, and a few have no token.
    texts = {f"{i:03}": "" if i > 85 else f"the w{i % 9} w{i % 9} v{i % 3}" + " a" * (i % 9 % 2) for i in range(90)}
    asked, known = _tables(spark, texts)
    found = nearest_documents(asked, ["doc_id"], known, "path", 5).collect()
    tokens = {path: text.split() for path, text in texts.items()}
    want = _nearest({(path,): t for path, t in tokens.items()}, tokens)
    assert {(r["doc_id"], r["rank"]): (r["path"], r["similarity"]) for r in found} == want


def test_documents_with_a_common_token_are_not_joined_by_it(spark):
    asked, known = _tables(spark, {"1": "the x", "2": "the y", "3": "z"})
    plan = nearest_documents(asked, ["doc_id"], known, "path")._jdf.queryExecution().executedPlan().toString()
    assert "term" not in plan.split("InMemoryRelation")[0]
