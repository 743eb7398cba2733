"""Phrases of classes against plain Python."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import brute
from textbayes.operators.phrases import JOINER, join_phrases


def _phrases(folder):
    pairs, docs = defaultdict(Counter), defaultdict(Counter)
    for d in brute.training(folder):
        tokens = brute.tokens(d["text"])
        found = list(zip(tokens, tokens[1:]))
        pairs[d["label"]].update(found)
        docs[d["label"]].update(set(found))
    out = {}
    for label, counts in pairs.items():
        n_all, r, s = counts.total(), Counter(), Counter()
        for (a, b), n in counts.items():
            r[a] += n
            s[b] += n
        scored = []
        for (a, b), n in counts.items():
            if docs[label][a, b] < 5 or n * n_all <= r[a] * s[b]:
                continue
            cells = [(n, r[a], s[b]), (r[a] - n, r[a], n_all - s[b]), (s[b] - n, n_all - r[a], s[b]), (n_all - r[a] - s[b] + n, n_all - r[a], n_all - s[b])]
            g = 2 * sum(o * math.log(o * n_all / (x * y)) for o, x, y in cells if o)
            scored.append((-round(g, 6), f"{a} {b}"))
        out[label] = [p for _, p in sorted(scored)[:20]]
    return out


def _joined(tokens, phrases):
    out, i = [], 0
    while i < len(tokens):
        pair = " ".join(tokens[i : i + 2])
        out.append(pair if pair in phrases else tokens[i])
        i += 2 if pair in phrases else 1
    return out


def test_joining_goes_from_the_start_without_overlap(spark):
    text = "a a a\tb a.c (x y) x\r\ny\n b c"
    rows = spark.createDataFrame([(text,), ("",), (" \n",), (None,)], "text string")
    listed = [("a", "a"), ("a", "b"), ("(x", "y)"), ("x", "y"), ("y", "b"), ("a.c", "z")]
    found = [r[0] for r in rows.select(join_phrases(F.col("text"), listed)).collect()]
    assert found[0].split(" ")[1:-1] == [f"a{JOINER}a", f"a{JOINER}b", "a.c", f"(x{JOINER}y)", f"x{JOINER}y", "b", "c"]
    assert found[1] == "" and found[2].strip() == ""
