"""Collocations against a count of every phrase in plain Python.

All texts here are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from textbayes.llm import phrases
from textbayes.llm.phrases import collocations


def plain(rows, min_count, max_words, percent=100):
    n_words, uses = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang] += len(words)
            uses.update((lang, tuple(words[i : i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    found = []
    often = {k: n for k, n in uses.items() if n >= min_count and len(k[1]) > 1}
    for (lang, words), a in often.items():
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(m == lang and len(w) > len(words) and 100 * n >= percent * a and inside(w) for (m, w), n in often.items()):
            continue
        cuts = [(1000 * a * n_words[lang] // (uses[lang, words[:k]] * uses[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), uses[lang, words[:k]], uses[lang, words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        out.append((lang, rank[lang], phrase.decode(), -a, left, right, n_words[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "hall", "é", "Élan", "\U0001f600", "", "a-b", " ", "x" * 300]
    fixed = ["new york city hall of", "in spite of", "no no no no no no", "as well as"]
    out = [(None, None), ("en", ""), ("en", " ,;\t"), ("und", "in spite of"), ("x y", "new york"), ("en", "no " * 4000)]
    for _ in range(400):
        text = "".join(rng.choice([*words, *fixed]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(30)))
        out.append((rng.choice(["en", "en", "de", None, "und"]), text))
    return out


@pytest.mark.parametrize(("min_count", "max_words", "percent", "common"), [(20, 5, 100, 1 / 2000), (5, 4, 80, 0.05), (30, 2, 100, 1)])
def test_collocations(spark, rows, monkeypatch, min_count, max_words, percent, common):
    monkeypatch.setattr(phrases, "COMMON", common)
    docs = spark.createDataFrame([(*r, "own") for r in rows], "lang string, text string, phrase string").repartition(3)
    found = collocations(docs, min_count, max_words, covered_percent=percent).collect()
    assert sorted(map(tuple, found)) == plain(rows, min_count, max_words, percent)


def test_top_and_empty(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, 20, top=3).collect())) == [r for r in plain(rows, 20, 5) if r[1] <= 3]
    assert collocations(docs.limit(0)).collect() == []
