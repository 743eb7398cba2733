"""A plain-Python version of the classifier, written for clarity rather than
speed, to check the Spark jobs on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TOKEN = re.compile(r"[^ \t\n\r\x0b\x0c]+")
ROOT = "/corpus/"


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text or "")


def documents(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "corpus_files"):
        path = r["path"]
        if not path.startswith(ROOT):
            continue
        segs = path[len(ROOT):].split("/")
        if any(s.startswith(("_", ".")) for s in segs):
            continue
        content = r["content"]
        out.append(
            {
                "path": path,
                "split": segs[0],
                "label": segs[-2],
                "doc_id": segs[-1],
                "depth": len(segs) - 2,
                "content": content,
                "text": content.decode("utf-8", "replace") if content is not None else "",
            }
        )
    return out


def selected(folder: str) -> set[str]:
    return {r["label"] for r in rows(folder, "class_catalog") if r["selected"]}


def training(folder: str) -> list[dict]:
    chosen = selected(folder)
    return [d for d in documents(folder) if d["split"] == "train" and d["depth"] == 1 and d["label"] in chosen]


def counts(train: list[dict]) -> tuple[Counter, dict[str, Counter]]:
    n_docs: Counter = Counter()
    n_tok: dict[str, Counter] = defaultdict(Counter)
    for d in train:
        n_docs[d["label"]] += 1
        n_tok[d["label"]].update(tokens(d["text"]))
    return n_docs, n_tok


def model_table(n_docs: Counter, n_tok: dict[str, Counter], vocabulary: str = "class") -> dict[str, dict]:
    total = sum(n_docs.values())
    vocab = len(set().union(*[set(c) for c in n_tok.values()])) if n_tok else 0
    out = {}
    for label, n in n_docs.items():
        c = n_tok.get(label, Counter())
        n_tokens = sum(c.values())
        extra = len(c) if vocabulary == "class" else vocab
        out[label] = {
            "n_docs": n,
            "prior": n / total,
            "n_tokens": n_tokens,
            "n_distinct": len(c),
            "denom": n_tokens + extra,
        }
    return out


def score(doc_tokens: list[str], model: dict[str, dict], n_tok: dict[str, Counter]) -> dict[str, float]:
    """Direct form: ln prior plus ln((n + 1) / denom) per occurrence."""
    out = {}
    for label, m in model.items():
        s = math.log(m["prior"])
        for t in doc_tokens:
            s += math.log((n_tok[label].get(t, 0) + 1) / m["denom"])
        out[label] = s
    return out


def best(scores: dict[str, float]) -> tuple[str, float]:
    label = min(scores, key=lambda c: (-scores[c], c))
    return label, scores[label]


def prepared(folder: str) -> dict[tuple[str, str], list[str]]:
    out: dict[tuple[str, str], list[str]] = {}
    for d in documents(folder):
        if d["split"] != "test" or d["text"] == "":
            continue
        out.setdefault((d["label"], d["doc_id"]), []).extend(tokens(d["text"]))
    return {k: sorted(v) for k, v in out.items()}


def predictions(folder: str, vocabulary: str = "class") -> dict[tuple[str, str], tuple[str, float]]:
    n_docs, n_tok = counts(training(folder))
    model = model_table(n_docs, n_tok, vocabulary)
    return {k: best(score(v, model, n_tok)) for k, v in prepared(folder).items()}


def metrics(pairs: list[tuple[str, str]]) -> dict:
    """Per-class, macro and micro precision, recall, F1 with NaN for 0/0."""
    nan = float("nan")

    def ratio(a, b):
        return a / b if b else nan

    def f1(p, r):
        if math.isnan(p) or math.isnan(r) or p + r == 0:
            return nan
        return 2 * p * r / (p + r)

    classes = {c for pair in pairs for c in pair}
    per = {}
    for c in classes:
        tp = sum(1 for t, p in pairs if t == c and p == c)
        fp = sum(1 for t, p in pairs if p == c and t != c)
        fn = sum(1 for t, p in pairs if t == c and p != c)
        p, r = ratio(tp, tp + fp), ratio(tp, tp + fn)
        per[c] = {"tp": tp, "fp": fp, "fn": fn, "precision": p, "recall": r, "f1": f1(p, r)}
    macro = {m: sum(v[m] for v in per.values()) / len(per) for m in ("precision", "recall", "f1")} if per else {}
    tp = sum(v["tp"] for v in per.values())
    fp = sum(v["fp"] for v in per.values())
    fn = sum(v["fn"] for v in per.values())
    p, r = ratio(tp, tp + fp), ratio(tp, tp + fn)
    micro = {"tp": tp, "fp": fp, "fn": fn, "precision": p, "recall": r, "f1": f1(p, r)}
    return {"class": per, "macro": macro, "micro": micro}


def md5_rank(keys: list[str]) -> list[str]:
    return sorted(keys, key=lambda k: (hashlib.md5(k.encode()).hexdigest(), k))
