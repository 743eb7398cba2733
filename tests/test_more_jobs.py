"""Further jobs against plain-Python versions on the small and odd tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

import brute
from textbayes.plans import corpus_queries as Q
from textbayes.plans import saved_runs


@pytest.fixture(params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_path_identity(spark, folder):
    got = {r["path"]: r for r in Q.path_identity(spark, folder).collect()}
    for r in brute.rows(folder, "corpus_files"):
        p = r["path"]
        segs = p[len("/corpus/"):].split("/") if p.startswith("/corpus/") else p.lstrip("/").split("/")
        g = got[p]
        assert (g["split"], g["label"], g["doc_id"], g["depth"]) == (segs[0], segs[-2], segs[-1], len(segs) - 2)
        assert g["hidden"] == any(s.startswith(("_", ".")) for s in segs)


def _lines(text):
    if text == "":
        return []
    parts = re.split(r"\r\n|\n|\r", text)
    if re.search(r"(\r\n|\n|\r)$", text):
        parts = parts[:-1]
    return parts


def test_line_scans(spark, folder):
    want = {(d["path"], i): line for d in brute.training(folder) for i, line in enumerate(_lines(d["text"]), 1)}
    got = {(r["path"], r["line_no"]): r["line"] for r in Q.read_token_lines(spark, folder).collect()}
    assert got == want
    test_docs = [d for d in brute.documents(folder) if d["split"] == "test"]
    want = {(d["path"], i): (d["label"], line) for d in test_docs for i, line in enumerate(_lines(d["text"]), 1)}
    got = {(r["path"], r["line_no"]): (r["label"], r["line"]) for r in Q.read_corpus_tree(spark, folder).collect()}
    assert got == want


def test_content_checks(spark, folder):
    docs = [d for d in brute.documents(folder) if d["content"]]
    groups = defaultdict(list)
    for d in docs:
        groups[d["content"]].append(d)
    want = {}
    for members in groups.values():
        if len(members) > 1:
            paths = sorted(m["path"] for m in members)
            want[paths[0]] = (len(members), paths, len({m["label"] for m in members}))
    got = {r["first_path"]: (r["n_files"], list(r["paths"]), r["n_labels"])
           for r in Q.duplicate_content_groups(spark, folder).collect()}
    assert got == want

    want = {}
    for d in docs:
        if d["split"] != "test":
            continue
        train = sorted((m["path"], m["label"]) for m in groups[d["content"]] if m["split"] == "train")
        if train:
            want[d["path"]] = (d["label"], len(train), train[0][0], train[0][1])
    got = {r["test_path"]: (r["test_label"], r["n_train_copies"], r["first_train_path"], r["first_train_label"])
           for r in Q.train_test_leakage(spark, folder).collect()}
    assert got == want


def test_validate_corpus_files(spark, folder):
    catalog = {r["label"] for r in brute.rows(folder, "class_catalog")}
    want = {}
    for r in brute.rows(folder, "corpus_files"):
        p, content = r["path"], r["content"]
        segs = p[len("/corpus/"):].split("/") if p.startswith("/corpus/") else p.lstrip("/").split("/")
        checks = [
            ("outside_root", not p.startswith("/corpus/")),
            ("hidden", any(s.startswith(("_", ".")) for s in segs)),
            ("bad_split", segs[0] not in ("train", "test")),
            ("unreadable", content is None),
        ]
        if content is not None:
            try:
                content.decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            checks += [
                ("length_mismatch", r["length"] != len(content)),
                ("empty", len(content) == 0),
                ("invalid_utf8", not valid),
                ("no_tokens", not brute.tokens(content.decode("utf-8", "replace"))),
            ]
        checks += [("nested", len(segs) - 2 > 1), ("uncatalogued", segs[-2] not in catalog)]
        reason = next((name for name, hit in checks if hit), None)
        if reason:
            want[p] = reason
    got = {r["path"]: r["reason"] for r in Q.validate_corpus_files(spark, folder).collect()}
    assert got == want


def test_corpus_statistics(spark, folder):
    want = {}
    acc = defaultdict(lambda: [0, 0, 0, 0, set()])
    for d in brute.documents(folder):
        a = acc[(d["split"], d["label"])]
        toks = brute.tokens(d["text"])
        a[0] += 1
        a[1] += not toks
        a[2] += len(d["content"] or b"")
        a[3] += len(toks)
        a[4].update(toks)
    want = {k: (a[0], a[1], a[2], a[3], len(a[4])) for k, a in acc.items()}
    got = {(r["split"], r["label"]): (r["n_files"], r["n_empty"], r["n_bytes"], r["n_tokens"], r["n_distinct"])
           for r in Q.corpus_statistics(spark, folder).collect()}
    assert got == want


def test_oov_and_indicative_tokens(spark, folder):
    n_docs, n_tok = brute.counts(brute.training(folder))
    vocab = set().union(*[set(c) for c in n_tok.values()])
    got = {(r["label"], r["doc_id"]): (r["n_tokens"], r["n_unseen"], r["unseen_share"])
           for r in Q.oov_rates(spark, folder).collect()}
    for key, toks in brute.prepared(folder).items():
        unseen = sum(1 for t in toks if t not in vocab)
        share = unseen / len(toks) if toks else None
        assert got[key][:2] == (len(toks), unseen)
        assert got[key][2] == (pytest.approx(share) if share is not None else None)

    model = brute.model_table(n_docs, n_tok)
    logp = {c: {t: math.log((n + 1) / model[c]["denom"]) for t, n in n_tok[c].items()} for c in n_tok}
    want = {}
    for c in n_tok:
        lifts = []
        for t in n_tok[c]:
            others = [logp[d].get(t, math.log(1 / model[d]["denom"])) for d in n_tok if d != c]
            lifts.append((-(logp[c][t] - max(others)), t))
        for rank, (neg, t) in enumerate(sorted(lifts)[:20], start=1):
            want[(c, rank)] = (t, -neg)
    got = {(r["label"], r["rank"]): (r["token"], r["lift"]) for r in Q.most_indicative_tokens(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (t, lift) in want.items():
        assert got[k][1] == pytest.approx(lift, abs=1e-9)
        assert got[k][0] == t or got[k][1] == pytest.approx(lift, abs=1e-12)


def test_margins_and_posteriors(spark, folder):
    n_docs, n_tok = brute.counts(brute.training(folder))
    model = brute.model_table(n_docs, n_tok)
    margins = {(r["label"], r["doc_id"]): r for r in Q.prediction_margins(spark, folder).collect()}
    posts = defaultdict(dict)
    for r in Q.class_posteriors(spark, folder).collect():
        posts[(r["label"], r["doc_id"])][r["candidate"]] = r["posterior"]
    for key, toks in brute.prepared(folder).items():
        scores = brute.score(toks, model, n_tok)
        ranked = sorted(scores, key=lambda c: (-scores[c], c))
        m = margins[key]
        assert m["predicted"] == ranked[0] and m["runner_up"] == ranked[1]
        assert m["margin"] == pytest.approx(scores[ranked[0]] - scores[ranked[1]], abs=1e-8)
        assert sum(posts[key].values()) == pytest.approx(1.0, abs=1e-9)
        assert max(posts[key], key=posts[key].get) == ranked[0]


def _kfold_brute(folder):
    train = brute.training(folder)
    by_label = defaultdict(list)
    for d in train:
        by_label[d["label"]].append(d)
    fold_of = {}
    for label, docs in by_label.items():
        ordered = sorted(docs, key=lambda d: (hashlib.md5(d["doc_id"].encode()).hexdigest(), d["doc_id"]))
        for k, d in enumerate(ordered, start=1):
            fold_of[d["path"]] = (k - 1) % 5
    out = {}
    for f in range(5):
        n_docs, n_tok = brute.counts([d for d in train if fold_of[d["path"]] != f])
        model = brute.model_table(n_docs, n_tok)
        pairs = []
        for d in train:
            if fold_of[d["path"]] == f and d["text"] != "":
                pairs.append((d["label"], brute.best(brute.score(brute.tokens(d["text"]), model, n_tok))[0]))
        macro_f1 = brute.metrics(pairs)["macro"]["f1"]
        out[f] = (len(pairs), sum(t == p for t, p in pairs), macro_f1)
    return out


def test_kfold_cross_validation(spark, small_folder):
    want = _kfold_brute(small_folder)
    got = {r["fold"]: r for r in Q.kfold_cross_validation(spark, small_folder).collect()}
    for f, (n, correct, f1) in want.items():
        assert (got[f]["n_docs"], got[f]["n_correct"]) == (n, correct)
        assert got[f]["accuracy"] == pytest.approx(correct / n)
        if math.isnan(f1):
            assert math.isnan(got[f]["macro_f1"])
        else:
            assert got[f]["macro_f1"] == pytest.approx(f1)


def test_saved_runs(spark, folder):
    lines = brute.rows(folder, "saved_outputs")
    runs = defaultdict(lambda: {"doc": Counter(), "tok": defaultdict(Counter), "prep": [], "pred": []})
    rejected = set()
    for r in lines:
        m = re.match(r"^/runs/([^/]+)/(intermediate|result)/([^/]+)/[^/]+$", r["file_path"])
        kind_m = re.search(r"/([^/]+)/[^/]+$", r["file_path"])
        kind = kind_m.group(1) if kind_m and kind_m.group(1) in ("doc_count", "word_count", "preparation", "prediction") else None
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        f = line.split("\t")
        ok = False
        if kind == "doc_count":
            ok = len(f) == 2 and f[0] != "" and re.fullmatch(r"[0-9]+", f[1]) is not None
        elif kind == "word_count":
            ok = len(f) == 3 and f[0] != "" and f[1] != "" and re.fullmatch(r"[0-9]+", f[2]) is not None
        elif kind == "preparation":
            g = line.split("\t", 2)
            ok = len(g) == 3 and g[0] != "" and g[1] != ""
        elif kind == "prediction":
            ok = (len(f) == 4 and all(f[:3]) and
                  (re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", f[3]) is not None or f[3] == "NaN"))
        if not ok:
            rejected.add((r["file_path"], r["line_no"]))
            continue
        if not m or m.group(3) != kind:
            continue
        run = runs[m.group(1)]
        if kind == "doc_count":
            run["doc"][f[0]] += int(f[1])
        elif kind == "word_count":
            run["tok"][f[0]][f[1]] += int(f[2])
        elif kind == "preparation":
            g = line.split("\t", 2)
            run["prep"].append((g[0], g[1], sorted(brute.tokens(g[2]))))
        else:
            run["pred"].append((f[0], f[2]))
    got = {(r["file_path"], r["line_no"]) for r in saved_runs.validate_saved_outputs(spark, folder).collect()}
    assert got == rejected

    want = {}
    for name, run in runs.items():
        if not (run["doc"] and run["tok"] and run["prep"]):
            continue
        model = brute.model_table(run["doc"], run["tok"])
        for label, doc_id, toks in run["prep"]:
            want[(name, label, doc_id)] = brute.best(brute.score(toks, model, run["tok"]))
    got = {(r["run"], r["label"], r["doc_id"]): (r["predicted"], r["log_score"])
           for r in saved_runs.predict_saved_run(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (p, s) in want.items():
        assert got[k][0] == p and got[k][1] == pytest.approx(s, rel=1e-9)

    report = {(r["run"], r["scope"], r["label"], r["metric"]): r["value"]
              for r in saved_runs.evaluate_saved_run(spark, folder).collect()}
    for name, run in runs.items():
        if not run["pred"]:
            continue
        m = brute.metrics(run["pred"])
        for c, vals in m["class"].items():
            for metric in ("precision", "recall", "f1"):
                v = report[(name, "class", c, metric)]
                assert (math.isnan(v) and math.isnan(vals[metric])) or v == pytest.approx(vals[metric])
