"""Operators on texts against plain versions that look at every string.

All texts here are made up for the tests."""

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from textbayes.llm.decontamination import benchmark_hits, without_benchmark
from textbayes.llm.quality import CUT, features, fit_quality, with_quality
from textbayes.llm.repeats import without_repeats
from textbayes.llm.simhash import near_duplicates
from textbayes.llm.tokens import TextEncoder, default_tokenizer

NO_ID = 1 << 62


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def odd_texts():
    return [(None, None), (9001, None), (9002, ""), (9003, " \n\t"), (9004, "x" * 30_000), (9005, "é" * 60), (9005, "é" * 60)]


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(1)
    parts = ["".join(rng.choice("abcdé ") for _ in range(rng.choice([30, 49, 50, 51, 80, 300]))) for _ in range(12)]
    parts += ["ab" * 60, "x" * 200, "To " * 40]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(parts) + rng.choice(["", "|", str(rng.randrange(10))]) for _ in range(rng.choice([0, 1, 3, 8])))
        rows.append((rng.choice([i, i, i, None]), text))
    return rows + odd_texts()


def test_repeated_passages(spark, passages):
    first = {}
    for doc, text in passages:
        data, doc = (text or "").encode(), NO_ID if doc is None else doc
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], NO_ID), doc)
    expected = []
    for doc, text in passages:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < (NO_ID if doc is None else doc):
                gone[i : i + 50] = [True] * 50
        spans = [(m.start(), m.end()) for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        expected.append((doc, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)))
    found = without_repeats(docs(spark, passages)).collect()
    got = [(r["row"]["doc_id"], r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_whole_characters_stay_valid_text(spark):
    shared = "é" * 40
    rows = docs(spark, [(1, "é" + shared), (2, "aÉ" + shared + "Éb"), (3, "")])
    kept = {r["row"]["doc_id"]: bytes(r["kept"]).decode() for r in without_repeats(rows, whole_characters=True).collect()}
    assert kept[1] == "é" + shared and kept[3] == ""
    assert kept[2].startswith("aÉ") and kept[2].endswith("Éb") and len(kept[2]) < 10


def test_no_rows_and_other_columns(spark):
    empty = docs(spark, []).selectExpr("doc_id", "text", "'x' AS chunk", "1 AS row")
    assert without_repeats(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    one = docs(spark, [(1, "a b c")]).selectExpr("doc_id", "text", "'x' AS chunk", "1 AS row", "2 AS items")
    assert without_repeats(one).select("row.*").columns == ["doc_id", "chunk", "row", "items"]
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert without_benchmark(one, benchmark).count() == 0
    assert without_benchmark(one, benchmark.filter("false")).columns == one.columns
    assert benchmark_hits(empty, benchmark).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash_groups(spark):
    rng = random.Random(4)
    rows = odd_texts()[1:]
    for i in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.choice([2, 60, 300]))]
        for copy in range(4):
            changed = list(words)
            changed[rng.randrange(len(words))] = "new%d" % rng.randrange(3)
            rows.append((i * 4 + copy, rng.choice([" ", "\n ", "  "]).join(changed)))
    prints = {(doc, text): plain_fingerprint(text) for doc, text in rows}
    group = {doc: doc for doc, _ in rows}
    for _ in range(8):
        for (a, _), x in prints.items():
            for (b, _), y in prints.items():
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs(spark, rows)).collect()
    expected = sorted((doc, f"{prints[doc, text]:016x}", group[doc]) for doc, text in rows)
    assert sorted(map(tuple, found)) == expected
    assert len(set(group.values())) < len(group) - 20


def test_crowded_groups_are_split(spark, monkeypatch):
    from textbayes.llm import simhash

    rows = docs(spark, [(i, f"one two three four five {i % 50}") for i in range(120)])
    whole = sorted(near_duplicates(rows).collect())
    monkeypatch.setattr(simhash, "GROUP_FINGERPRINTS", 20)
    assert sorted(near_duplicates(rows).collect()) == whole


def test_benchmark_hits(spark):
    rng = random.Random(1)
    line = lambda sizes: " ".join(rng.choice("ab") for _ in range(rng.choice(sizes)))
    rows = [(i, line([0, 1, 5, 12, 40])) for i in range(200)] + odd_texts() + [(5, "A a-a B")]
    items = [(i, line([0, 3, 9, 10, 11, 30])) for i in range(12)] + [(None, "a"), (50, None), (51, "É x"), (51, "É x"), (52, "b")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9)) if own and item is not None else ():
            windows[tuple(own[k : k + 10])].add(item)
    expected = []
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        expected.append((doc, len(own), sorted(hit), sorted(found)))
    got = benchmark_hits(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def _alike(length):
    """Two different words that weak hashes confuse: a Thue-Morse word and its complement."""
    word = "a"
    while len(word) < length:
        word += word.translate({97: "b", 98: "a"})
    return word, word.translate({97: "b", 98: "a"})


@pytest.mark.parametrize("length", [128, 1024, 4096])
def test_long_regular_words_are_told_apart(spark, length):
    word, other = _alike(length)
    spec = open(default_tokenizer(), encoding="utf-8").read()
    texts = [f"{word} x", f"{other} x", other, word]
    ids, counts = TextEncoder(spec).encode(pa.array(texts))
    plain = [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == plain

    items = spark.createDataFrame([(1, word)], "item_id long, text string")
    hits = benchmark_hits(docs(spark, [(1, f"a {word}"), (2, f"a {other}")]), items).collect()
    assert sorted(tuple(r)[2:] for r in hits) == [([], []), ([1], [1])]


def test_benchmark_in_several_parts_gives_the_same(spark, small_folder, monkeypatch):
    from textbayes.llm import decontamination

    tables = [spark.read.parquet(f"{small_folder}/{t}.parquet") for t in ("documents", "benchmark")]
    whole = sorted(map(str, benchmark_hits(*tables).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3000)
    assert sorted(map(str, benchmark_hits(*tables).collect())) == whole


def test_quality_on_held_out_documents(spark, small_folder):
    texts = spark.read.parquet(f"{small_folder}/documents.parquet")
    labels = spark.read.parquet(f"{small_folder}/labels.parquet")
    held_out = lambda doc: zlib.crc32(str(doc).encode()) % 4 == 2
    model = fit_quality(texts, labels.filter("crc32(cast(doc_id AS string)) % 4 != 2"))
    truth = {r["doc_id"]: r["quality"] for r in labels.collect() if held_out(r["doc_id"])}
    scores = {r["row"]["doc_id"]: r["score"] for r in with_quality(texts, model).collect()}
    assert len(scores) == texts.count() and all(0 <= s <= 1 for s in scores.values())
    right = np.mean([(scores[doc] >= CUT) == bool(quality) for doc, quality in truth.items()])
    assert right >= 0.95


def test_quality_threshold_covers_labels_beyond_the_sample(spark, small_folder):
    texts = spark.read.parquet(f"{small_folder}/documents.parquet")
    labels = spark.read.parquet(f"{small_folder}/labels.parquet").filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    model = fit_quality(texts, labels, sample=40)
    rows = texts.join(labels, "doc_id").select("text", "quality").toArrow()
    scores = np.sort(features(rows.column("text").combine_chunks()) @ model.weights)
    poor = rows.column("quality").to_pylist().count(0)
    assert len(scores) > 40
    assert model.threshold == pytest.approx((scores[poor - 1] + scores[poor]) / 2, abs=1e-9)


def test_quality_without_two_kinds_of_labels(spark):
    rows = docs(spark, odd_texts() + [(1, "Some words here.")])
    labels = spark.createDataFrame([(1, 1), (None, 0), (77, 0)], "doc_id long, quality int")
    scored = with_quality(rows, fit_quality(rows, labels)).collect()
    assert len(scored) == rows.count() and {round(r["score"], 9) for r in scored} == {CUT}
