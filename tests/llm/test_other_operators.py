"""Token files, packing, embeddings, URLs, licences and conversations.

All texts, URLs and conversations here are made up for the tests."""

import random
import re
import zlib
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from textbayes.llm.chat import canonical_turns, format_conversations, read_conversations
from textbayes.llm.embedding_dedup import embedding_groups, near_links
from textbayes.llm.licenses import file_licenses, license_texts
from textbayes.llm.packing import Plan, pack_documents
from textbayes.llm.token_files import read_tokens, token_checksums, unframed, framed, write_tokens
from textbayes.llm.tokens import default_tokenizer
from textbayes.llm.url_rules import judge_urls
from textbayes.session import new_output_dir

ODD = ["", None, "don't 'sam  A—! İstanbul ΑΣ x y é!", "Élan éLAN Œuvre e\u0301te\u0301. ×a ÷. ab1c2 ''RE're", "a <|endoftext|> b", "\x1f a\x85b\u200b", "w " * 9000]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i * 3 % 7, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, "again"), (3, "again")], "doc_id long, text string")


def ids_of(text, end_id):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end_id]


def test_token_files_round_trip(spark, texts):
    folder = new_output_dir(spark, "test-tokens")
    write_tokens(texts, folder, default_tokenizer(), end_id=2)
    rows = sorted(read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    expected = [(r["doc_id"], ids_of(r["text"], 2)) for r in texts.collect()]
    assert sorted(map(str, ((r["doc_id"], r["tokens"]) for r in rows))) == sorted(map(str, expected))
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert order == sorted(order)
    sums = {r["start"]: r["ids_crc32"] for r in token_checksums(spark, folder).collect()}
    assert sums == {r["start"]: zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) for r in rows}


def test_damaged_records_are_noticed():
    record = bytearray(framed(b"tokens"))
    assert bytes(unframed(memoryview(record), 0)) == b"tokens"
    for at in (0, 9, 14, len(record) - 1):
        bad = bytearray(record)
        bad[at] ^= 1
        with pytest.raises(Exception):
            unframed(memoryview(bad), 0)


def test_plans_place_every_piece_without_gaps():
    rng = random.Random(2)
    for _ in range(60):
        capacity = rng.choice([7, 50, 4096])
        counts = {rng.randint(1, capacity): rng.choice([1, 2, 7, 300]) for _ in range(rng.choice([0, 1, 5, 60]))}
        plan, filled = Plan(counts, capacity), {}
        places = sorted(plan.places)
        for this, after in zip(places, [*places[1:], (None,)]):
            length, rank, sequence, each, offset = this
            end = after[1] if after[0] == length else counts[length]
            for k in range(end - rank):
                filled.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        assert sum(map(len, filled.values())) == sum(counts.values())
        for pieces in filled.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity


def test_packed_documents(spark, texts, small_folder):
    rows = pack_documents(texts, default_tokenizer(), end_id=1, capacity=64).collect()
    assert sum(r["length"] for r in rows) == sum(len(ids_of(r["text"], 1)) for r in texts.collect())
    documents = spark.read.parquet(f"{small_folder}/documents.parquet")
    packed = pack_documents(documents, default_tokenizer(), end_id=1, capacity=4096).toPandas()
    assert packed.sequence_id.nunique() <= 1.02 * ceil(packed.length.sum() / 4096) + 1
    assert pack_documents(documents.limit(0), default_tokenizer(), end_id=1).count() == 0


def test_embedding_groups(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    vectors = [c + rng.standard_normal(16) * s for c in centres for s in (0, 0.05, 0.2, 0.3, 0.3)]
    vectors += [vectors[0] * 3, vectors[0], -vectors[0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None), (n + 1, []), (n + 2, [0.0] * 16), (n + 3, [None] + [1.0] * 15), (n + 4, [float("nan")] * 16), (n + 5, vectors[0][:3].tolist()), (None, vectors[0].tolist())]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(n)
    for _ in range(n):
        group = np.where(near, group[None, :], n).min(axis=1)
    expected = [(i, int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(n)]
    expected += [(i, 0, i, True) for i in range(n, n + 6)] + [(None, 0, None, None)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


@pytest.mark.parametrize(("size", "min_cosine", "dense"), [(2, 0.0, 1000), (3, 0.0, 60), (3, 0.5, 1000), (3, 0.95, 1000), (64, 0.0, 1000), (64, 0.5, 60), (64, 0.95, 25)])
def test_embedding_links_at_any_cosine(spark, size, min_cosine, dense):
    rng = np.random.default_rng(size)
    vectors = rng.standard_normal((120, size))
    vectors[60:] = vectors[0] + rng.standard_normal((60, size)) * np.linspace(0, 0.4, 60)[:, None]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= min_cosine) | np.eye(120, dtype=bool)
    near[0, 60] = near[60, 0] = True
    group = np.arange(120)
    for _ in range(120):
        group = np.where(near, group[None, :], 120).min(axis=1)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_groups(rows, min_cosine, dense=dense).collect()}
    assert found == {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(120)}


def test_rows_of_a_large_group_grow_with_its_size(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal(64) + rng.standard_normal((400, 64)) * 0.01).tolist()
    rows = spark.createDataFrame([(i, 1, v) for i, v in enumerate(vectors)], "id long, copies long, embedding array<double>")
    links = near_links(rows, 0.95).collect()
    assert sum(r["links"] for r in links) == 400 * 399
    assert len(links) < 400 * 20


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = ["HTTP://A.EXAMPLE.com/en/x?://", "://com", "x://com/", "x://fcom/", "a://WWW.example.com/en/", None, "", "h://é.net/es/é", "h://net?/es/", "h://a.net/es/b.com/"]

    def plain(url):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        fit = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (url, host, path, *(max(fit)[1:] if fit else (None, "allow")))

    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = judge_urls(pages, listed).select("row.url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str(plain(u)) for u in urls)
    assert {r["verdict"] for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_url_rules_beyond_ascii(spark):
    rules = [("example.com", "/é/", "block"), ("bücher.example", "/", "block"), ("bücher.example", "/für/", "allow"), ("例え.jp", "/本", "block")]
    expected = {
        "http://www.example.com/é/x": ("example.com/é/", "block"),
        "http://example.com/e/x": (None, "allow"),
        "http://bücher.example/x": ("bücher.example/", "block"),
        "http://a.bücher.example/für/x": ("bücher.example/für/", "allow"),
        "http://例え.jp/本棚": ("例え.jp/本", "block"),
    }
    pages = spark.createDataFrame([(u,) for u in expected], "url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r["row"]["url"]: (r["rule"], r["verdict"]) for r in found} == expected


def test_licenses_of_files(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/x/one.py", "some words of code\nmore of it"),
        ("a/x/two.py", "code\nLicensed under the Apache License, Version 2.0.\ncode"),
        ("a/y/COPYING.txt", "This work is licensed under the\nGNU General Public License, version 3."),
        ("a/y/z/three.py", None),
        ("b/four.py", "under the license of nobody"),
        (None, ""),
    ]
    found = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    got = {r["row"]["path"]: (r["own_license"], r["license"], r["inherited_from"]) for r in found}
    assert got == {
        "a/LICENSE": ("MIT", "MIT", None),
        "a/x/one.py": (None, "MIT", "a"),
        "a/x/two.py": ("Apache-2.0", "Apache-2.0", None),
        "a/y/COPYING.txt": ("GPL-3.0", "GPL-3.0", None),
        "a/y/z/three.py": (None, "GPL-3.0", "a/y"),
        "b/four.py": (None, None, None),
        None: (None, None, None),
    }


def test_licenses_from_the_root_and_past_unknown_ones(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("main.py", "code"),
        ("src/main.py", "code"),
        ("vendor/LICENSE", "All rights reserved."),
        ("vendor/x/y.py", "code"),
        ("vendor/free/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("vendor/free/LICENSE", "See the other file."),
        ("vendor/free/z.py", None),
        ("/top/LICENSE", "Released under the MIT License."),
        ("/top/a.py", "code"),
    ]
    found = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["row"]["path"]: (r["license"], r["inherited_from"]) for r in found} == {
        "LICENSE": ("MIT", None),
        "main.py": ("MIT", ""),
        "src/main.py": ("MIT", ""),
        "vendor/LICENSE": ("UNKNOWN", "vendor"),
        "vendor/x/y.py": ("UNKNOWN", "vendor"),
        "vendor/free/COPYING": ("Apache-2.0", None),
        "vendor/free/LICENSE": ("Apache-2.0", "vendor/free"),
        "vendor/free/z.py": ("Apache-2.0", "vendor/free"),
        "/top/LICENSE": ("MIT", None),
        "/top/a.py": ("MIT", "/top"),
    }


def test_common_licenses_and_their_relatives(spark):
    texts = dict(license_texts())
    named = {name: text.replace("<year>", "2019").replace("<copyright holders>", "Ada Example and others") for name, text in texts.items()}
    commented = "".join(f"# {line}\n" for line in named["BSD-3-Clause"].splitlines())
    gnu = "This work is licensed under the GNU {} Public License, version {}."
    header = """/*
 * Copyright 2019 Ada Example
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
    files = [(name, text) for name, text in named.items()] + [
        ("Apache-2.0", texts["Apache-2.0"][:600]),
        ("GPL-3.0", texts["GPL-3.0"][:600]),
        ("BSD-3-Clause", "import os\n\n" + commented + "\ndef run():\n    return os.getcwd()\n" * 200),
        ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
        ("GPL-2.0-only OR MIT", "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */"),
        ("GPL-2.0", gnu.format("General", 2)),
        ("LGPL-3.0", gnu.format("Lesser General", 3)),
        ("AGPL-3.0", gnu.format("Affero General", 3)),
        ("GPL-2.0", header),
        ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
        ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
        (None, "Licensed under the Apache License, Version 1.1."),
        (None, "We talked about the license of the software and who may use it."),
    ]
    prose = [(None, f"plain words about {topic} and the weather of the day") for topic in ("rivers", "trains", "bread") * 100]
    found = file_licenses(spark.createDataFrame(files + prose, "expected string, text string").selectExpr("expected", "'' AS path", "text")).collect()
    assert len(found) == len(files + prose)
    assert [(r["row"]["expected"], r["own_license"]) for r in found if r["row"]["expected"] != r["own_license"]] == []


@pytest.mark.parametrize(
    ("schema", "record"),
    [
        ("messages array<struct<role: string, content: string>>", ([("user", "a <b>\\l \\"), ("assistant", "</turn>\n<turn role=")],)),
        ("conversations array<struct<from: string, value: string>>", ([("human", "a <b>\\l \\"), ("gpt", "</turn>\n<turn role=")],)),
        ("prompt string, response string", ("a <b>\\l \\", "</turn>\n<turn role=")),
        ("output string, instruction string, input string", ("</turn>\n<turn role=", "a <b>\\l \\", None)),
    ],
)
def test_conversation_layouts(spark, schema, record):
    records = spark.createDataFrame([(1, *record)], f"conv_id long, {schema}")
    row = read_conversations(format_conversations(canonical_turns(records))).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "a <b>\\l \\"), ("assistant", "</turn>\n<turn role=")]
    assert row["learned"] == "</turn>\n<turn role="


def test_unknown_layouts_and_single_turns(spark):
    with pytest.raises(ValueError, match="question"):
        canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, question string"))
    turns = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, None, "hi"), (2, None, "user", "x")], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in canonical_turns(turns).collect()}
    assert found == {1: [("", "hi"), ("assistant", "")], 2: [("user", "x")]}
