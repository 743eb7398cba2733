"""Token alignment against a version that compares all tokens of a text.

All texts here are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textbayes.llm.alignment import align_tokens
from textbayes.llm.pair_index import build_index
from textbayes.llm.tokens import byte_of_char, default_tokenizer

A, B = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")
ODD = [
    None, "", " ", "  two  spaces ", " lead", "line\nbreaks\r\n\n  and\ttabs \t x", "É trois mots 　 wide  ", "'s don't I'LL 12 345,6",
    "<|endoftext|> </s> <s> <unk> <0x41>", "under ▁ score", "中文 text \U0001f600\U0001f600", "a" * 3000, "x\x00y \x1c z", "same same same", "same same same",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["token", "Tokens", " ", " ", " ", "  ", "\n", ".", "isation", "é", "ß", "42", "-", "the", "of"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(60)]


def plain(texts):
    a, b, chars = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B), byte_of_char()
    a.encode_special_tokens = True
    found, docs = [], Counter()
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_parts = [bytes(chars[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_parts) == b"".join(b_parts) == (" " + (text or "")).encode():
            a_ids, b_ids, a_parts, b_parts = [], [], [], []
        spans = [[(sum(map(len, p[:i])), sum(map(len, p[: i + 1]))) for i in range(len(p))] for p in (a_parts, b_parts)]
        links = [(x, y) for x, (s, e) in zip(a_ids, spans[0]) for y, (t, f) in zip(b_ids, spans[1]) if s < f and t < e]
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, (_, e) in zip(ids, side) if low < e <= high) for ids, side in zip((a_ids, b_ids), spans))
            for low, high in zip([0, *shared], shared)
        ]
        found.append((len(a_ids), len(b_ids), links, groups))
        docs.update(set(links))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(docs[k] == best[k[0]] for k in links), sum(docs[k] for k in links), ";".join(groups))
        for n_a, n_b, links, groups in found
    ]


@pytest.mark.parametrize("max_pairs", [1_000_000, 0])
def test_alignment(spark, texts, max_pairs):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    found = sorted(align_tokens(docs, A, B, max_pairs=max_pairs).collect(), key=lambda r: r["row"]["doc_id"])
    assert [tuple(r)[1:] for r in found] == plain(texts)
    assert {r["row"]["n_a"] for r in found} == {"own"}


@pytest.mark.parametrize("max_pairs", [1_000_000, 0])
def test_no_rows(spark, max_pairs):
    docs = spark.createDataFrame([], "text string")
    assert align_tokens(docs, A, B, max_pairs=max_pairs).collect() == []
    only = spark.createDataFrame([(None,)], "text string")
    assert [tuple(r)[1:] for r in align_tokens(only, A, B, max_pairs=max_pairs).collect()] == [(0, 0, 0, 0, 0, 0, "")]


def test_every_key_has_a_number_of_its_own(spark):
    keys = spark.range(0, 3_000_000, 17)
    n = keys.count()
    index = build_index(keys, n, F.col("id"))
    asked = np.arange(0, 3_000_000, 17).astype(np.uint64)
    assert sorted(index.numbers(asked).tolist()) == list(range(n))
    assert (index.numbers(asked + np.uint64(1)) == -1).all()
    assert (index.keys[index.numbers(asked)] == asked).all()
