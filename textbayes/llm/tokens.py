"""Token ids of texts, from the file of a public tokenizer."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from textbayes.llm.buffers import byte_class, joined, lower_ascii, word_hashes

# Words whose ids a worker remembers. Beyond it the memory starts anew.
KNOWN_WORDS = 2_000_000

_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
_LETTER = byte_class((0x61, 0x7A))
_SIGN = byte_class((0x21, 0x60), (0x7B, 0x7E))
_SIGN_BEFORE_WORD = _SIGN & ~byte_class((0x27, 0x27))
# Second bytes of the letters from U+00C0 to U+00FF; the two signs among them are left out.
_LATIN_TAIL = byte_class((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
_LATIN_CAPITAL = byte_class((0x80, 0x96), (0x98, 0x9E))

# Byte-level vocabularies write a byte that isn't printable in Latin-1 as the
# next character from U+0100 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_NAMES = {byte: 0x100 + n for n, byte in enumerate(_UNPRINTABLE)}


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    return {chr(_BYTE_NAMES.get(byte, byte)): byte for byte in range(256)}


# Steps of tokenizers that lower-case a text, drop its white space and encode
# each run of letters by itself: there, a word's ids don't depend on its neighbours.
_WORDWISE_STEPS = ["NFC", "Replace", "Lowercase"]
_WORDWISE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, counts.sum()), counts


class TextEncoder:
    """Encodes many texts at once. ``spec`` is the tokenizer file's content."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        steps = [s["type"] for s in (parts.get("normalizer") or {}).get("normalizers", [])]
        first = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        self.wordwise = steps == _WORDWISE_STEPS and first.get("pattern") == {"Regex": _WORDWISE_SPLIT}
        self.controls = [t["content"].encode() for t in parts.get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.ids, self.used = np.zeros(1, np.int64), np.empty(1 << 16, np.uint32), 0

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has."""
        data, text_starts, text_ends = joined(texts)
        raw = data.tobytes()
        if not self.wordwise or any(c in raw for c in self.controls):
            return self._encoded(texts.fill_null("").to_pylist())
        data = lower_ascii(data)
        latin = np.concatenate([[False], data[:-1] == 0xC3])
        data[latin & _LATIN_CAPITAL[data]] += 0x20
        space = _SPACE[data]
        letter = _LETTER[data]
        letter |= latin & _LATIN_TAIL[data]
        # Words end where white space or a sign follows, signs where a letter follows.
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = space[:-1] | space[1:] | (letter[:-1] & _SIGN[data[1:]]) | (_SIGN_BEFORE_WORD[data[:-1]] & _LETTER[data[1:]])
        begin, end = np.flatnonzero(cut[:-1] & ~space), np.flatnonzero(cut[1:] & ~space) + 1
        letters = np.concatenate([[0], np.cumsum(letter | (np.append(latin[1:], False)))])
        simple = letters[end] - letters[begin] == end - begin
        places = self._known(data, begin, end, simple)
        first, counts = self.starts[places], self.starts[places + 1] - self.starts[places]
        ahead = np.cumsum(counts)
        at = np.arange(counts.sum()) + np.repeat(first - ahead + counts, counts)
        bounds = np.concatenate([[0], ahead])
        low, high = np.searchsorted(begin, text_starts), np.searchsorted(begin, text_ends)
        return self.ids[at], bounds[high] - bounds[low]

    def _known(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, simple: np.ndarray) -> np.ndarray:
        """Where each word's ids are, after encoding the words not met before.
        ``simple`` words are lower-case Latin letters, which the vocabulary's
        merges can take without the steps before them."""
        words, first, inverse = np.unique(word_hashes(data, begin, end), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, words)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == words[known]
        new = np.flatnonzero(~known)
        if len(new):
            new = np.concatenate([new[simple[first[new]]], new[~simple[first[new]]]])
            spelled = [data[b:e].tobytes() for b, e in zip(begin[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
            n = int(simple[first[new]].sum())
            merge = self.tokenizer.model.tokenize
            names = [w.decode() if w.isascii() else w.decode("latin-1").translate(_BYTE_NAMES) for w in spelled[:n]]
            found = [[t.id for t in merge(name)] for name in names]
            found += [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in spelled[n:]], add_special_tokens=False)]
            ids, counts = _flat(found)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + 2 * len(ids), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            places = np.arange(len(new)) + len(self.starts) - 1
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            order = np.argsort(new)
            new, places = new[order], places[order]
            self.hashes, self.places = np.insert(self.hashes, at[new], words[new]), np.insert(self.places, at[new], places)
            at = np.searchsorted(self.hashes, words)
        return self.places[at][inverse]


_encoder: dict[int, TextEncoder] = {}


def encoder(spec: str) -> TextEncoder:
    """The worker's encoder for ``spec``, with the words it knows already."""
    key = hash(spec)
    if key not in _encoder:
        _encoder.clear()
        _encoder[key] = TextEncoder(spec)
    return _encoder[key]


def per_text(ids: np.ndarray, counts: np.ndarray, end_id: int) -> Iterator[np.ndarray]:
    """Each text's ids with ``end_id`` behind them."""
    last, at = np.array([end_id], np.uint32), 0
    for count in counts.tolist():
        yield np.concatenate([ids[at : at + count], last])
        at += count
