"""Licences of files, from their notices and from the licence files above them.

An SPDX tag names the licence itself. Otherwise every line and paragraph of a
file is compared with known notices, and the whole file and any part that looks
like a licence text with full texts, by the cosine of TF-IDF vectors. A file
without a notice of its own has the licence of the nearest directory above it
that holds a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.buffers import byte_class, byte_slices, joined, lower_ascii, mixed, runs, span_hashes
from textbayes.llm.tables import saved

MIN_COSINE = 0.8

LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.\-_].*)?$"

_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.IGNORECASE)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, dates in (
        ("GPL", "General", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
        ("LGPL", "Library General", {"2": "June 1991"}),
        ("LGPL", "Lesser General", {"2.1": "February 1999", "3": "29 June 2007"}),
        ("AGPL", "Affero General", {"3": "19 November 2007"}),
    ):
        for version, date in dates.items():
            spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            full = f"GNU {name} Public License"
            yield spdx, f"This work is licensed under the {full}, version {version}."
            yield spdx, f"Licensed under the {full} v{spdx.split('-')[1]}."
            yield spdx, f"Licensed under the {short}v{version}."
            yield spdx, f"{full} Version {version}"
            yield spdx, f"{full} Version {version}, {date}"
            yield spdx, (
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published by "
                f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
            )
            yield spdx, (
                f"This program is free software; you can redistribute it and/or modify it under the terms of the {full} "
                f"version {version} as published by the Free Software Foundation."
            )


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(words[k] for k in kind.split("-"))
        for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            spdx, full = f"CC-{kind}-{version}", f"Creative Commons {name} {version} {scope}"
            yield spdx, f"Licensed under CC {kind} {version}."
            yield spdx, f"{full} Public License"
            yield spdx, f"This work is licensed under a {full} License."
            yield spdx, (
                f"This work is licensed under the {full} License. To view a copy of this license, "
                f"visit http://creativecommons.org/licenses/{kind.lower()}/{version}/."
            )


# Notices as authors put them into their files, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed "
        "with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, "
        'Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License v2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    *_gnu_notices(),
    *_creative_commons_notices(),
)

# Words that tell licences with similar notices apart: what a notice has of
# them, a text needs too. It must not have further ones of the second kind.
_NAMING = re.compile(r"mit|bsd|isc|apache|mozilla|cc0|[al]?gplv\d|v?[1-9]")
_LIMITING = re.compile(r"lesser|library|affero|nc|nd|sa|noncommercial|noderivatives|sharealike")

# The licence of a directory whose licence files have no known notice.
UNKNOWN = "UNKNOWN"

# Full texts up to this length are also looked for inside other files.
EMBEDDED_BYTES = 4_000

_WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifier and full text of the licences that come with the package."""
    found = package_files("textbayes.llm").joinpath("license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in found if f.name.endswith(".txt"))


class _Text:
    """The words of many texts, and the units (lines and paragraphs) that they
    form. A line without words, such as an empty comment line, ends a paragraph."""

    def __init__(self, texts: pa.Array):
        data, _, ends = joined(texts, b"\n\n")
        data = lower_ascii(data)
        begin, end = runs(_WORD[data])
        self.words, self.text = span_hashes(data, begin, end), np.searchsorted(ends, begin, "right")
        a, b = runs(data != 0x0A)
        first, last = np.searchsorted(begin, a), np.searchsorted(begin, b)
        worded = first < last
        a, b, first, last = a[worded], b[worded], first[worded], last[worded]
        apart = a[1:] - b[:-1] > 1
        opens, closes = np.flatnonzero(np.append(True, apart)[: len(a)]), np.flatnonzero(np.append(apart, True)[: len(a)])
        longer = opens < closes
        self.first = np.concatenate([first, first[opens[longer]]])
        self.last = np.concatenate([last, last[closes[longer]]])
        self.unit_text = self.text[self.first]


class Notices:
    """TF-IDF vectors of notices, of the paragraphs of short licence texts and
    of full texts. A word that none of them has weighs as one that a single
    document has."""

    def __init__(self, notices: list[tuple[str, str]], texts: list[tuple[str, str]]):
        parts = [part for _, text in texts if len(text) <= EMBEDDED_BYTES for part in re.split(r"\n\s*\n", text) if len(part) > 100]
        self.names, self.text_names = [name for name, _ in notices] + [None] * len(parts), [name for name, _ in texts]
        self.sources = [notice for _, notice in notices] + parts + [text for _, text in texts]
        self.terms = np.unique(_Text(pa.array(self.sources)).words)
        marks = [[set(filter(kind.fullmatch, re.findall("[a-z0-9]+", notice.lower()))) for kind in (_NAMING, _LIMITING)] for _, notice in notices]
        limiting = set().union(*(m[1] for m in marks))
        self.needed = [self._terms(a | b) for a, b in marks] + [np.zeros(0, int)] * len(parts)
        self.barred = [self._terms(limiting - b) for _, b in marks] + [np.zeros(0, int)] * len(parts)

    def _terms(self, words: set[str]) -> np.ndarray:
        return self.places(_Text(pa.array(sorted(words), pa.string())).words)

    def weigh(self, n_docs: int, with_term: np.ndarray) -> None:
        self.idf = np.append(np.log((1 + n_docs) / (1 + with_term)) + 1, np.log((1 + n_docs) / 2) + 1)
        text = _Text(pa.array(self.sources))
        counts = np.zeros((len(self.terms) + 1, len(self.sources)))
        np.add.at(counts, (self.places(text.words), text.text), 1)
        vectors = counts * self.idf[:, None]
        gain = vectors / np.linalg.norm(vectors, axis=0) * self.idf[:, None]
        units, self.text_gain = np.split(gain, [len(self.names)], axis=1)
        used = units.any(axis=1)
        self.row = np.where(used, np.cumsum(used) - 1, used.sum())
        self.gain = np.vstack([units[used], np.zeros(len(self.names))])
        self.most = self.gain.max(axis=1)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Each word's term, or one behind the last if no notice has it."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))

    def _whole(self, words: np.ndarray, term: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Cosine of each of ``n`` texts with each full text."""
        _, lead, count = np.unique(mixed(words + mixed(text.astype(np.uint64))), return_index=True, return_counts=True)
        term, text = term[lead], text[lead]
        lengths = np.sqrt(np.bincount(text, (self.idf[term] * count) ** 2, n))
        dots = [np.bincount(text, gain[term] * count, n) for gain in self.text_gain.T]
        return np.reshape(dots, (-1, n)).T / np.maximum(lengths, 1e-9)[:, None]

    def _unit(self, words: np.ndarray, term: np.ndarray, min_cosine: float) -> tuple[int, float] | None:
        """The most similar notice that names the same licence, and its cosine."""
        _, lead, count = np.unique(words, return_index=True, return_counts=True)
        cosine = self.gain[self.row[term]].sum(axis=0) / np.sqrt(((self.idf[term[lead]] * count) ** 2).sum())
        for k in np.argsort(-cosine, kind="stable")[: (cosine >= min_cosine).sum()].tolist():
            if np.isin(self.needed[k], term).all() and not np.isin(self.barred[k], term).any():
                return k, float(cosine[k])
        return None

    def best(self, texts: pa.Array, min_cosine: float) -> tuple[list, list]:
        """Name and cosine of the most similar notice of each text, if similar
        enough. An SPDX tag comes first, then the text as a whole."""
        text, n = _Text(texts), len(texts)
        term = self.places(text.words)
        names, cosines, parts = [None] * n, [None] * n, {}
        total = lambda values: np.append(0, np.cumsum(values))
        norms, dots = total(self.idf[term] ** 2), total(self.most[self.row[term]])
        # Repeated words only make a vector longer, so this length is a lower bound; the dot product is an upper one.
        least = np.sqrt(np.maximum(norms[text.last] - norms[text.first], 1e-9))
        for unit in np.flatnonzero(dots[text.last] - dots[text.first] >= min_cosine * least - 1e-6).tolist():
            own, t = slice(text.first[unit], text.last[unit]), int(text.unit_text[unit])
            found = self._unit(text.words[own], term[own], min_cosine)
            if found and self.names[found[0]] is None:
                start, stop = parts.get(t, (own.start, own.stop))
                parts[t] = min(start, own.start), max(stop, own.stop)
            elif found and (cosines[t] is None or found[1] > cosines[t]):
                names[t], cosines[t] = self.names[found[0]], found[1]
        if self.text_names:
            for t, (start, stop) in parts.items():
                cosine = self._whole(text.words[start:stop], term[start:stop], np.zeros(stop - start, int), 1)[0]
                if cosine.max() >= min_cosine:
                    names[t], cosines[t] = self.text_names[cosine.argmax()], float(cosine.max())
            whole = self._whole(text.words, term, text.text, n)
            for t in np.flatnonzero(whole.max(axis=1) >= min_cosine).tolist():
                names[t], cosines[t] = self.text_names[whole[t].argmax()], float(whole[t].max())
        tagged = pa.compute.match_substring(texts, "SPDX-License-Identifier:", ignore_case=True).fill_null(False)
        for t in np.flatnonzero(tagged.to_numpy(zero_copy_only=False)).tolist():
            if tag := SPDX_TAG.search(texts[t].as_py()):
                names[t], cosines[t] = tag[1], 1.0
        return names, cosines


def own_licenses(files: DataFrame, notices: list[tuple[str, str]], min_cosine: float, text: str = "text") -> DataFrame:
    """``row`` (a struct of all columns but the text), ``own_license`` and ``cosine``."""
    known = Notices(notices, license_texts())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(len(known.terms) + 1, np.int64), 0
        for part in byte_slices(batches, "text"):
            words = _Text(part.column("text"))
            pairs = np.unique(words.text * (len(known.terms) + 1) + known.places(words.words))
            seen += np.bincount(pairs % (len(known.terms) + 1), minlength=len(seen))
            docs += part.num_rows
        yield pa.record_batch([np.arange(-1, len(known.terms)), np.append(docs, seen[:-1])], ["term", "n"])

    texts = files.select(F.col(text).alias("text"))
    found = {r.term: r.n for r in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    known.weigh(found.get(-1, 0), np.array([found.get(k, 0) for k in range(len(known.terms))]))
    rows = files.select(F.struct(*[F.col(c) for c in files.columns if c != text]).alias("row"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            names, cosines = known.best(part.column("text"), min_cosine)
            yield pa.record_batch([part.column("row"), pa.array(names, pa.string()), pa.array(cosines, pa.float64())], ["row", "own_license", "cosine"])

    return rows.mapInArrow(scan, f"row {rows.schema['row'].dataType.simpleString()}, own_license string, cosine double")


def file_licenses(
    files: DataFrame, path: str = "path", text: str = "text", notices: tuple = NOTICES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``row``, ``own_license``, ``cosine``, ``license`` and ``inherited_from``
    (the directory whose licence file decides, or null) of every file.

    ``own_license`` is an SPDX identifier, or the expression of the file's SPDX
    tag as written. Null and empty texts have no notice. A file without a path inherits
    nothing. Of several licence files in a directory the one most similar to
    a notice counts, then the first by name of the licence. If none of them has a known
    notice, the licence there and below is ``UNKNOWN``, not that of a directory above.
    """
    found = saved(own_licenses(files, list(notices), min_cosine, text), "file-licenses")
    parts = F.split(F.col("row").getField(path), "/")
    placed = found.withColumn("directory", F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/"))
    name = F.element_at(parts, -1)
    granted = (
        placed.filter(name.rlike(LICENSE_FILE))
        .groupBy(F.col("directory").alias("inherited_from"))
        .agg(F.min(F.struct(-F.coalesce("cosine", F.lit(-1.0)), F.coalesce("own_license", F.lit(UNKNOWN)).alias("license")))["license"].alias("license"))
    )
    steps = F.split("directory", "/")
    # The first directory of relative paths is the empty one.
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("inherited_from")))
    nearest = (
        placed.select("directory").filter("directory IS NOT NULL").distinct()
        .select("directory", F.inline(above))
        .join(granted, "inherited_from")
        .groupBy("directory")
        .agg(F.max(F.struct("depth", "inherited_from", "license")).alias("above"))
    )
    own = F.col("own_license")
    return placed.join(nearest, "directory", "left").select(
        "row",
        "own_license",
        "cosine",
        F.coalesce(own, "above.license").alias("license"),
        F.when(own.isNull(), F.col("above.inherited_from")).alias("inherited_from"),
    )
