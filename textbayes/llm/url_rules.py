"""Allow and block rules for URLs, looked up in sorted digest files.

A rule is a host and the start of a path. Its digest is the XXH64 of both
joined. Digests lie sorted in Arrow files that every worker maps into memory,
so that a list may be larger than a worker's share of it; URLs are probed
by binary search for many at once, and the rule's own text, which lies beside
the digest, tells a true match from a collision.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.llm.buffers import joined, xxh64
from textbayes.session import new_output_dir

RULES_PER_FILE = 5_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    )


def write_rules(rules: DataFrame) -> list[str]:
    """Write ``rules`` (``host``, ``path``, ``verdict``) as sorted digest files
    to the session's shared folder and return their URIs. Of repeated rules,
    one stays: with different verdicts, ``block``."""
    folder = new_output_dir(rules.sparkSession, "url-rules")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = (
        rules.filter("host IS NOT NULL AND path IS NOT NULL")
        .groupBy(F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), F.octet_length("host").alias("host_length"))
        .agg(F.max("verdict").alias("verdict"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table:
            data, starts, ends = joined(table.column("rule").combine_chunks())
            digests = xxh64(data, starts, ends)
            order = np.argsort(digests)
            table = table.take(pa.array(order)).append_column("digest", pa.array(digests[order])).combine_chunks()
            name = f"{uuid.uuid4().hex}.arrow"
            store, root = fs.FileSystem.from_uri(folder)
            with store.open_output_stream(f"{root}/{name}") as out, pa.ipc.new_file(out, table.schema) as file:
                file.write_table(table)
            yield pa.record_batch([[f"{folder}/{name}"]], ["uri"])

    files = ceil((rows.count() or 1) / RULES_PER_FILE)
    return [r.uri for r in rows.repartition(files, "rule").mapInArrow(write, "uri string").collect()]


class RuleFile:
    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.table = pa.ipc.open_file(source).read_all()
        self.digests = self.table.column("digest").chunk(0).to_numpy()
        self.path_lengths = np.unique(
            pa.compute.binary_length(self.table.column("rule")).to_numpy() - self.table.column("host_length").to_numpy()
        )

    def matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which spans are rules, and which rule each is."""
        digests = xxh64(data, starts, ends)
        at = np.minimum(np.searchsorted(self.digests, digests), len(self.digests) - 1)
        hit = np.flatnonzero(self.digests[at] == digests)
        stored = self.table.column("rule").take(pa.array(at[hit])).to_pylist()
        true = [data[s:e].tobytes() == r.encode() for s, e, r in zip(starts[hit], ends[hit], stored, strict=True)]
        hit = hit[np.array(true, bool)]
        return hit, at[hit]


def _longest(hosts: pa.Array, paths: pa.Array, files: list[RuleFile]) -> tuple[list, list]:
    data, starts, ends = joined(pa.compute.binary_join_element_wise(hosts, paths, ""))
    host_ends = starts + pa.compute.binary_length(hosts).to_numpy()
    dots = np.flatnonzero(data == ord(".")) + 1
    url = np.searchsorted(ends, dots)
    inside = dots <= host_ends[np.minimum(url, len(host_ends) - 1)] if len(host_ends) else np.zeros(0, bool)
    suffix = np.concatenate([starts, dots[inside]])
    url = np.concatenate([np.arange(len(starts)), url[inside]])
    rules, verdicts, best = [None] * len(starts), [None] * len(starts), [(0, 0)] * len(starts)
    for file in files:
        for length in file.path_lengths.tolist():
            rows = np.flatnonzero(host_ends[url] + length <= ends[url])
            hit, rule = file.matches(data, suffix[rows], host_ends[url[rows]] + length)
            found = file.table.take(pa.array(rule))
            for u, text, host, verdict in zip(url[rows[hit]].tolist(), *(found.column(c).to_pylist() for c in ("rule", "host_length", "verdict")), strict=True):
                size = len(text.encode())
                if (size, host) > best[u] and size - host == length:
                    best[u], rules[u], verdicts[u] = (size, host), text, verdict
    return rules, verdicts


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``row`` (a struct of the columns of ``pages``), ``host``, ``path``,
    ``rule`` and ``verdict`` of every row.

    A rule fits its host and all subdomains of it where the path starts with
    the rule's. The longest rule (in UTF-8 bytes) wins, or of equal ones that
    with the longer host; without any, ``rule`` is null and the verdict is ``default``. A null
    URL has an empty host and path.
    """
    uris = write_rules(rules)
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [RuleFile(uri) for uri in uris]
        for batch in batches:
            found, verdicts = _longest(batch.column("host"), batch.column("path"), files)
            yield pa.record_batch(
                [*batch.columns, pa.array(found, pa.string()), pa.array([v or default for v in verdicts], pa.string())],
                ["row", "host", "path", "rule", "verdict"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(probe, f"row {kind}, host string, path string, rule string, verdict string")
