"""Token ids of documents in binary record files with an offset index.

A data file is a sequence of records, each framed as

    length of the payload     8 bytes, little-endian
    checksum of those bytes   4 bytes
    payload                   token ids, 2 or 4 bytes each, little-endian
    checksum of the payload   4 bytes

Checksums are CRC-32, rotated right by 15 bits and offset, so that checksums
of data that holds checksums stay useful. Beside each data file lies an
Arrow file with the document id, byte offset and number of ids of every
record, for reads in any order. The table ``manifest`` names the files that
completed tasks wrote; readers ignore all others, so a task that ran twice
leaves nothing behind that counts.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textbayes.llm.buffers import byte_slices
from textbayes.llm.tokens import encoder, per_text

# Payload bytes after which a task begins another file.
FILE_BYTES = 32 << 20

_MANIFEST = "first_id long, task int, part int, name string, id_bytes int, n_records long, n_tokens long"


def masked_crc(data: bytes | memoryview) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join([head, struct.pack("<I", masked_crc(head)), payload, struct.pack("<I", masked_crc(payload))])


def unframed(data: memoryview, offset: int) -> memoryview:
    """The payload of the record at ``offset``; an error if it is damaged."""
    head = data[offset : offset + 8]
    size, crc = struct.unpack("<QI", data[offset : offset + 12])
    payload = data[offset + 12 : offset + 12 + size]
    if crc != masked_crc(head) or struct.unpack_from("<I", data, offset + 12 + size)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


class _Files:
    """The data file that a task is writing, and its index."""

    def __init__(self, folder: str, id_bytes: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.task, self.part, self.id_bytes = TaskContext.get().partitionId(), 0, id_bytes
        self._begin()

    def _begin(self) -> None:
        self.name = f"{self.task:06}-{self.part:04}-{uuid.uuid4().hex}"
        self.out, self.offset, self.tokens = None, 0, 0
        self.index: tuple[list, list, list] = ([], [], [])

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.out = self.out or self.store.open_output_stream(f"{self.root}/{self.name}.records")
        record = framed(ids.astype(f"<u{self.id_bytes}").tobytes())
        for column, value in zip(self.index, (doc_id, self.offset, len(ids)), strict=True):
            column.append(value)
        self.out.write(record)
        self.offset += len(record)
        self.tokens += len(ids)

    def close(self) -> Iterator[pa.RecordBatch]:
        """Finish the file, if there is any, and yield its manifest row."""
        if self.out:
            self.out.close()
            index = pa.record_batch([pa.array(x, pa.int64()) for x in self.index], ["doc_id", "offset", "n_tokens"])
            with self.store.open_output_stream(f"{self.root}/{self.name}.index") as out, pa.ipc.new_file(out, index.schema) as file:
                file.write_batch(index)
            row = (self.index[0][0], self.task, self.part, self.name, self.id_bytes, index.num_rows, self.tokens)
            types = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64())
            names = [field.split()[0] for field in _MANIFEST.split(", ")]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)
            self.part += 1
            self._begin()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every row's text, append ``end_id`` and write all of them in
    ascending id order (null ids first) to ``folder``, a new folder in a
    store that all executors share.

    ``tokenizer`` is a tokenizers JSON file that the driver reads. Null and
    empty texts have ``end_id`` alone; repeated rows are written each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value)
        wide = max(end_id, encode.tokenizer.get_vocab_size()) > 0xFFFF
        files = _Files(folder, 4 if wide else 2)
        for part in byte_slices(batches, "text", 2 << 20):
            ids, counts = encode.encode(part.column("text"))
            for key, own in zip(part.column("doc_id").to_pylist(), per_text(ids, counts, end_id), strict=True):
                files.add(key, own)
                if files.offset >= FILE_BYTES:
                    yield from files.close()
        yield from files.close()

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def _records(spark: SparkSession, folder: str, schema: str, values) -> DataFrame:
    """Rows of ``doc_id``, ``start``, ``n_tokens`` and what ``values`` makes of each record's ids."""
    order = Window.orderBy("first_id", "task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                with store.open_input_file(f"{root}/{file['name']}.index") as source:
                    index = pa.ipc.open_file(source).read_all()
                with store.open_input_file(f"{root}/{file['name']}.records") as source:
                    data = memoryview(source.read_buffer())
                offsets, counts = index.column("offset").to_pylist(), index.column("n_tokens").to_numpy()
                starts = file["start"] + np.cumsum(counts) - counts
                for at in range(0, len(offsets), 1000):
                    rows = slice(at, at + 1000)
                    ids = [np.frombuffer(unframed(data, o), f"<u{file['id_bytes']}") for o in offsets[rows]]
                    found = index.slice(at, 1000).column("doc_id").combine_chunks()
                    yield pa.record_batch(
                        [found, pa.array(starts[rows]), pa.array(counts[rows]), values(ids)],
                        ["doc_id", "start", "n_tokens", schema.split()[0]],
                    )

    # A round-robin shuffle: one task for every few files, however few rows the manifest has.
    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "name")
    return spread.mapInArrow(read, f"doc_id long, start long, n_tokens long, {schema}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``tokens``."""
    return _records(spark, folder, "tokens array<long>", lambda ids: pa.array([i.astype(np.int64) for i in ids], pa.list_(pa.int64())))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_tokens``, with ``ids_crc32`` in place of the ids: the CRC-32
    of them as little-endian unsigned 32-bit integers."""
    return _records(spark, folder, "ids_crc32 long", lambda ids: pa.array([zlib.crc32(i.astype("<u4")) for i in ids], pa.int64()))
