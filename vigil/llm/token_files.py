"""Token ids of a corpus as binary files with Elias-Fano coded boundaries.

A file holds the ids of consecutive documents, one after the other, in the
narrowest integer type that the vocabulary allows, and two ascending sequences
in Elias-Fano form: the ends of the documents and their ``doc_id``. That takes
about two bits a document more than the spacing of the values needs, and any
document can be found without a table of 64-bit offsets.

Layout, little-endian: the eight bytes ``EFTOKENS``; 64-bit counts of documents
without ``doc_id``, of documents, of ids, and of bytes an id; the two sequences
(each: 64-bit count, first value, low bits a value, bytes of low bits, bytes of
high bits; low bits; high bits); the ids.

Documents are written in ascending order of ``doc_id`` (those without one come
first); repeated ids keep their own entries. A null text is empty and has the
end id alone; an empty table gives no file and an empty result; other columns
are ignored.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.bpe import STEP, LibraryBpe, loaded, read_vocabulary
from vigil.llm.common import open_file, read_table, scratch, spread, texts
from vigil.session import scratch_path

MAGIC = b"EFTOKENS"
END_ID = 1
#: Ids after which a file is closed.
FILE_IDS = 1 << 24
#: High bits between two remembered ranks.
BLOCK = 512


class EliasFano:
    """An ascending sequence: the low bits of each value as they are, the high
    parts as a row of bits, where the i-th set bit stands at high part + i."""

    HEAD = struct.Struct("<QqQQQ")

    def __init__(self, n: int, first: int, width: int, low: np.ndarray, high: np.ndarray):
        self.n, self.first, self.width, self.low, self.high = n, first, width, low, high
        ones = np.bitwise_count(np.pad(high, (0, -len(high) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
        self.ranks = np.concatenate([[0], np.cumsum(ones.sum(axis=1, dtype="int64"))])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        first = int(values[0]) if n else 0
        rest = values.astype("int64").view("u8") - np.int64(first).view("u8")
        width = max(int(rest[-1]) // n, 1).bit_length() - 1 if n else 0
        bits = (rest[:, None] >> np.arange(width, dtype="u8") & np.uint64(1)).astype("u1")
        places = (rest >> np.uint64(width)).astype("int64") + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, "u1")
        high[places] = 1
        return cls(n, first, width, np.packbits(bits, bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """The i-th value, from one block of high bits."""
        block = int(np.searchsorted(self.ranks, i, "right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        place = block * BLOCK + int(np.flatnonzero(bits)[i - self.ranks[block]])
        start = i * self.width
        part = int.from_bytes(self.low[start // 8:(start + self.width + 7) // 8].tobytes(), "little")
        return self.first + ((place - i) << self.width | (part >> start % 8) & (1 << self.width) - 1)

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width)
        low = bits.astype("u8") @ (np.uint64(1) << np.arange(self.width, dtype="u8"))
        return ((high.astype("u8") << np.uint64(self.width) | low) + np.int64(self.first).view("u8")).view("i8")

    def to_bytes(self) -> bytes:
        head = self.HEAD.pack(self.n, self.first, self.width, len(self.low), len(self.high))
        return head + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """The sequence at the start of ``data``, and what follows it."""
        n, first, width, n_low, n_high = cls.HEAD.unpack_from(data)
        data = data[cls.HEAD.size:]
        low, high = np.frombuffer(data[:n_low], "u1"), np.frombuffer(data[n_low:n_low + n_high], "u1")
        return cls(n, first, width, low, high), data[n_low + n_high:]


def to_file(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray, id_bytes: int) -> bytes:
    """The bytes of a file; documents without ``doc_id`` come first."""
    known = np.array([i for i in doc_ids if i is not None], "i8")
    head = struct.pack("<QQQQ", len(doc_ids) - len(known), len(doc_ids), len(ids), id_bytes)
    return b"".join([MAGIC, head, EliasFano.of(np.cumsum(counts)).to_bytes(), EliasFano.of(known).to_bytes(),
                     ids.astype(f"<u{id_bytes}").tobytes()])


def from_file(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The ``doc_id`` of each document, where its ids end, and all ids."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    unknown, _, _, id_bytes = struct.unpack_from("<QQQQ", data, 8)
    ends, rest = EliasFano.read(memoryview(data)[40:])
    known, rest = EliasFano.read(rest)
    return [None] * unknown + known.all().tolist(), ends.all(), np.frombuffer(rest, f"<u{id_bytes}")


def write_tokens(docs: DataFrame, folder: str, spec: str, end_id: int = END_ID) -> DataFrame:
    """Encode every document, end it with ``end_id`` and write token files to
    ``folder``. Returns the files in order: ``path, start, n_docs, n_tokens``.

    Every attempt of a task writes names of its own and the list names those of
    the attempt that counted, so a lost executor leaves no half file in it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, number = loaded(spec, LibraryBpe), TaskContext.get().partitionId(), 0
        id_bytes = 2 if len(bpe.names) <= 1 << 16 else 4
        end = np.int32(end_id).tobytes()
        doc_ids, counts, ids, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            with open_file(path, "w") as file:
                file.write(to_file(doc_ids, np.array(counts, "i8"), np.concatenate(ids), id_bytes))
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "path": [path], "n_docs": [len(doc_ids)], "n_tokens": [size]})

        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                own = batch.slice(at, STEP)
                coded = [bpe.encode(text.as_py()) + end for text in own.column("text")]
                doc_ids += own.column("doc_id").to_pylist()
                counts += [len(code) // 4 for code in coded]
                ids.append(np.frombuffer(b"".join(coded), "<i4").astype(f"<u{id_bytes}"))
                size += len(ids[-1])
                if size >= FILE_IDS:
                    yield close()
                    doc_ids, counts, ids, size, number = [], [], [], 0, number + 1
        if doc_ids:
            yield close()

    ordered = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = scratch(ordered.mapInArrow(write, "part long, number long, path string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_docs", "n_tokens")


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the listed files: the number
    of ids before it in the corpus, and its own as little-endian 32-bit."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for listed in batch.to_pylist():
                with open_file(listed["path"]) as file:
                    doc_ids, ends, ids = from_file(file.read())
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), STEP):
                    own = slice(at, at + STEP)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[own], pa.int64()), pa.array(starts[own] + listed["start"]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[own], ends[own])], pa.binary()),
                    ], ["doc_id", "start", "ids"])

    return spread(files.select("path", "start"), "path").mapInArrow(read, "doc_id long, start long, ids binary")


def token_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return where each
    document's ids start, how many they are, and their checksum."""
    files = write_tokens(read_table(spark, tables, "documents"), scratch_path(spark, "tokens"), read_vocabulary())
    return read_tokens(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
