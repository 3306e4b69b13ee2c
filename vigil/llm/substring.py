"""Removal of passages that an earlier document already has.

Documents are parsed against all documents with a smaller ``doc_id``, as
relative Lempel-Ziv parsing does: from left to right, each factor runs on for
as long as its words can be taken from the reference, and factors of at least
``window`` words are duplicate spans.

The reference is indexed by its word windows. Documents are cut into blocks in
the order of ``doc_id``. Each block sends the hashes of its distinct windows to
the index, which is dealt out by hash, and gets one bit back for each: whether
an earlier block has that window too. Within a block the order of documents
decides. A window across the boundary of two factors is looked up like any
other, so two factors from different places never pass for one. A window that
thousands of documents share is sent once by each block.

Defined cases: a null text has no words; texts shorter than a window are kept;
documents with the same ``doc_id`` don't count as earlier than each other; a
document without ``doc_id`` is kept whole and is no reference; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm.common import read_table, texts

WINDOW = 13
#: Bytes of text in a block, which one task holds in memory.
BLOCK_BYTES = 16 << 20
#: Blocks whose bytes are summed up in one go.
RANGE_BLOCKS = 64
#: Multiplier of the rolling hash.
BASE = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """A 64-bit hash of each run of ``window`` words."""
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, "u8")
    each = np.fromiter(map(xxh64_intdigest, words), "u8", len(words))
    hashes = each[:n].copy()
    for i in range(1, window):
        hashes *= BASE
        hashes += each[i:n + i]
    return hashes


class Block:
    """The windows of a block of documents, in the order of ``doc_id``."""

    def __init__(self, docs: pa.Table, window: int):
        self.docs = docs.filter(pa.compute.is_valid(docs["doc_id"])).sort_by("doc_id")
        hashes = [window_hashes(text.as_py().encode().split(), window) for text in self.docs["text"]]
        self.counts = [len(h) for h in hashes]
        all_hashes = np.concatenate([np.empty(0, "u8"), *hashes])
        self.distinct, self.first, self.which = np.unique(all_hashes, return_index=True, return_inverse=True)

    def repeated(self, known: np.ndarray) -> list[np.ndarray]:
        """For each document, which of its windows an earlier document has;
        ``known`` says which distinct windows earlier blocks have."""
        owner = np.repeat(np.unique(self.docs["doc_id"].to_numpy(), return_inverse=True)[1], self.counts)
        found = known[self.which] | (owner[self.first][self.which] < owner)
        return np.split(found, np.cumsum(self.counts)[:-1]) if self.counts else []


def pack(hashes: np.ndarray) -> bytes:
    """Ascending hashes as their steps, byte planes apart: the upper planes are
    zeros, which shuffle compression takes out."""
    return np.diff(hashes, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, "u1").reshape(8, -1).T).view("u8").ravel()
    return np.cumsum(steps, dtype="u8")


def spans(repeated: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The word spans (end exclusive) of the factors; touching ones are one."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + window).tolist()))


def _ranges(docs: DataFrame, column: str, starts: list[float]) -> DataFrame:
    """Adds ``column``: which of the ranges that begin at ``starts`` the ``doc_id`` is in."""
    splits = [-math.inf, *sorted(set(map(float, starts))), math.inf]
    if len(splits) == 2:
        return docs.withColumn(column, F.when(F.col("doc_id").isNotNull(), F.lit(0.0)))
    return Bucketizer(splits=splits, inputCol="doc_id", outputCol=column).transform(docs)


def blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """The documents with their ``block``, ascending with ``doc_id``, and the
    number of blocks. Documents without id are spread over blocks below 0.

    A block ends where its texts reach ``block_bytes``, so it exceeds them by its
    last document at most. Bytes are summed within ranges of about
    ``RANGE_BLOCKS`` blocks, side by side.
    """
    whole = texts(docs)
    sizes = whole.select("doc_id", F.octet_length("text").cast("long").alias("bytes"))
    count = math.ceil((sizes.agg(F.sum("bytes")).first()[0] or 1) / block_bytes)
    starts: list[float] = []
    if count > 1:
        ranges = math.ceil(count / RANGE_BLOCKS)
        shares = [i / ranges for i in range(1, ranges)] or [0.0]
        known = sizes.where("doc_id is not null")
        wide = known.agg(F.percentile_approx("doc_id", shares, max(1000, 10 * ranges))).first()[0] or []
        before = F.sum("bytes").over(Window.partitionBy("range").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1))
        cut = _ranges(known, "range", wide).select("range", "doc_id", F.floor(F.coalesce(before, F.lit(0)) / block_bytes).alias("nth"))
        starts = [row[0] for row in cut.groupBy("range", "nth").agg(F.min("doc_id")).select("min(doc_id)").collect()]
    loose = -1 - F.pmod(F.xxhash64("text"), F.lit(count))
    return _ranges(whole, "by_id", starts).select(
        F.coalesce(F.col("by_id").cast("long"), loose).alias("block"), "doc_id", "text"), count


def remove_repeated(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, spans, kept`` of every document: the duplicate spans
    as word positions, and the remaining words joined by one space."""
    dealt, parts = blocks(docs, block_bytes)
    limits = np.array([(i << 64) // parts for i in range(1, parts)], "u8")

    def seeds(key: tuple, docs: pa.Table) -> pa.Table:
        distinct = Block(docs, window).distinct
        dealt_out = np.split(distinct, np.searchsorted(distinct, limits))
        sent = [(part, pack(hashes)) for part, hashes in enumerate(dealt_out) if len(hashes)]
        return pa.table({"part": pa.array([part for part, _ in sent], pa.int64()),
                         "block": pa.array([key[0].as_py()] * len(sent), pa.int64()),
                         "hashes": pa.array([packed for _, packed in sent], pa.binary())})

    def look_up(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("block")
        each = [unpack(packed.as_py()) for packed in sent["hashes"]]
        hashes = np.concatenate(each)
        order = np.argsort(hashes, kind="stable")
        known = np.zeros(len(hashes), bool)
        known[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        bits = [np.packbits(own).tobytes() for own in np.split(known, np.cumsum([len(h) for h in each])[:-1])]
        return pa.table({"block": sent["block"], "part": sent["part"], "n": pa.array([len(h) for h in each], pa.int64()),
                         "known": pa.array(bits, pa.binary())})

    def parse(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs, window)
        known = [np.unpackbits(np.frombuffer(row["known"], "u1"), count=row["n"])
                 for row in answers.sort_by("part").to_pylist()]
        found = block.repeated(np.concatenate([np.empty(0, "u1"), *known]).astype(bool))
        loose = docs.filter(pa.compute.is_null(docs["doc_id"]))
        rows = []
        for text, repeated in zip((*block.docs["text"], *loose["text"]), (*found, *[np.empty(0, bool)] * len(loose))):
            words = text.as_py().encode().split()
            removed, kept, at = spans(repeated, window), [], 0
            for start, end in removed:
                kept += words[at:start]
                at = end
            rows.append((len(words), [{"start": a, "end": b} for a, b in removed], b" ".join(kept + words[at:])))
        ids = pa.chunked_array([*block.docs["doc_id"].chunks, *loose["doc_id"].chunks], docs["doc_id"].type)
        n_words, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.table({
            "doc_id": ids, "n_words": pa.array(n_words, pa.int64()),
            "spans": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    known = (dealt.groupBy("block").applyInArrow(seeds, "part long, block long, hashes binary")
             .groupBy("part").applyInArrow(look_up, "block long, part long, n long, known binary"))
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        parse, f"doc_id {kind}, n_words long, spans array<struct<start:long,end:long>>, kept string")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    left = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeated(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", left.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
