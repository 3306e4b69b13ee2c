"""Near-duplicate groups by SimHash and vantage-point trees.

Every text gets a 64-bit fingerprint from its word shingles. Documents are
linked if their fingerprints differ in at most ``distance`` bits, and linked
documents form groups.

Links are found among distinct fingerprints, so a group of copies counts once.
They are dealt to shards by parts of their bits, so that every linked pair meets
in some shard. There a vantage-point tree cuts them up: each node measures the
Hamming distance to one vantage point and parts its fingerprints at the median.
By the triangle inequality two linked fingerprints lie at most ``distance`` apart
there, so those just outside the median go to both sides. Leaves are compared
pair by pair. A shard returns one link from each fingerprint to the smallest one
of its group, never all pairs.

Defined cases: a null text is empty; texts without words have fingerprint zero
and are linked like any other; repeated rows form a group; an empty table gives
an empty result; other columns are ignored (``keep_first`` returns them as they
are).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm.common import read_table, scratch, texts

SHINGLE = 3
DISTANCE = 2
#: Fingerprints that a shard should get.
SHARD = 8_192
#: Shards beyond this many times their size are dealt again, by other bits.
CROWDED = 4
#: Ways to part the bits.
LEVELS = 3
#: Fingerprints that are compared pair by pair.
LEAF = 256
#: Shingle hashes whose bits are counted at a time.
STEP = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Bit i is set if it is set in over half of the shingle hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    n = max(len(words) - shingle + 1, 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[shingle - 1:].tolist() or [len(line)]
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, "int64")
    for i in range(0, n, STEP):
        bits = np.unpackbits(hashes[i:i + STEP].view("u1"), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype="int32")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, numbered: bool = False) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every document; of
    ``numbered`` ones after their column ``row`` (a long)."""
    own = ["row"] if numbered else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle) for text in batch.column("text")), "u8",
                                batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, own), batch.column("doc_id"), pa.array(found.view("i8"))],
                [*own, "doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = "".join(f"{name} long, " for name in own) + f"doc_id {kind}, fingerprint long"
    return texts(docs, *own).mapInArrow(run, schema)


def _deal(points: DataFrame, distance: int, size: int, level: int) -> DataFrame:
    """A copy of each fingerprint for each of its parts, in the part's shard.
    Levels part the bits in different ways: neighbours together, then every n-th
    bit, then runs of four."""
    parts = distance + 1
    run = (-(-64 // parts), 1, 4)[level]
    masks = [sum(1 << bit for bit in range(64) if bit // run % parts == part) for part in range(parts)]
    count = points.count()
    number = math.ceil(count * parts / size) if count > size else 1
    keys = [F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit((mask ^ 1 << 63) - (1 << 63)).cast("long")), F.lit(part)),
                   F.lit(number)) * LEVELS + level for part, mask in enumerate(masks)]
    return points.select(F.explode(F.array_distinct(F.array(*keys))).alias("shard"), "fingerprint")


def shards(points: DataFrame, distance: int = DISTANCE, size: int = SHARD) -> DataFrame:
    """Deal distinct fingerprints to shards: ``shard, fingerprint``. Any two
    within ``distance`` share a shard.

    With one part more than bits may differ, two linked fingerprints have some
    part in common. So each is copied ``distance + 1`` times, however large the
    corpus. Where so many share a part that a shard grows far beyond ``size``,
    its fingerprints are dealt again by other parts.
    """
    dealt, points = [], points.select("fingerprint")
    for level in range(LEVELS):
        dealt.append(_deal(points, distance, size, level))
        if level < LEVELS - 1:
            crowded = scratch(dealt[-1].groupBy("shard").count().where(F.col("count") > CROWDED * size).select("shard"), "crowded")
            if crowded.isEmpty():
                break
            points = scratch(dealt[-1].join(crowded, "shard", "left_semi").select("fingerprint").distinct(), "dealt-again")
            dealt[-1] = dealt[-1].join(crowded, "shard", "left_anti")
    return reduce(DataFrame.union, dealt)


class Groups:
    """Groups of positions, each named by its smallest one."""

    def __init__(self, n: int):
        self.first = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for every i."""
        while True:
            a, b = self.first[a], self.first[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.first, np.maximum(a, b), np.minimum(a, b))
            while (up := self.first[self.first]).tobytes() != self.first.tobytes():
                self.first = up


def _join_dense(points: np.ndarray, at: np.ndarray, groups: Groups) -> None:
    """Join fingerprints at most two bits apart that no vantage point parts.

    Two of them are that near if and only if one flipped bit (or none) turns
    both into the same value, so equal values are joined, in several passes if
    there are many.
    """
    flips = np.array([0, *(1 << b for b in range(64))], "u8")
    passes = 1 + len(at) * len(flips) // (1 << 24)
    for k in range(passes):
        values, owners = [], []
        for flip in flips:
            value = points[at] ^ flip
            mine = value % np.uint64(passes) == k
            values.append(value[mine])
            owners.append(at[mine])
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        same = value[1:] == value[:-1]
        groups.join(owner[1:][same], owner[:-1][same])


def link(points: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For each distinct fingerprint the position of the first of its group."""
    groups = Groups(len(points))
    todo = [np.arange(len(points))]
    while todo:
        at = todo.pop()
        own = points[at]
        if len(at) > LEAF:
            apart = np.bitwise_count(own ^ own[len(own) // 2])
            median = np.median(apart)
            inner, outer = at[apart <= median + distance], at[apart > median]
            if len(inner) < 0.9 * len(at):
                todo += [inner, outer]
                continue
            if distance == 2:
                _join_dense(points, at, groups)
                continue
        for i in range(0, len(at), LEAF):
            near = np.bitwise_count(own[i:i + LEAF, None] ^ own[None, i:]) <= distance
            a, b = np.nonzero(np.triu(near, 1))
            groups.join(at[a + i], at[b + i])
    return groups.first


def links(points: DataFrame, distance: int = DISTANCE, size: int = SHARD) -> DataFrame:
    """Links ``a, b`` (b the smaller) that connect every group of distinct
    fingerprints; fingerprints without a partner have none."""

    def run(shard: pa.Table) -> pa.Table:
        own = np.sort(shard.column("fingerprint").to_numpy())
        first = link(own.view("u8"), distance)
        linked = first != np.arange(len(own))
        return pa.table({"a": own[linked], "b": own[first[linked]]})

    return shards(points, distance, size).groupBy("shard").applyInArrow(run, "a long, b long").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """``member, root``: the smallest member of each connected group of links
    ``a, b`` with b < a; roots themselves have no row.

    Every round points a member at its smallest neighbour, hands the other
    neighbours on to that one and follows one more step, so chains shrink by
    halves. Rounds are written to the shared scratch folder.
    """
    spark = edges.sparkSession
    while True:
        edges = scratch(edges, "links")
        least = edges.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("root"))
        spread = edges.join(least, edges["a"] == least["member"])
        up = least.select(F.col("member").alias("b"), F.col("root").alias("above"))
        open_ends = spread.where("b <> root").limit(1).count() + edges.join(up, "b", "left_semi").limit(1).count()
        if not open_ends:
            return least
        handed = spread.where("b <> root").select(
            F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b"))
        edges = (least.select(F.col("member").alias("a"), F.col("root").alias("b")).union(handed)
                 .join(up, "b", "left").select("a", F.coalesce("above", "b").alias("b")).distinct())


def group(prints: DataFrame, distance: int = DISTANCE, size: int = SHARD) -> DataFrame:
    """``fingerprint, root, component_id``: the group that each distinct
    fingerprint belongs to, named by its smallest fingerprint, and the smallest
    ``doc_id`` in it."""
    points = scratch(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    roots = connect(links(points.select("fingerprint"), distance, size))
    rooted = points.join(roots, points["fingerprint"] == roots["member"], "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, distance: int = DISTANCE, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document."""
    prints = scratch(fingerprints(docs, shingle), "prints")
    return prints.join(group(prints, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, distance: int = DISTANCE, shingle: int = SHINGLE) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest
    ``doc_id`` (a null one last), with all its columns.

    Rows are numbered in a written copy, so repeated ids stay apart.
    """
    kept = scratch(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    prints = scratch(fingerprints(kept.select("row", "document.doc_id", "document.text"), shingle, numbered=True), "prints")
    grouped = prints.join(group(prints, distance), "fingerprint")
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return kept.join(first.select("first.row"), "row", "left_semi").select("document.*")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group the near-duplicate documents of the corpus."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
