"""Periodic runs: stretches of a text that repeat one phrase over and over.

A run is a stretch of consecutive words in which words ``period`` apart are the
same, with the smallest such period, that no neighbouring word extends. Runs of
at least ``repeats`` periods and ``min_words`` words are reported, and collapsed
to their first period.

The suffixes of a text (one for each word) are classes that share no prefix at
first. Kruskal's algorithm unites them by descending length of the longest
common prefix (LCP) of neighbours in the suffix array. The classes of a
union-find keep their positions in order. Two positions that become neighbours
in such a class at a distance within the LCP are two periods of a run that
reaches LCP words beyond the second. Every run of two periods or more shows up
so at its first word, with its smallest period: a position in between would
mean a smaller one.

A run of that size needs an LCP of ``min_words * (1 - 1 / repeats)`` at least.
Only words that start a window of that length twice in the text can therefore
begin a run, and texts without any, nearly all, need no suffix array. Documents
are handled one by one, in memory in proportion to the text.

Defined cases: null, empty and blank texts have no words and no runs; repeated
rows and ids are documents of their own; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm.common import texts

MIN_WORDS = 24
REPEATS = 3
#: Positions in a list of a class before it is split.
SPLIT = 1024
#: Documents in a batch of results.
STEP = 1000


class Positions:
    """An ordered set of word positions, in short sorted lists."""

    def __init__(self, first: int):
        self.lists, self.size = [[first]], 1
        self.heads = [first]

    def __iter__(self) -> Iterator[int]:
        return (position for some in self.lists for position in some)

    def _at(self, position: int) -> int:
        return max(bisect_left(self.heads, position + 1) - 1, 0)

    def add(self, position: int) -> None:
        at = self._at(position)
        own = self.lists[at]
        insort(own, position)
        self.heads[at] = own[0]
        self.size += 1
        if len(own) > SPLIT:
            self.lists[at:at + 1] = own[:SPLIT // 2], own[SPLIT // 2:]
            self.heads.insert(at + 1, own[SPLIT // 2])

    def around(self, position: int) -> tuple[int | None, int | None]:
        """The neighbours of a position in the set."""
        at = self._at(position)
        own = self.lists[at]
        i = bisect_left(own, position)
        before = own[i - 1] if i else self.lists[at - 1][-1] if at else None
        after = own[i + 1] if i + 1 < len(own) else self.heads[at + 1] if at + 1 < len(self.heads) else None
        return before, after


def repeated_windows(words: list[bytes], size: int) -> bool:
    """Whether any ``size`` consecutive words may occur twice (a hash decides, so
    it never misses any)."""
    n = len(words) - size + 1
    if n < 2:
        return False
    each = np.fromiter(map(xxh64_intdigest, words), "u8", len(words))
    hashes = each[:n].copy()
    for i in range(1, size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += each[i:n + i]
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def neighbours(words: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of neighbours in the suffix array whose LCP is ``least`` or
    more, by descending LCP: both positions and the LCP."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
    rank = np.fromiter(map(number.__getitem__, words), "i8", len(words))
    ranks, n, width = [rank], len(words), 1
    while width < n:  # order by twice as many words, until no two are equal
        after = np.zeros(n, "i8")
        after[:n - width] = rank[width:]
        order, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
        rank = rank.astype("i8") + 1
        width *= 2
        if len(order) == n:
            break
        ranks.append(rank)
    suffixes = np.argsort(rank)
    left, right = suffixes[:-1], suffixes[1:]
    lcp = np.zeros(n - 1, "i8")
    for power in range(len(ranks) - 1, -1, -1):
        a, b = left + lcp, right + lcp
        inside = np.maximum(a, b) < n
        same = inside & (ranks[power][np.where(inside, a, 0)] == ranks[power][np.where(inside, b, 0)])
        lcp += same * (1 << power)
    keep = np.flatnonzero(lcp >= least)
    keep = keep[np.argsort(-lcp[keep], kind="stable")]
    return left[keep], right[keep], lcp[keep]


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period."""
    least = max(math.ceil(min_words * (repeats - 1) / repeats), 1)
    if not repeated_windows(words, least):
        return []
    runs: dict[tuple[int, int], int] = {}
    parent: dict[int, int] = {}
    classes: dict[int, Positions] = {}

    def root(position: int) -> int:
        if position not in parent:
            parent[position], classes[position] = position, Positions(position)
        while parent[position] != position:
            parent[position] = position = parent[parent[position]]
        return position

    for a, b, lcp in zip(*(column.tolist() for column in neighbours(words, least))):
        small, large = sorted((root(a), root(b)), key=lambda one: classes[one].size)
        parent[small] = large
        moved, into = list(classes.pop(small)), classes[large]
        for position in moved:
            into.add(position)
        for position in moved:
            before, after = into.around(position)
            for start, period in (before, before is not None and position - before), (position, after is not None and after - position):
                if period and period <= lcp and lcp + period >= max(min_words, repeats * period) and (
                        not start or words[start - 1] != words[start - 1 + period]):
                    runs.setdefault((start, period), lcp + period)
    return [(start, length, period) for (start, period), length in sorted(runs.items())]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without what each run repeats after its first period."""
    change = np.zeros(len(words) + 1, "i8")
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """``doc_id, runs, text`` of every document: its runs (``start`` and
    ``length`` in words, ``period``), and its words without their repetitions,
    joined by one space."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                own, found, kept = batch.slice(at, STEP), [], []
                for text in own.column("text"):
                    words = text.as_py().encode().split()
                    runs = find_runs(words, min_words, repeats)
                    found.append([dict(zip(("start", "length", "period"), one)) for one in runs])
                    kept.append(collapsed(words, runs) if runs else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(found, kind), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """How repetitive each document is: the number of its runs, the one with the
    most periods (the first and shortest of equals), and checksums of all runs
    and of the collapsed text."""
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.concat_ws("", F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.*", F.floor(F.expr("1000 * most.length div most.period")).alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
