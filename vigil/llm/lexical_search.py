"""Ranked search of documents for the texts of a set of items.

The texts are the queries: every item gets the documents that score highest for
its terms, by a BM25-like score in whole numbers. There is no index of the
documents. An automaton of all terms of the items (Aho-Corasick) is broadcast
and runs over each text once; every term stands between two guards, so that it
matches whole terms only. Its hits are the term counts of the document, and
each term knows the items that want it.

The documents are scanned twice: once for the statistics of the corpus, and
once for the scores, of which a task keeps the best of each item. So only
counts and short lists are shuffled, and no list of postings is stored. The
broadcast is bounded: items with more than ``ITEM_BYTES`` of text are searched
in several portions.

A term is a run of letters, digits and non-ASCII characters; only A-Z are
lower-cased. With N documents that have a term, L terms in all, n terms in a
document, df documents with a term and tf its occurrences in the document, a
term weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and a document scores
the sum of ``w * (10^9 * tf div (1000 * tf + 8 * m))`` over the terms of the
item, repeats included, where ``m = 25 + 75 * n * N div L``.

Defined cases: null and empty texts have no terms, and an item without terms has
no rows; documents that score 0 are never listed; equal scores rank by ascending
``doc_id``, a null one last; repeated documents are documents of their own; rows
of one ``item_id`` are one item with all their terms; an empty table on either
side gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.common import read_table, texts

TOP = 10
#: Bytes of item text whose terms are broadcast at once.
ITEM_BYTES = 8 << 20
#: Scores that a task holds at once, as documents times items.
CELLS = 1 << 20
#: Stands for a missing doc_id, after all others.
NO_ID = np.iinfo("i8").max
#: Each byte of a text as the automaton reads it: A-Z in lower case, other ASCII
#: characters that are neither letter nor digit as the guard (a space).
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def folded(text: str) -> tuple[str, list[bytes]]:
    """The text's bytes as the automaton reads them, a guard at either end, and
    its terms."""
    read = text.encode().translate(FOLDED)
    return f" {read.decode('latin-1')} ", read.split()


class Items:
    """The terms of some items: an automaton that finds them, and for each term
    the items that want it and how often."""

    def __init__(self, item_texts: list[str]):
        wanted: dict[str, Counter] = {}
        for item, text in enumerate(item_texts):
            for term in folded(text)[1]:
                wanted.setdefault(term.decode("latin-1"), Counter())[item] += 1
        self.n_items, self.terms = len(item_texts), list(wanted)
        self.sizes = np.array([len(by) for by in wanted.values()], "i8")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.items = np.array([item for by in wanted.values() for item in by], "i8")
        self.times = np.array([n for by in wanted.values() for n in by.values()], "i8")

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        found.add_word("\n", -1)  # in no folded text; an automaton needs a word
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found

    def scores(self, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores of documents (rows) for items (columns) from the value of each
        term in each document."""
        sizes = self.sizes[terms]
        of = np.repeat(np.arange(len(terms)), sizes)
        at = np.arange(len(of)) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
        out = np.zeros(n_docs * self.n_items, "i8")
        np.add.at(out, docs[of] * self.n_items + self.items[at], values[of] * self.times[at])
        return out.reshape(n_docs, self.n_items)


def leaders(found: np.ndarray, top: int) -> np.ndarray:
    """The first ``top`` of each item from rows ``(item, score, doc_id)``."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    items, first = np.unique(found[:, 0], return_index=True)
    rank = np.arange(len(found)) - np.repeat(first, np.diff(first, append=len(found)))
    return found[rank < top]


def corpus_counts(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each term of the
    items the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, n_docs, n_terms = items.automaton(), 0, 0
        holding = np.zeros(len(items.terms), "i8")
        for batch in batches:
            for text in batch.column("text"):
                read, terms = folded(text.as_py())
                n_docs, n_terms = n_docs + bool(terms), n_terms + len(terms)
                holding[list(set(map(itemgetter(1), automaton.iter(read))))] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, held]), pa.array(np.r_[n_docs, n_terms, holding[held]])], ["term", "n"])

    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(len(items.terms))], "i8")


def rank_portion(docs: DataFrame, item_ids: list[int | None], items: Items, top: int) -> DataFrame:
    """``item_id, score, doc_id, part``: each task's best documents of each item."""
    n_docs, n_terms, holding = corpus_counts(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], "i8")
    step = max(CELLS // max(len(item_ids), 1), 1)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best = items.automaton(), np.empty((0, 3), "i8")
        least = np.ones(len(item_ids), "i8")
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                own = batch.slice(at, step)
                sizes, hits = np.zeros(own.num_rows, "i8"), []
                for row, text in enumerate(own.column("text")):
                    read, terms = folded(text.as_py())
                    sizes[row] = len(terms)
                    hits += [(row, *hit) for hit in Counter(map(itemgetter(1), automaton.iter(read))).items()]
                if not hits:
                    continue
                row, term, tf = np.array(hits, "i8").T
                m = 25 + 75 * sizes * n_docs // n_terms
                scores = items.scores(row, term, weights[term] * (10**9 * tf // (1000 * tf + 8 * m[row])), own.num_rows)
                at_doc, at_item = np.nonzero(scores >= least)
                ids = own.column("doc_id").fill_null(NO_ID).to_numpy()
                best = leaders(np.concatenate([best, np.stack([at_item, scores[at_doc, at_item], ids[at_doc]], 1)]), top)
                listed, last, n = np.unique(best[::-1, 0], return_index=True, return_counts=True)
                full = n == top
                least[listed[full]] = best[::-1, 1][last[full]]
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([
            pa.array([item_ids[item] for item in best[:, 0]], pa.int64()), pa.array(best[:, 1]),
            pa.array(best[:, 2]), pa.array([part] * len(best), pa.int64())], ["item_id", "score", "doc_id", "part"])

    return docs.mapInArrow(rank, "item_id long, score long, doc_id long, part long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``top`` documents of each item: ``item_id, rank, doc_id, score``."""
    whole = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    portions = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / item_bytes)
    found = []
    for portion in range(portions):
        by_id: dict[int | None, str] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).collect():
            by_id[item_id] = f"{by_id.get(item_id, '')} {text}"
        found.append(rank_portion(whole, list(by_id), Items(list(by_id.values())), top))

    def leading(df: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), "doc_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    some = leading(reduce(DataFrame.unionAll, found).withColumn("part", F.col("part") % 64), "part")
    return leading(some).select("item_id", "rank", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")).alias("doc_id"), "score")


def item_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each item of the benchmark best."""
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
