"""Approximate nearest neighbours by inner product, in a forest of trees.

Each tree parts the vectors by random projections: at every node a random
direction, cut at the median of a sample. A query goes through all trees with
one shared priority queue. The queue holds the branches not yet taken, each
with the least margin on the way to it, and hands out leaves from the most to
the least promising. The vectors of the leaves that a query reaches are ranked
by their exact inner product.

For the inner product to follow distance, vectors get one more component that
brings all to the same length (queries: 0).

How many leaves a query reads is measured, not set: some queries are compared
with all vectors, and the others read as many leaves as these need to find
``RECALL`` of their true neighbours. Where vectors lie in clusters that is few;
vectors without any structure need most leaves.

What is fitted on a sample is bounded: cuts on ``SAMPLE`` vectors, the number of
leaves on ``PROBES`` queries. All vectors are put into leaves and searched. Only
the trees, these probes and one count for each leaf pass through the driver.
Leaves with many vectors or queries are dealt out in blocks, and of equal
vectors only those that can be among the results are searched.

Defined cases: a vector that is null, zero, or has null or non-finite components
takes no part, nor does one of another length than most have, or without
``vec_id``. Rows that repeat an id and its vector count once; an id with several
vectors is a candidate with each, and as a query gets what is nearest to any.
Equal scores rank by ascending ``vec_id``; a table without queries or candidates
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.common import read_table, scratch

NEAREST = 20
TREES = 3
#: Vectors in a leaf, as far as the sample allows.
LEAF = 2048
#: Vectors that the cuts are fitted on, and queries that the search is fitted on.
SAMPLE, PROBES = 16_384, 256
#: Share of true neighbours that the probes have to find.
RECALL = 0.95
#: Vectors of a leaf, and queries that reach it, in one task's block.
BLOCK, QUERY_BLOCK = 16_384, 16_384
#: Pairs whose scores a task holds at once.
PAIRS = 1 << 21


class Forest:
    """Complete binary trees over vectors of one length; ``directions`` and
    ``cuts`` list the nodes of each tree level by level."""

    def __init__(self, sample: np.ndarray, length: float, depth: int, trees: int = TREES):
        self.length, self.depth, self.trees = length, depth, trees
        rnd, inner = np.random.default_rng(7), (1 << depth) - 1
        raised = self.raised(sample)
        self.directions = rnd.normal(size=(trees, inner, raised.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner))
        for tree in range(trees):
            at = np.zeros(len(sample), "i8")
            for node in range(inner):
                own = at == node
                if own.any():
                    along = raised[own] @ self.directions[tree, node]
                    self.cuts[tree, node] = np.median(along)
                    at[own] = 2 * node + 1 + (along > self.cuts[tree, node])

    def raised(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.length ** 2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.c_[vectors, np.sqrt(np.maximum(rest, 0))]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree, numbered over all trees."""
        raised, out = self.raised(vectors), np.empty((len(vectors), self.trees), "i8")
        for tree in range(self.trees):
            at = np.zeros(len(vectors), "i8")
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", raised, self.directions[tree, at])
                at = 2 * at + 1 + (along > self.cuts[tree, at])
            out[:, tree] = at + 1 + (tree << self.depth) - (1 << self.depth)
        return out

    def search(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, best first."""
        margins = (self.directions[:, :, :-1] @ query - self.cuts).tolist()
        inner, found = len(self.cuts[0]), []
        queue = [(-math.inf, tree, 0) for tree in range(self.trees)]
        while queue and len(found) < most:
            worst, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append((tree << self.depth) + node - inner)
                continue
            margin = margins[tree][node]
            heapq.heappush(queue, (max(worst, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(worst, -margin), tree, 2 * node + 2))
        return found


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = column.flatten().to_numpy().astype("f8")
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def best_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nearest: int):
    """For each query its ``nearest`` rows other than its own: numbers of the
    query and the row, and their score. The order of summation is the same for every pair, so
    equal vectors have equal scores."""
    for at in range(0, len(queries), max(PAIRS // len(ids), 1)):
        own = slice(at, at + max(PAIRS // len(ids), 1))
        rough = queries[own] @ vectors.T
        rough[query_ids[own, None] == ids] = -np.inf
        least = np.partition(rough, -nearest, axis=1)[:, -nearest] if len(ids) > nearest else np.full(len(rough), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
        query, row = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        score = np.concatenate([np.empty(0), *((queries[own][query[i:i + 1 << 16]] * vectors[row[i:i + 1 << 16]]).sum(axis=1)
                                               for i in range(0, len(row), 1 << 16))])
        order = np.lexsort((ids[row], -score, query))
        first = np.searchsorted(query[order], np.arange(len(rough)))
        order = order[np.arange(len(order)) - first[query[order]] < nearest]
        yield at + query[order], score[order], row[order]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the vectors that can be compared."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def candidates(vectors: DataFrame, nearest: int) -> DataFrame:
    """Every distinct row, but of equal vectors only the first by id: ``nearest``
    of them, and one for the query that finds itself. Hashes come first, as they
    sort faster than whole vectors."""
    order = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    return vectors.dropDuplicates().withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= nearest + 1).drop("copy")


def sampled(vectors: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of up to ``most`` rows, always the same ones."""
    table = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(most).toArrow()
    return table["vec_id"].to_numpy(), matrix(table["vector"].combine_chunks())


def leaves_to_read(vectors: DataFrame, forest: Forest, ids: np.ndarray, queries: np.ndarray, nearest: int) -> int:
    """How many leaves the given queries have to read to find ``RECALL`` of their
    true neighbours, which a comparison with all vectors gives."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, 2 + forest.trees))
        for batch in batches:
            own = matrix(batch.column("vector"))
            leaves = forest.leaves(own)
            for query, score, row in best_pairs(ids, queries, batch.column("vec_id").to_numpy(), own, nearest):
                best = np.concatenate([best, np.c_[query, score, leaves[row]]])
            best = best[np.lexsort((-best[:, 1], best[:, 0]))]
            best = best[np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) < nearest]
        yield pa.RecordBatch.from_pydict({
            "query": best[:, 0].astype("i8"), "score": best[:, 1], "leaves": list(best[:, 2:].astype("i8"))})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    true = vectors.mapInArrow(compare, "query long, score double, leaves array<long>").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query", "leaves").collect()
    turn = [{leaf: i for i, leaf in enumerate(forest.search(query, forest.trees << forest.depth), 1)} for query in queries]
    reached = sorted(min(turn[query][leaf] for leaf in leaves) for query, leaves in true)
    return reached[math.ceil(RECALL * len(reached)) - 1] if reached else 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, leaf: int = LEAF) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` to each of ``queries`` (both ``vec_id,
    embedding``) other than itself: ``query_id, rank, vec_id, score``."""
    rows, asked = usable(vectors), usable(queries)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2)
    size = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm")).orderBy(
        F.desc("n"), "size").first()
    if size is None:
        size = {"size": 0, "n": 0, "norm": 0.0}
    same = F.size("vector") == size["size"]
    rows, asked = scratch(candidates(rows.where(same), nearest), "vectors"), asked.where(same)
    probe_ids, probes = sampled(asked, PROBES)
    if not len(probes):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = sampled(rows, SAMPLE)[1]
    depth = max(int(math.log2(max(min(size["n"] / leaf, len(sample) / 32), 1))), 0)
    forest = Forest(sample, math.sqrt(size["norm"]), depth)
    most = leaves_to_read(rows, forest, probe_ids, probes, nearest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaves", pa.array(list(forest.leaves(matrix(batch.column("vector")))), pa.list_(pa.int64())))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaves", pa.array(
                [forest.search(query, most) for query in matrix(batch.column("vector"))], pa.list_(pa.int64())))

    def rank(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if len(rows) and len(asked):
            query_ids, ids = asked["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
            own = matrix(rows["vector"].combine_chunks())
            for query, score, row in best_pairs(query_ids, matrix(asked["vector"].combine_chunks()), ids, own, nearest):
                out.append(pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score}))
        return pa.concat_tables(out)

    columns = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, leaves array<long>"
    placed, routed = scratch(rows.mapInArrow(place, columns), "leaves"), scratch(asked.mapInArrow(route, columns), "queries")

    def dealt(df: DataFrame, block: int, name: str) -> DataFrame:
        return df.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / block).alias(name))

    blocks = F.broadcast(dealt(placed, BLOCK, "row_blocks").join(dealt(routed, QUERY_BLOCK, "query_blocks"), "leaf"))

    def grid(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return df.withColumn("leaf", F.explode("leaves")).join(blocks, "leaf").select(
            "leaf", F.pmod(F.xxhash64("vec_id", "leaf"), own).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            "vec_id", "vector")

    keys = ["leaf", "row_blocks", "query_blocks"]
    found = grid(placed, *keys[1:]).groupBy(*keys).cogroup(grid(routed, *keys[:0:-1]).groupBy(*keys)).applyInArrow(
        rank, "query_id long, vec_id long, score double")
    # A vector that several trees find for a query comes more than once, with the same rank.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= nearest)
    return best.dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
