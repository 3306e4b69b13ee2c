"""Benchmark passages in training documents.

A document is contaminated if a stretch of it, as long as a benchmark item, is
the item or a near copy: their word shingles, each weighted by how often it
occurs, have a Jaccard similarity of at least ``SIMILARITY``.

Documents are read as windows the size of an item. Built are all windows that
have enough shingles of items of that size to reach this similarity, in whatever
order. Equal windows, which popular passages make by the thousand, count once.
Each gets a SimHash fingerprint, and an index of fingerprint blocks finds the
items of that size within ``RADIUS`` bits: with one block more than bits may
differ, some block must be equal. The exact similarity then decides.

Words are letters, digits and non-ASCII characters in lower case, so a change of
case or punctuation hides nothing.

Defined cases: null texts, and items under ``SHINGLE`` words, match nothing;
repeated documents and repeated items are all reported; documents that share a
``doc_id`` are reported under it together; empty tables give an empty result;
other columns are ignored (``drop_contaminated`` returns them as they are).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import let, read_table, scratch
from vigil.llm.licenses import BETWEEN

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which fingerprints may differ. At a similarity of 0.8 they differ in
#: about ten of 64, and in more than this once in several thousand pairs.
RADIUS = 20
#: Benchmark shingles, or keys of texts with hits, that are broadcast at most (24
#: bytes each); beyond that the documents are shuffled to them.
BROADCAST_ROWS = 1_000_000


def _shingles(text: Column) -> Column:
    """Hashes of the text's shingles, in order."""
    def hashed(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE + 1, F.lit(0)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + j) for j in range(1, SHINGLE)]))

    # Splitting gives the words that regexp_extract_all does, but faster.
    return let(F.array_remove(F.split(F.lower(text), f"[{BETWEEN}]+"), ""), hashed)


def _weighted(shingles: Column) -> Column:
    """A set that stands for the shingles with their counts: the second
    occurrence of a shingle is another member than the first."""
    return let(F.sort_array(shingles), lambda own: F.transform(
        own, lambda h, i: F.xxhash64(h, i - F.array_position(own, h))))


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority of the shingles' bits."""
    def ones(bit: Column) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, bit: F.when(
        2 * ones(bit) > F.size(shingles), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(bits))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint in RADIUS + 1 blocks, each with its number."""
    width = 64 // (RADIUS + 1)
    last = RADIUS * width
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.col(fingerprint), i * width).bitwiseAND(
        F.lit((1 << (64 - last if i == RADIUS else width)) - 1)).alias("bits")) for i in range(RADIUS + 1)])


def _text_key() -> Column:
    return F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"))


def _items(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark items by their shingles, with all their ids."""
    shingles = benchmark.select("item_id", _shingles(F.coalesce("text", F.lit(""))).alias("shingles"))
    return (shingles.where(F.size("shingles") > 0).groupBy("shingles").agg(F.collect_list(F.struct("item_id")).alias("item_ids"))
            .select(F.xxhash64("shingles").alias("item"), "item_ids", "shingles", F.size("shingles").alias("size")))


def _starts(hit: Column, length: Column) -> Column:
    """Where the windows start that have enough hits for ``SIMILARITY``, in a text
    of ``length`` shingles. ``hit`` has the windows' ``size`` and the sorted
    ``places`` of the hits."""
    places, size = hit["places"], hit["size"]

    def enough(start: Column, i: Column) -> Column:
        both = size + F.least(size, length - start)
        needed = F.ceil(both * (SIMILARITY / (1 + SIMILARITY)) - 1e-6).cast("int")
        return F.get(places, i + needed - 1) < start + size

    def from_hit(at: Column, i: Column) -> Column:
        """Starts of windows whose first hit is this one."""
        first = F.greatest(F.coalesce(F.get(places, i - 1) + 1, F.lit(0)), at - size + 1)
        return F.filter(F.sequence(first, at), lambda start: enough(start, i))

    return F.flatten(F.transform(places, from_hit))


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, size, window``: the shingles of each window
    that may be similar to an item of that size."""
    known = scratch(items.select(F.explode("shingles").alias("shingle"), "size").distinct(), "item-shingles")
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    whole = docs.select("doc_id", "text").where("text is not null")
    each = whole.select(_text_key().alias("text_key"), F.posexplode(_shingles(F.col("text"))).alias("at", "shingle"))
    hits = each.join(known, "shingle").select("text_key", "at", "size").distinct().groupBy("text_key", "size").agg(
        F.sort_array(F.collect_list("at")).alias("places")).where(F.size("places") >= F.col("size") * SIMILARITY - 1e-6)
    hits = scratch(hits.groupBy("text_key").agg(F.collect_list(F.struct("size", "places")).alias("hits")), "hits")
    whole = whole.withColumn("text_key", _text_key())
    if hits.count() <= BROADCAST_ROWS:  # so that no other text is shuffled
        whole = whole.join(F.broadcast(hits.select("text_key")), "text_key", "left_semi")
    cut = whole.join(hits, "text_key").select(
        "doc_id", "text_key", F.inline(let(_shingles(F.col("text")), lambda own: F.flatten(F.transform("hits", lambda hit: F.transform(
            _starts(hit, F.size(own)), lambda start: F.struct(
                start.alias("start"), hit["size"].alias("size"), F.slice(own, start + 1, hit["size"]).alias("shingles"))))))))
    return cut.withColumn("window", F.xxhash64("shingles", "size"))


def find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start, text_key``: each benchmark item in
    each document, at the first word of its most similar window."""
    items = scratch(_items(benchmark), "items")
    windows = scratch(_windows(docs, items), "windows")
    marked = items.select("item", "size", _fingerprint(F.col("shingles")).alias("item_print"), _weighted(F.col("shingles")).alias("item_set"))
    marked = scratch(marked, "item-prints")
    distinct = windows.groupBy("window", "size").agg(F.first("shingles").alias("shingles"))
    distinct = scratch(distinct.select("window", "size", _fingerprint(F.col("shingles")).alias("window_print"),
                                       _weighted(F.col("shingles")).alias("window_set")), "window-prints")
    near = (distinct.select("window", "size", "window_print", F.inline(_blocks("window_print")))
            .join(marked.select("item", "size", "item_print", F.inline(_blocks("item_print"))), ["size", "block", "bits"])
            .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("window", "item").distinct())
    shared = F.size(F.array_intersect("window_set", "item_set"))
    similarity = shared / (F.size("window_set") + F.size("item_set") - shared)
    alike = (near.join(distinct.select("window", "window_set"), "window").join(marked.select("item", "item_set"), "item")
             .select("window", "item", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY))
    best = windows.select("doc_id", "text_key", "start", "window").join(alike, "window").groupBy("doc_id", "text_key", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    return best.join(items.select("item", F.inline("item_ids")), "item").select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.start")).cast("long").alias("start"), "text_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    found = scratch(find(docs, benchmark).select("text_key").distinct(), "contaminated")
    whole = docs.select(_text_key().alias("text_key"), F.struct("*").alias("document"))
    return whole.join(found, "text_key", "left_anti").select("document.*")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each document of the corpus contains."""
    found = find(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "item_id", "similarity", "start")
