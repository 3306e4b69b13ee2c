"""Benchmark passages against a comparison of all windows with all items."""

import re
from collections import Counter

from corpus import ODD, documents, prose
from pyspark.sql import functions as F

from vigil.llm import decontaminate


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def shingles(own):
    return Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))


def plain(docs, items):
    for doc_id, text in docs:
        own = words(text)
        for item_id, item in items:
            size, known, best = len(words(item)), shingles(words(item)), 0
            for start in range(max(1, len(own) - 4) if known else 0):
                window = shingles(own[start:start + size])
                shared = sum((window & known).values())
                best = max(best, shared / (sum(window.values()) + sum(known.values()) - shared))
            if best >= decontaminate.SIMILARITY:
                yield doc_id, item_id, round(best, 9)


def test_windows(spark):
    items = [(1, prose(1, 70)), (2, prose(2, 25)), (3, prose(2, 25)), (4, "four words are few"), (5, None), (6, "a b " * 20), (None, prose(3, 40))]
    long, short, around = prose(1, 70).split(), prose(2, 25), prose(9, 50)
    docs = ODD + [
        (20, f"{around} {' '.join(long)} {around}"), (21, f"{around} {' '.join([*long[:30], 'new', *long[31:]])} {around}"),
        (22, " ".join([*long[:40], "added", *long[40:]])), (23, " ".join(long[:50])), (24, short.upper().replace(" ", ", ")),
        (24, short), (None, short), (25, f"{short} {around} {short}"), (26, "a b " * 30), (27, prose(3, 40)), (28, around)]
    frame = documents(spark, docs, ["start", "item_id"])
    benchmark = spark.createDataFrame([(*item, "other") for item in items], "item_id long, text string, size string")
    got = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in decontaminate.find(frame, benchmark).collect()}
    expected = set(plain(docs, items))
    assert {20, 21, 24} <= {doc_id for doc_id, _, _ in expected}
    assert got == expected
    kept = decontaminate.drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns
    hit = {text for doc_id, text in docs if any(True for _ in plain([(doc_id, text)], items))}
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(str(d) for d in docs if d[1] not in hit)
    assert decontaminate.find(frame.limit(0), benchmark).count() == decontaminate.find(frame, benchmark.limit(0)).count() == 0


def test_reordered_and_edited_copies(spark):
    """Copies that no longer have the item's words in their places."""
    short, long, around = prose(11, 50).split(), prose(12, 150, 4000).split(), prose(13, 60)
    added = [*long[:60], *prose(14, 10).split(), *long[60:]]
    added[4] = added[155] = "changed"
    items = [(1, " ".join(short)), (2, " ".join(long))]
    docs = [(1, f"{around} {' '.join(short[25:] + short[:25])} {around}"), (2, f"{around} {' '.join(added)} {around}"),
            (3, " ".join(short[25:] + short[:25])), (4, f"{around} {' '.join(short[30:] + short[:15])}"), (5, around)]
    found = decontaminate.find(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = set(plain(docs, items))
    assert {1, 2, 3} <= {doc_id for doc_id, _, _ in expected}
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in found} == expected


def test_words_are_split_whatever_stands_around_them(spark):
    """Made-up texts with separators at both ends, in runs, and alone."""
    texts = ["", None, " ", "...", "one", "a b c d e", "\n--A, b\tc..d (E) f!\x00", "É\u00a0x ß 中文 😀 _ 7 k' \x7f İ z", "a b c d", "\x85a b c d e\x85 "]
    rows = [(text, None if text is None else " ".join(words(text.lower()))) for text in texts]
    frame = spark.createDataFrame(rows, "text string, plain string").select(
        decontaminate._shingles(F.col("text")).alias("own"), decontaminate._shingles(F.col("plain")).alias("plain"),
        F.size(F.regexp_extract_all(F.lower("text"), F.lit("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), F.lit(0))).alias("words"))
    for row in frame.collect():
        assert row.own == row.plain
        assert row.own is None or len(row.own) == max(row.words - 4, 0)
    shingles = spark.createDataFrame(rows, "text string, plain string").select(decontaminate._shingles(F.col("text")))
    assert "regexp_extract_all" not in shingles._jdf.queryExecution().optimizedPlan().toString()
