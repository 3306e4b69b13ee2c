"""Ranked search against a plain scoring of every document for every item."""

import math
import re
from collections import Counter

import pytest

from corpus import ODD, documents, prose
from vigil.llm import lexical_search


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def plain(docs, items, top):
    counted = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    for item_id in sorted({item_id for item_id, _ in items}):
        asked = [w for i, text in items if i == item_id for w in words(text)]
        scored = []
        for doc_id, own in counted:
            m = 25 + 75 * sum(own.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in c for _, c in counted) + 1)))
                        * (10**9 * own[w] // (1000 * own[w] + 8 * m)) for w in asked if own[w])
            scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(s for s in scored if s[0])[:top], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("item_bytes", [1 << 20, 100])
def test_search(spark, item_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 30)
    docs = ODD + [(i, prose(i, 5 + 13 * i % 90, 60)) for i in range(20, 60)] + [(60, "É-W1x,w1X\tw1x_é ÉW1x"), (61, prose(20, 25, 60)), (62, "w1xw2x w1")]
    items = [(1, prose(90, 12, 60)), (2, "w1x W1X w2x"), (3, None), (4, "nowhere"), (5, "SAME words é"), (6, "a b"), (7, "Éw1x é"), (2, "w3x")]
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as doc_id", "0 as score")
    got = lexical_search.search(documents(spark, docs, ["part", "rank"]), asked, item_bytes=item_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(plain(docs, items, 10))


def test_empty_tables(spark):
    docs, items = documents(spark, ODD), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
