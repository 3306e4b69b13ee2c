"""Near-duplicate groups against a comparison of all pairs."""

import re

import numpy as np
from xxhash import xxh64_intdigest

from corpus import ODD, documents, prose
from vigil.llm import simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The first position of the group of each fingerprint."""
    groups = simhash.Groups(len(prints))
    own = np.array(prints, "u8")
    groups.join(*np.nonzero(np.bitwise_count(own[:, None] ^ own[None]) <= 2))
    return groups.first


def rows():
    base = prose(1, 400)
    near = [(100 + i, base.replace(" ", "  ", i) + (f" end{i}" if i % 2 else "")) for i in range(20)]
    return ODD + near + [(200 + i, prose(i + 5, 60)) for i in range(30)]


def test_groups(spark):
    data = sorted((r for r in rows() if r[0] is not None), key=lambda r: r[0])
    got = simhash.near_duplicates(documents(spark, data, ["fingerprint", "row"]))
    prints = [plain_fingerprint(text) for _, text in data]
    expected = [(doc_id, f, data[first][0]) for (doc_id, _), f, first in zip(data, prints, plain_groups(prints))]
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got.collect()) == sorted(expected)


def test_shards_lose_no_link(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(0, 2**64, 30, dtype="u8"), 60)
    for _ in range(3):
        flips = np.uint64(1) << rng.integers(0, 64, len(points)).astype("u8")
        points = points ^ np.where(rng.random(len(points)) < 0.6, flips, np.uint64(0))
    points = np.r_[points, points[0] ^ (rng.integers(0, 2**16, 900, dtype="u8") << np.uint64(8))]  # a crowded corner
    prints = spark.createDataFrame([(i, int(x)) for i, x in enumerate(points.view("i8"))], "doc_id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in simhash.group(prints, size=100).collect()}
    first = plain_groups(points)
    assert all(got[int(x)] == first[i] for i, x in enumerate(points.view("i8")))


def test_shards_stay_small(spark):
    rng = np.random.default_rng(2)
    free = rng.integers(0, 2**64, 60_000, dtype="u8")
    crowd = free[:20_000] & np.uint64(0xFFFFFFFF00000) | np.uint64(7)  # all have their upper and lower bits in common
    prints = spark.createDataFrame([(int(x),) for x in np.unique(np.r_[free, crowd]).view("i8")], "fingerprint long")
    dealt = simhash.shards(prints, size=500)
    assert dealt.groupBy("shard").count().agg({"count": "max"}).first()[0] <= 4 * 500
    assert dealt.select("fingerprint").distinct().count() == prints.count()


def test_keep_first(spark):
    text = prose(3, 50)
    docs = documents(spark, [(3, text), (1, text), (1, text), (1, prose(4, 50)), (None, text), (None, prose(5, 50))], ["row", "document"])
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == sorted(
        [(1, text), (1, prose(4, 50)), (None, prose(5, 50))], key=str)
    assert simhash.keep_first(docs.limit(0)).count() == 0
