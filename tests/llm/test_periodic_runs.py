"""Periodic runs against a search of every period at every word."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from corpus import ODD, documents, prose
from vigil.llm import periodic_runs


def plain(words, min_words=24, repeats=3):
    """Every stretch that keeps a period and can't be extended, unless a smaller
    period holds in all of it."""
    runs = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, repeats * period) and not any(
                    words[start:end - p] == words[start + p:end] for p in range(1, period)):
                runs.append((start, end - start, period))
            start = end - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words, repeats", [(24, 3), (6, 2), (1, 2), (5, 4)])
def test_runs_of_random_words(min_words, repeats):
    rnd = random.Random(min_words)
    for size in [0, 1, 2, 30, 60, 120, 200] * 12:
        words = [rnd.choice(b"abc"[:rnd.choice([1, 2, 3])].decode()).encode() for _ in range(size)]
        for _ in range(rnd.randrange(4)):
            at, period = rnd.randrange(size + 1), rnd.randrange(1, 14)
            words[at:at] = (words[at:at + period] or [b"x"]) * rnd.randrange(2, 9)
        assert periodic_runs.find_runs(words, min_words, repeats) == plain(words, min_words, repeats)


def test_long_repetition():
    words = [b"a", b"b"] * 20_000 + [b"c"] * 20_000
    assert periodic_runs.find_runs(words) == [(0, 40_000, 2), (40_000, 20_000, 1)]


def test_digests(spark):
    rows = ODD + [(20, "x " + "a b c " * 9 + "a y " + "d e " * 13), (21, prose(1, 300, 3)), (22, prose(2, 50) + " s" * 24), (23, " s" * 23),
                  (24, "é 1 " * 20 + "é 1 2 " * 30)]
    got = periodic_runs.run_digests(documents(spark, rows, ["runs", "start"])).collect()
    expected = []
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = plain(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        most = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)
        sha = [hashlib.sha256(text.encode()).hexdigest() for text in (
            "".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for i, w in enumerate(words) if i not in gone))]
        expected.append((doc_id, len(runs), *(most or [None] * 3), most and 1000 * most[1] // most[2], *sha))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert periodic_runs.run_digests(documents(spark, ODD).limit(0)).count() == 0
