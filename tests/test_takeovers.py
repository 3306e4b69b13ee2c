"""Logins after repeated failures against a comparison of all pairs, on events
made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from vigil.operators import posture

DAY = dt.timedelta(hours=24)
SCHEMA = "id long, actor string, source_ip string, timestamp timestamp, tags array<string>"


def plain(rows, least):
    for id_, actor, ip, at, tags in rows:
        if actor and at and "successful_auth" in (tags or []):
            before = [(t, i) for _, a, i, t, k in rows if a == actor and t and "failed_auth" in (k or []) and at - DAY <= t < at]
            if len(before) >= least:
                yield id_, actor, ip, at, len(before), len({i for _, i in before if i}), min(before, key=lambda b: b[0])[0]


def test_takeovers(spark):
    rnd, start = random.Random(4), dt.datetime(2024, 3, 1)
    kinds = [["failed_auth"], ["failed_auth", "other"], ["successful_auth"], ["failed_auth", "successful_auth"], [], None]
    rows = [(i, rnd.choice(["root", "Root", "ann", "", None]), rnd.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", "", None]),
             start + dt.timedelta(minutes=30 * rnd.randrange(600)) if rnd.random() < 0.98 else None, rnd.choice(kinds))
            for i in range(900)]
    # Exactly a day apart, one microsecond more, and repeated rows.
    for i, late in enumerate([0, 1]):
        rows += [(1000 + i, f"edge{i}", "10.0.0.9", start, ["failed_auth"])] * 3
        rows += [(1010 + i, f"edge{i}", None, start + DAY + dt.timedelta(microseconds=late), ["successful_auth"])] * 2
    logs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least in (1, 3):
        got = [tuple(r) for r in posture.suspected_takeovers(logs, least).collect()]
        assert sorted(got, key=str) == sorted(plain(rows, least), key=str)
    assert posture.suspected_takeovers(logs.limit(0)).count() == 0
