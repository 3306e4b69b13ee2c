"""Web archives: pages written, read back and put together again."""

import hashlib

import pytest

from vigil.llm import warc
from vigil.llm.common import open_file
from vigil.session import scratch_path

LONG = "é\r\n0\r\n" * 30_000
PAGES = [(1, None, None), (2, "u", ""), (3, "u\r\nPage-ID: 9", LONG), (3, "u", LONG), (4, "u", LONG), (None, "u", LONG), (None, None, None),
         (9, "v", "x" * 99), (10, "v", "x" * 99), (11, "v", "y" * 100), (12, "v", "y" * 100)]


def pages(spark, rows):
    return spark.createDataFrame([(*row, "other") for row in rows], "page_id long, url string, html string, digest string")


def test_round_trip(spark):
    got = warc.read_archives(warc.write_archives(pages(spark, PAGES), scratch_path(spark, "warc"))).collect()
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = {4: 3, 12: 11}.get(page_id)
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers_to else "response", refers_to))
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], key=str) == sorted(expected, key=str)
    assert all(r.intact for r in got)
    assert {bytes(r.payload).decode() for r in got if r.page_id == 3} == {LONG}
    assert warc.read_archives(warc.write_archives(pages(spark, PAGES).limit(0), scratch_path(spark, "warc"))).count() == 0


def test_versions_of_a_page(spark):
    """Only the version that repeats an earlier page is a revisit of it."""
    a, b, c = "a" * 200, "b" * 200, "c" * 200
    rows = [(1, "u", a), (2, "v", b), (3, "w", a), (3, "w", c), (4, "x", a), (4, "x", b)]
    got = warc.read_archives(warc.write_archives(pages(spark, rows), scratch_path(spark, "warc"))).collect()
    assert sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in got) == sorted(
        (page_id, hashlib.sha256(html.encode()).hexdigest(), refers_to) for (page_id, _, html), refers_to in zip(rows, [0, 0, 1, 0, 1, 2]))
    assert [bytes(r.payload).decode() for r in got if r.page_id == 3 and r.record_type == "response"] == [c]


def test_missing_segment_is_noticed(spark):
    records = list(warc.page_records({"page_id": 1, "url": "u", "digest": "d", "refers_to": None, "payload": LONG.encode()}))
    assert len(records) > 4
    path = scratch_path(spark, "torn") + "/a.warc.gz"
    with open_file(path, "w") as file:
        file.write(b"".join(records[:2] + records[3:]))
    [row] = warc.read_archives(spark.createDataFrame([(path,)], "path string")).collect()
    assert (row.page_id, row.intact, row.payload) == (1, False, None)


def test_chunks():
    assert warc.unchunked(warc.chunked(b"ab" * 9000)) == b"ab" * 9000
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
