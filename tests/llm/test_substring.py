"""Removal of repeated passages against a table of all word windows."""

import re

import pytest

from corpus import ODD, documents, prose
from vigil.llm import substring


def plain(rows):
    words = [re.findall("[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), own in zip(rows, words):
        for i in range(len(own) - 12 if doc_id is not None else 0):
            window = tuple(own[i:i + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    for (doc_id, _), own in zip(rows, words):
        gone = {i + j for i in range(len(own) - 12 if doc_id is not None else 0)
                if first[tuple(own[i:i + 13])] < doc_id for j in range(13)}
        yield doc_id, len(own), " ".join(word for i, word in enumerate(own) if i not in gone)


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_repeated_passages(spark, block_bytes):
    a, b = prose(1, 40, 10**6), prose(2, 40, 10**6)
    rows = ODD + [(20, a), (20, a), (21, f"{a} {b}"), (None, a), (22, " ".join(a.split()[:13] + b.split()[:13])), (9, " ".join(a.split()[20:33])),
                  (23, " ".join(a.split()[:12] + b.split()[:12])), (24, "z " * 50), (25, "z " * 13), (26, prose(3, 30) + " " + a[40:])]
    got = substring.remove_repeated(documents(spark, rows, ["block", "kept"]), block_bytes=block_bytes).collect()
    assert sorted([(r.doc_id, r.n_words, r.kept) for r in got], key=str) == sorted(plain(rows), key=str)


def test_no_documents(spark):
    assert substring.remove_repeated(documents(spark, ODD).limit(0)).count() == 0


def test_blocks_are_cut_by_bytes(spark):
    """Long texts side by side don't end up in one block."""
    rows = [(i, "x" * (5000 if 300 <= i < 330 else 50)) for i in range(600)] + [(301, "y")] * 3 + [(None, "z" * 900)]
    dealt, _ = substring.blocks(documents(spark, rows), 6000)
    own = dealt.where("doc_id is not null").selectExpr("block", "doc_id", "length(text) as n").collect()
    sizes = {}
    for row in own:
        sizes[row.block] = sizes.get(row.block, 0) + row.n
    assert max(sizes.values()) <= 6000 + 5003 and len(sizes) < 60
    by_id = sorted((row.doc_id, row.block) for row in own)
    assert [block for _, block in by_id] == sorted(block for _, block in by_id)
    assert len({block for doc_id, block in by_id if doc_id == 301}) == 1
