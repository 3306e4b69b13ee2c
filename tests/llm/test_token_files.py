"""Token files: Elias-Fano sequences, and whole corpora written and read."""

import random

import numpy as np
from tokenizers import Tokenizer

from corpus import ODD, documents
from vigil.llm import bpe, token_files
from vigil.session import scratch_path


def test_elias_fano():
    rnd = random.Random(2)
    for n in (0, 1, 2, 50, 1500):
        for width in (1, 9, 40, 61):
            values = np.array(sorted(rnd.randrange(-2**width, 2**width) for _ in range(n)), "i8")
            read, rest = token_files.EliasFano.read(memoryview(token_files.EliasFano.of(values).to_bytes() + b"rest"))
            assert bytes(rest) == b"rest"
            assert read.all().tolist() == values.tolist()
            assert [read.select(i) for i in range(0, n, 7)] == values[::7].tolist()


def test_ends_take_a_few_bits_a_document():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 100_000))
    assert len(token_files.EliasFano.of(ends).to_bytes()) * 8 < 12 * len(ends)


def test_written_and_read(spark, monkeypatch):
    spec = bpe.read_vocabulary()
    library = Tokenizer.from_str(spec)
    docs = documents(spark, ODD + [(-9, "hello there")], ["start", "path"])
    files = token_files.write_tokens(docs, scratch_path(spark, "tokens"), spec)
    got = sorted(token_files.read_tokens(files).collect(), key=lambda r: r.start)
    at = 0
    for row in got:
        assert row.start == at
        at += len(row.ids) // 4
    ids = [row.doc_id for row in got]
    assert ids == [None, None, *sorted(i for i in ids if i is not None)]
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in ODD + [(-9, "hello there")]]
    assert sorted([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got], key=str) == sorted(expected, key=str)
    empty = token_files.write_tokens(docs.limit(0), scratch_path(spark, "tokens"), spec)
    assert token_files.read_tokens(empty).count() == 0
