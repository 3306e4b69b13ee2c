"""Encoding and decoding against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from corpus import ODD, documents, prose
from vigil.llm import bpe


@pytest.fixture(scope="module")
def spec():
    return bpe.read_vocabulary()


def odd_texts():
    rnd = random.Random(1)
    pick = lambda: chr(rnd.choice([rnd.randrange(0x250), rnd.randrange(0xD800), rnd.randrange(0xE000, 0x20000), 32, 39, 115, 116]))
    return ["", " ", "<|endoftext|>", "a<|endoftext|>B c<|startoftext|><|endoftext|>x", "don't I'LL we'Ve 'tis ''s", "ΑΣ ΣΑΣ Σ İx é",
            "a\x1cb \x1d \x85c d", "x" * 3000, "!" * 777, "日本語 😀👍🏽 ١٢٣ ½ ²", "aab" * 200,
            *("".join(pick() for _ in range(rnd.randrange(30))) for _ in range(1500))]


@pytest.mark.parametrize("kind", [bpe.WordBpe, bpe.LibraryBpe])
def test_same_ids_and_text_as_the_library(spec, kind):
    texts = odd_texts() + [prose(i, 50) for i in range(5)]
    library, own = Tokenizer.from_str(spec), kind(spec)
    ids = own.encode_all(texts)
    assert ids.to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert own.decode_all(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in ids.to_pylist()]


def test_documents(spark, spec):
    library = Tokenizer.from_str(spec)
    docs = documents(spark, ODD, ["token_ids", "decoded"])
    got = [(r.doc_id, r.token_ids) for r in bpe.encode_decode(docs, spec).collect()]
    assert sorted(got, key=str) == sorted([(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in ODD], key=str)
    assert bpe.encode_decode(docs.limit(0), spec).count() == 0
