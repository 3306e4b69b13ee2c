"""Personal data: base kinds against plain patterns, the rest by example."""

import random
import re
from hashlib import md5

from corpus import ODD, documents
from vigil.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split(".") if kind == "ip"),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, match.start(), match.end()


def test_base_kinds(spark):
    rnd = random.Random(3)
    parts = ["a", "b_", "@", ".", "-", "+", "1", "22", "4", " ", "(", ")", "é", "😀", "4111 1111 1111 1111", "1.2.3.4", "%"]
    rows = ODD + [(1000 + i, "".join(rnd.choice(parts) for _ in range(rnd.randrange(40)))) for i in range(800)]
    rows += [(50, "a" * 50_000), (51, "a@b" + ".c" * 20_000), (52, "1" * 50_000), (53, "+1" + "(" * 50_000)]
    got = pii.find(documents(spark, rows, ["base", "spans"])).collect()
    assert sorted([(r.doc_id, [tuple(s) for s in r.base]) for r in got], key=str) == sorted(
        [(doc_id, list(plain(text))) for doc_id, text in rows], key=str)
    assert all(r.spans[:len(r.base)] == r.base for r in got)


def test_labelers_outvoted_and_trusted(spark):
    """Held-out accuracy: real values with their usual words, and shams."""
    real = [(i, f"my password={md5(b'%d' % i).hexdigest()[:18]} and call me at (212) 555-{2000 + i}") for i in range(40)]
    sham = [(100 + i, f"order no 123-45-6789, checksum {'x' * 12}0{i}") for i in range(40)]
    found = {r.doc_id: {s.kind for s in r.spans} for r in pii.find(documents(spark, real + sham)).collect()}
    assert all(found[i] == {"secret", "local_phone"} for i, _ in real)
    assert not any(found[i] for i, _ in sham)


def test_names_after_a_cue(spark):
    """Names that no list has are found by the words before them. All made up."""
    names = ["Daniel Meyer", "Aylin Öztürk", "Sean O'Brien", "Anne-Sophie McDonald", "James Hill"]
    texts = [f"{cue}{name} and more" for name in names for cue in ("My name is ", "ask Dr. ", "Kind regards,\n\n")]
    texts += ["We saw Grand Canyon and forms Daniel Meyer", "the James Hill case"]
    masked = {r.doc_id: r.text for r in pii.mask(documents(spark, list(enumerate(texts)))).collect()}
    assert [masked[i] for i in range(15)] == ["My name is [PERSON] and more", "ask Dr. [PERSON] and more", "Kind regards,\n\n[PERSON] and more"] * 5
    assert [masked[15], masked[16]] == [texts[15], "the [PERSON] case"]


def test_mask(spark):
    docs = documents(spark, [(1, "write to ann@x.org or 10.0.0.1!"), (1, None), (None, "é +1 (212) 555-0100 é"), (2, "clean text")], ["found", "document"])
    masked = pii.mask(docs)
    assert masked.columns == docs.columns
    assert sorted([(r.doc_id, r.text) for r in masked.collect()], key=str) == sorted(
        [(1, "write to [EMAIL] or [IP]!"), (1, None), (None, "é [PHONE] é"), (2, "clean text")], key=str)
    assert pii.mask(docs.limit(0)).count() == 0
