"""Small document tables that the corpus tests build. All texts, addresses and
numbers in them are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

DOCS = "doc_id long, text string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words, the same for a seed."""
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(vocabulary)}x" for _ in range(words))


def documents(spark, rows, clash=()):
    """``doc_id, text`` rows, with further columns of the given names."""
    frame = spark.createDataFrame(rows, DOCS).repartition(3)
    return frame.withColumns({name: F.lit("other") for name in clash})


#: Null ids and texts, blanks, repeated rows and ids, odd characters.
ODD = [(None, None), (None, "a b c"), (1, None), (2, ""), (3, " \n\t\r "), (4, "one"), (5, "two words"), (5, "two words"),
       (5, "another text with the same id"), (6, "  é\x85ß \x1c 😀   x"), (7, "same " * 60), (8, "a\n\na\n a\na")]
