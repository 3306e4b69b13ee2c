"""Byte-pair encoding and decoding of whole documents.

Reads a ``tokenizer.json`` file of the word-level BPE kind: text is brought to
NFC and lower case, cut into words, digits and symbol runs, and each piece is
merged from its bytes up. The merge loop keeps the ranks of all adjacent pairs
in a segment tree. Its root is the lowest rank, the leftmost path down from the
root leads to the pair to merge, and a merge changes three leaves, so a piece
of n bytes takes O(n log n) steps whatever its length.

Most text repeats its words, so finished pieces are remembered per Python
worker, up to a fixed number of entries; all others are encoded anew.

Defined cases: a null text is empty and has no ids; repeated rows are encoded
each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.common import read_table, texts

#: Entries that a worker's memories of pieces and of whole chunks hold at most.
REMEMBERED_PIECES, REMEMBERED_CHUNKS = 600_000, 300_000
#: Longer pieces are not remembered.
LONGEST_REMEMBERED = 40
#: Documents handled at a time within a batch.
STEP = 256

#: White space as Unicode defines it; str.split() also cuts at these four.
SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


class Memory(dict):
    """Results of ``make`` by key; keeps those of the first ``most`` short keys."""

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.most and len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


def newer_letters() -> frozenset[str]:
    """Letters and numbers that the regex library knows and Python's own
    Unicode tables do not: the tokenizers library must say how it cuts them."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))))
    return frozenset(c for c in known if unicodedata.category(c) == "Cn")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the rest take letters from 256 up."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    letters = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, spec: str):
        known = json.loads(spec)
        model = known["model"]
        vocab = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab = vocab
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(known["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.newer = newer_letters()
        self.library = Tokenizer.from_str(spec)
        names = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for name, i in [*vocab.items(), *self.special.items()]:
            names[i] = name
        self.names = pa.array(names, pa.string())
        self.of_piece = Memory(self.encode_piece, REMEMBERED_PIECES)
        self.of_chunk = Memory(self.encode_chunk, REMEMBERED_CHUNKS)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge the leftmost pair of lowest rank until no pair can merge.

        ``tree`` is a segment tree over the ranks of adjacent pairs: leaf i,
        at ``size + i``, is the pair that starts at symbol i, and every node
        above is the lower of its two children.
        """
        n, ranks, none = len(symbols), self.ranks, len(self.merged)
        if n < 2:
            return symbols
        size = 1 << (n - 2).bit_length()
        tree = [none] * size
        tree += [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
        tree += [none] * (size - n + 1)
        for i in range(size - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left <= right else right
        after, before = [*range(1, n + 1)], [*range(-1, n)]
        while (rank := tree[1]) != none:
            i = 1
            while i < size:
                i *= 2
                if tree[i] != rank:
                    i += 1
            i -= size
            gone = after[i]
            symbol = symbols[i] = self.merged[rank]
            symbols[gone] = -1
            follower = after[i] = after[gone]
            before[follower] = i
            updates = [(i, ranks.get((symbol, symbols[follower]), none) if follower < n else none)]
            if gone < n - 1:
                updates.append((gone, none))
            if (leader := before[i]) >= 0:
                updates.append((leader, ranks.get((symbols[leader], symbol), none)))
            for leaf, low in updates:
                leaf += size
                tree[leaf] = low
                while leaf > 1:
                    if (other := tree[leaf ^ 1]) < low:
                        low = other
                    leaf >>= 1
                    if tree[leaf] == low:
                        break
                    tree[leaf] = low
        return [s for s in symbols if s >= 0]

    def encode_letters(self, letters: Iterable[str]) -> bytes:
        """Ids of the byte letters of one piece, as little-endian 32-bit."""
        *first, last = letters
        return np.array(self.merge([*map(self.vocab.__getitem__, first), self.vocab[last + self.end]]), "<i4").tobytes()

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one word, digit or symbol run."""
        return self.encode_letters([self.letters[b] for b in piece.encode()])

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of text without white space. Lower case goes letter by letter,
        so a sigma stays the same at the end of a word."""
        if not (chunk.isascii() or self.newer.isdisjoint(chunk)):
            plain = self.library.normalizer.normalize_str(chunk)
            return b"".join(self.encode_letters(piece)
                            for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(plain))
        plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return b"".join(map(self.of_piece.__getitem__, self.pieces.findall(plain)))

    def encode(self, text: str) -> bytes:
        if "<" in text and len(parts := self.special_pattern.split(text)) > 1:
            return b"".join(np.int32(self.special[part]).tobytes() if i % 2 else self.encode_plain(part)
                            for i, part in enumerate(parts))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        chunks = SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.of_chunk.__getitem__, filter(None, chunks)))

    def encode_all(self, docs: Iterable[str]) -> pa.ListArray:
        """One list of ids for each text."""
        parts = [self.encode(text) for text in docs]
        offsets = np.cumsum([0, *map(len, parts)], dtype="int64") // 4
        ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(parts))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The token texts of each list, joined by one space."""
        names = self.names.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), names), " ")


class LibraryBpe(WordBpe):
    """The same encoder, with the merging left to the tokenizers library."""

    def encode_letters(self, letters: Iterable[str]) -> bytes:
        return np.array([t.id for t in self.library.model.tokenize("".join(letters))], "<i4").tobytes()


_LOADED: dict[tuple[type[WordBpe], str], WordBpe] = {}


def loaded(spec: str, kind: type[WordBpe] = WordBpe) -> WordBpe:
    """The worker's encoder for a vocabulary, made once."""
    if (kind, spec) not in _LOADED:
        _LOADED.clear()
        _LOADED[kind, spec] = kind(spec)
    return _LOADED[kind, spec]


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a vocabulary file, by default the word-level one in
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_decode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` (their text) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                ids = bpe.encode_all(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, bpe.decode_all(ids)],
                                                 ["doc_id", "token_ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; count its tokens and fingerprint the
    ids and the decoded text, so that two tokenizer versions can be compared."""
    coded = encode_decode(read_table(spark, tables, "documents"), read_vocabulary())
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
