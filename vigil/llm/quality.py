"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a policy (a versioned set of rules) is a
single bitwise AND, and the effect of dropping a rule from a policy is a
bitwise aggregation over the stored bits; texts are never read again.

Defined cases: a null text counts as empty (no words, so it fails
``too_few_words``); repeated rows give repeated ledger rows; an empty table
gives an empty ledger; other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import WORD, let, read_table, texts


class Rule(NamedTuple):
    """A named rule; ``fails`` is a SQL condition on the measurements."""

    name: str
    fails: str


#: The position of a rule is its bit in the ledger: append, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("symbol_heavy", "10 * n_symbols > 3 * word_chars"),
    Rule("overlong_words", "word_chars > 40 * n_words"),
    Rule("undersized_words", "2 * word_chars < 3 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the acceptance policy: the rules that reject a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule.name in self.rules)


#: Version 1 has the two base rules alone; version 2 adds all others.
POLICIES = {
    1: Policy(1, ("too_few_words", "repeated_phrases")),
    2: Policy(2, tuple(rule.name for rule in RULES)),
}


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours; the cover of the repeated ones is then summed in text order.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def cover(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i + 1)["h"])
                         | ((i > 0) & (x["h"] == F.get(ordered, i - 1)["h"])))
        return let(F.sort_array(F.transform(twice, lambda x: x["p"])), cover)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(placed), repeated))

    return let(windows, count)


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """The measurements of every whole text, one row per input row, after the
    columns named in ``carried``."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(words).cast("long").alias("n_repeat_words"))

    def counted(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    return texts(docs, *carried).select(
        "doc_id", *carried,
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.inline(F.array(F.struct(
            let(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), measured).alias("w"),
            let(lines, counted).alias("l")))),
    ).select("doc_id", *carried, "w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines",
             "w.n_repeat_words")


def ledger(docs: DataFrame, *carried: str) -> DataFrame:
    """Measurements plus ``failures``: bit i is set if ``RULES[i]`` fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, *carried).withColumn("failures", failures)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents
    that would be kept if the policy did without it.

    One aggregation over the stored bits; columns ``rule, n_failed, n_only``.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long"))
    own = [(i, rule.name) for i, rule in enumerate(RULES) if rule.name in policy.rules]
    counts = entries.agg(F.array(*[
        F.struct(F.lit(name).alias("rule"),
                 F.count_if(failed.bitwiseAND(F.lit(1 << i).cast("long")) != 0).alias("n_failed"),
                 F.count_if(failed == F.lit(1 << i)).alias("n_only"))
        for i, name in own]).alias("rules"))
    return counts.select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: Policy = POLICIES[2]) -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return ledger(whole, "document").where(passes(policy)).select("document.*")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document of the corpus by the current policy."""
    base = POLICIES[1]
    return ledger(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(base)).alias("base_failed"), passes(POLICIES[2]).alias("kept"), "failures")
