"""Personal data in text, by weak supervision.

Four base kinds (e-mail and IP addresses, card and phone numbers) are found by
pattern and check digits alone. Other kinds have no such certain mark. For
those a loose pattern proposes spans, and three labelers vote on each: one for
its shape, one for names and prefixes from a gazetteer, one for the words around
it. Expectation-maximisation over the votes of the whole corpus estimates how
far each labeler can be trusted, and its verdicts train a logistic classifier
that decides which spans count.

Labelers see each span once, in Spark. Estimation works on the number of spans
for each combination of votes, a table that the kinds and labelers bound to a
few hundred rows whatever the corpus.

Defined cases: a null text is empty and has no spans; repeated rows give
repeated results; an empty table gives an empty result, by a classifier that
follows the majority of votes; other columns are ignored (``mask`` returns them
as they are).
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import let, read_table, scratch, texts

#: Base kinds and their patterns. A match starts where the last one ended or
#: where a run of its characters starts, and runs aren't given back: this finds
#: the same spans as the plain patterns, in time linear in the text.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Kind(NamedTuple):
    """What the labelers know of a kind: patterns for the proposed span, for
    its exact shape, for known and for sham values, and for words near it that
    speak for and against it."""

    proposal: str
    shape: str
    known: str
    sham: str
    near: str
    against: str


FIRST_NAMES = "James|John|Robert|Michael|David|William|Mary|Patricia|Jennifer|Linda|Elizabeth|Susan|Maria|Anna|Peter|Thomas|Laura|Sofia|Carlos|Juan|Pierre|Marie|Hans|Klaus"
#: Words that a person's name follows.
NAME_CUES = "mr|mrs|ms|miss|dr|prof|professor|my name is|i am|i'm|dear|contact|regards|sincerely|signed"
#: One part of a name, such as Meyer, Müller, O'Brien, McDonald or Anne-Marie.
NAME = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+"

KINDS = {
    "secret": Kind(
        r"(?<![A-Za-z0-9_/+-])(?=[a-zA-Z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+",
        r"^(?:[0-9a-f]{16,}|[0-9A-Z]{16,}|[A-Za-z0-9_/+-]{32,})$",
        r"^(?:AKIA|ASIA|ghp_|gho_|xox[abp]-|sk_live_|eyJ)",
        r"(?i)example|x{6}|0{8}|123456",
        r"(?i)(?:passw(?:or)?d|pwd|token|secret|api[_ -]?key|credential)s?[\"' ]*[:=]?[\"' ]*$",
        r"(?i)(?:sha(?:1|256)|md5|commit|checksum|digest)[\"' ]*[:=]?[\"' ]*$"),
    "national_id": Kind(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
        r"^(?!)", r"^(?:123-45-6789|078-05-1120)$",
        r"(?i)(?:ssn|social security|national id|identity)\W*(?:number|no|is)?\W*$",
        r"(?i)(?:part|order|invoice|model|isbn)\W*(?:number|no)?\W*$"),
    "iban": Kind(
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        r"^[A-Z]{2}[0-9]{2}(?: ?[0-9]{4}| ?[A-Z]{4}){3,}",
        r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)", r"0{10}",
        r"(?i)(?:iban|account|konto|compte|cuenta)\W*$", r"(?i)(?:serial|part|order|key)\W*$"),
    "local_phone": Kind(
        r"(?<![0-9+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        r"^\(?[2-9][0-9]{2}\)?[ .-]?[2-9][0-9]{2}[ .-][0-9]{4}$",
        r"^\(?(?:800|888|877|212|213|312|415|617|646|202)", r"555[ .-]01[0-9]{2}$|123[ .-]4567$",
        r"(?i)(?:call|phone|tel|mobile|cell|fax|contact|whatsapp)\W*(?:me|us|number|no|is|at|on)?\W*$",
        r"(?i)(?:isbn|order|invoice|serial|version|case)\W*(?:number|no)?\W*$"),
    "person": Kind(
        rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{FIRST_NAMES}) {NAME}|(?={NAME} \p{{Lu}})(?<=(?<!\p{{L}})(?i:{NAME_CUES})[^\p{{L}}0-9]{{1,6}}){NAME} {NAME})(?!\p{{L}})",
        r"^\p{Lu}[\p{L}'’-]{2,} \p{Lu}[\p{L}'’-]{2,20}$",
        rf"^(?:{FIRST_NAMES}) | (?:Smith|Johnson|Williams|Brown|Jones|Garcia|Miller|Davis|Martin|Schmidt|Müller|Lopez|Dubois|Bernard)$",
        r" (?:Street|Avenue|University|County|River|Island|Company|Day|Manager|Service|Support|Team|Madam|Department|Office)$",
        rf"(?i)(?<!\p{{L}})(?:{NAME_CUES})[^\p{{L}}0-9]*$",
        r"(?i)(?:saint|st|fort|port|lake|mount)\W*$"),
}
LABELERS = ("by_shape", "by_gazetteer", "by_context")
#: Text before a span that the context labeler reads.
CONTEXT = 40
ROUNDS = 50


def _matches(text: Column, pattern: str) -> Column:
    """All matches with ``start``, ``end`` (code points) and ``text``, and the
    text ``before`` up to the last match: what lies between matches gives the
    positions."""
    def placed(found: Column, between: Column) -> Column:
        steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(
            F.length(a).alias("gap"), F.length(b).alias("own")))
        ends = F.aggregate(
            steps, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends")),
            lambda done, step: let(done["at"] + step["gap"] + step["own"], lambda at: F.struct(
                at.alias("at"), F.array_append(done["ends"], at).alias("ends"))))["ends"]
        return let(ends, lambda ends: F.transform(found, lambda own, i: F.struct(
            (F.get(ends, i) - F.length(own)).alias("start"), F.get(ends, i).alias("end"), own.alias("text"),
            F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"))))

    none = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(
        let(F.split(text, pattern, -1), lambda between: placed(found, between))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    """Whether a match of a base pattern counts."""
    if kind == "ip":
        return text.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return let(_digits(text), lambda own: F.length(own).between(13, 19) & F.call_function("luhn_check", own))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans ``kind, start, end`` of the base kinds, by kind and start."""
    def of(kind: str, pattern: str) -> Column:
        return F.transform(F.filter(_matches(text, pattern), lambda span: _valid(kind, span["text"])), lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))

    return F.concat(*[of(kind, pattern) for kind, pattern in BASE.items()])


def _vote(value: Column, for_it: str, against: str | None = None) -> Column:
    """1 for, -1 against, 0 if the labeler has no opinion."""
    otherwise = F.lit(-1) if against is None else F.when(value.rlike(against), F.lit(-1)).otherwise(F.lit(0))
    return F.when(value.rlike(for_it), F.lit(1)).otherwise(otherwise)


def proposed_spans(text: Column, base: Column) -> Column:
    """Proposed spans of the other kinds with the labelers' votes. Those that
    touch a base span are left to it."""
    def voted(name: str, kind: Kind):
        return lambda span: F.struct(
            F.lit(name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            _vote(span["text"], kind.shape).alias("by_shape"),
            F.when(span["text"].rlike(kind.sham), F.lit(-1)).otherwise(_vote(span["text"], kind.known, "^(?!)")).alias("by_gazetteer"),
            _vote(span["before"], kind.near, kind.against).alias("by_context"))

    def free(span: Column) -> Column:
        return ~F.exists(base, lambda other: (other["start"] < span["end"]) & (other["end"] > span["start"]))

    return F.filter(F.concat(*[F.transform(_matches(text, kind.proposal), voted(name, kind)) for name, kind in KINDS.items()]), free)


class Classifier(NamedTuple):
    """Weights of the final classifier by (feature, value); their sum decides."""

    weights: dict[tuple[str, object], float]

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.weights["bias", None])
        for (feature, value), weight in self.weights.items():
            if value is not None:
                score = score + F.when(span[feature] == F.lit(value), F.lit(weight)).otherwise(F.lit(0.0))
        return score > 0


def estimate(counts: list[Row]) -> list[float]:
    """For each combination of kind and votes, the probability that such a span
    is real.

    Labelers err independently. Each has a reliability, the share of its votes
    that are right, and kinds differ in how often a proposal is real. Rounds
    take turns in estimating both from the spans' probabilities and those from
    both. Labelers start as right in four votes of five and never fall under
    one in two, so that two that rarely vote together aren't taken for rivals.
    """
    reliable, share = dict.fromkeys(LABELERS, 0.8), defaultdict(lambda: 0.5)
    real: list[float] = []
    for _ in range(ROUNDS):
        real = []
        for row in counts:
            odds = math.log(share[row["kind"]] / (1 - share[row["kind"]]))
            odds += sum(row[name] * math.log(reliable[name] / (1 - reliable[name])) for name in LABELERS)
            real.append(1 / (1 + math.exp(-odds)))
        for name in LABELERS:
            votes = [(row["n"], p if row[name] > 0 else 1 - p) for row, p in zip(counts, real) if row[name]]
            right = (8 + sum(n * p for n, p in votes)) / (10 + sum(n for n, _ in votes))
            reliable[name] = min(max(right, 0.55), 0.99)
        for kind in {row["kind"] for row in counts}:
            own = [(row["n"], p) for row, p in zip(counts, real) if row["kind"] == kind]
            share[kind] = (5 + sum(n * p for n, p in own)) / (10 + sum(n for n, _ in own))
    return real


def train(counts: list[Row]) -> Classifier:
    """Fit the classifier to the estimates, by gradient descent over the
    combinations, each weighted by the logarithm of its number of spans."""
    weights = {("bias", None): 0.0} | {(name, vote): float(vote) for name in LABELERS for vote in (-1, 0, 1)}
    weights |= {("kind", kind): 0.0 for kind in KINDS}
    total = sum(math.log1p(row["n"]) for row in counts)
    real = estimate(counts)
    for _ in range(10 * ROUNDS):
        steps = defaultdict(float)
        for row, p in zip(counts, real):
            own = [("bias", None), ("kind", row["kind"]), *((name, row[name]) for name in LABELERS)]
            error = p - 1 / (1 + math.exp(-sum(weights[key] for key in own)))
            for key in own:
                steps[key] += error * math.log1p(row["n"]) / total
        for key, step in steps.items():
            weights[key] += step
    return Classifier(weights)


def _labeled(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, the carried columns, and ``found``: base and proposed spans."""
    found = let(base_spans(F.col("text")), lambda base: F.struct(
        base.alias("base"), proposed_spans(F.col("text"), base).alias("proposed")))
    return texts(docs, *carried).select("doc_id", *carried, F.inline(F.array(F.struct(found.alias("found"))))).select(
        "doc_id", *carried, "found.base", "found.proposed")


def _trained(labeled: DataFrame) -> Classifier:
    spans = labeled.select(F.inline("proposed"))
    return train(spans.groupBy("kind", *LABELERS).agg(F.count("*").alias("n")).orderBy("kind", *LABELERS).collect())


def _all_spans(classifier: Classifier) -> Column:
    added = F.transform(F.filter("proposed", classifier.accepts), lambda span: F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return F.concat("base", added)


def find(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans``: the base spans, and those with the accepted
    ones of other kinds after them. Each is ``kind, start, end``."""
    labeled = scratch(_labeled(docs), "labeled")
    return labeled.select("doc_id", "base", _all_spans(_trained(labeled)).alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as
    in ``[EMAIL]``. All other columns stay as they are."""
    whole = scratch(_labeled(docs.select("doc_id", "text", F.struct("*").alias("document")), "document"), "labeled")
    classifier = _trained(whole)
    text = F.col("document.text")

    def masked(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        done = F.aggregate(spans, start, lambda done, span: F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(F.struct(
                span["end"].alias("at"),
                F.array_append(done["parts"], F.concat(
                    F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))).alias("parts"))))
        return let(done, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))

    by_start = F.array_sort(F.transform(_all_spans(classifier), lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))))
    new = F.when(F.size(by_start) == 0, text).otherwise(let(by_start, masked))
    return whole.select(F.col("document").withField("text", new).alias("document")).select("document.*")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data in each document of the corpus."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(F.filter("base", _is(kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return find(read_table(spark, tables, "documents")).select(
        "doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == F.lit(kind)
