"""Syslog lines taken apart by their fields.

A BSD syslog line is a sequence of fields between white space: month, day, clock
time, host, then ``process[pid]: message``. Login messages and firewall verdicts
are fields too, at fixed places or with a name. So each line is split once, and
fields are compared, as an administrator would read it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, letters and digits are those of Unicode.
SPACE = r"(?U)\s+"
#: What each of the first three fields of a line looks like.
HEADER_FIELDS = {"month": r"(?U)^\w{3}$", "day": r"(?U)^\d{1,2}$", "clock": r"^(?U)\d{2}:\d{2}:\d{2}$"}


def _with(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def syslog_parts(line: Column) -> Column:
    """``month, day, clock, process, message`` of a line with a BSD header; null
    for any other."""

    def described(fields: Column) -> Column:
        rest = F.get(fields, F.lit(4))  # all after the host
        colon = F.locate(":", rest, 2)
        before = F.regexp_replace(F.substring(rest, F.lit(1), colon - 1), r"(?U)\s+$", "")
        message = F.regexp_replace(F.substring(rest, colon + 1, F.length(rest)), r"^(?U)\s+", "")
        good = (colon > 1) & ~before.rlike(SPACE) & (message != "") & ~message.rlike(r"\n.")
        for place, looks in enumerate(HEADER_FIELDS.values()):
            good &= F.get(fields, F.lit(place)).rlike(looks)
        return F.when(good, F.struct(
            *[F.get(fields, F.lit(place)).alias(name) for place, name in enumerate(HEADER_FIELDS)],
            F.regexp_replace(before, r"(?<=.)\[(?U)\d+\]$", "").alias("process"), message.alias("message")))

    # Most records of other formats don't even have the two colons of a time.
    return F.when(line.rlike(r"\d:\d"), _with(F.split(line, SPACE, 5), described))


def login_outcome(message: Column) -> Column:
    """``result, user, ip`` of ``Accepted|Failed <method> for <user> from <ip>
    port <number>`` anywhere in a message; else null."""
    fixed = {2: "for", 4: "from", 6: "port"}

    def found(fields: Column) -> Column:
        def at(i: Column) -> Column:
            matches = F.get(fields, i).rlike("(Accepted|Failed)$") & F.get(fields, i + 7).rlike(r"^(?U)\d")
            for place, word in fixed.items():
                matches &= F.get(fields, i + place) == word
            return matches

        first = F.get(F.filter(F.sequence(F.lit(0), F.size(fields)), at), F.lit(0))
        return F.when(first.isNotNull(), F.struct(
            F.when(F.get(fields, first).endswith("Failed"), "Failed").otherwise("Accepted").alias("result"),
            F.get(fields, first + 3).alias("user"), F.get(fields, first + 5).alias("ip")))

    return F.when(message.contains("Accepted") | message.contains("Failed"), _with(F.split(message, SPACE), found))


def firewall_verdict(message: Column) -> Column:
    """``verdict, source, destination, port`` of a ``[UFW <verdict>]`` message
    with the fields SRC and DST, side by side, then PROTO and a numeric DPT; else
    null."""

    def named(fields: Column, name: str, value: str = ".") -> Column:
        return F.transform(fields, lambda field: field.rlike(f"^{name}=(?U){value}"))

    def found(fields: Column) -> Column:
        verdict = F.substring_index(F.get(fields, F.lit(0)), "]", 1)
        source = F.array_position(F.zip_with(
            named(fields, "SRC"), F.slice(named(fields, "DST"), F.lit(2), F.size(fields)), lambda a, b: a & b), True)
        later = F.slice(fields, source + 2, F.size(fields))
        ports = F.filter(F.slice(later, F.greatest(F.array_position(named(later, "PROTO"), True), F.lit(1)), F.size(fields)),
                         lambda field: field.rlike(r"^DPT=(?U)\d"))
        good = F.get(fields, F.lit(0)).rlike(r"^(?U)\w+\]$") & (source > 0) & F.exists(named(later, "PROTO"), lambda x: x) & (F.size(ports) > 0)
        return F.when(good, F.struct(
            verdict.alias("verdict"), F.substring_index(F.element_at(fields, source.cast("int")), "=", -1).alias("source"),
            F.substring_index(F.element_at(fields, source.cast("int") + 1), "=", -1).alias("destination"),
            F.regexp_extract(F.element_at(ports, -1), r"(?U)\d+", 0).alias("port")))

    after = F.get(F.split(message, r"\[UFW(?U)\s+", 2), F.lit(1))
    return F.when(message.contains("[UFW"), _with(F.split(after, SPACE), found))
