"""Log template mining: group event messages into recurring templates.

The message of an event is the syslog message after its header, else the
``msg`` (or ``message``) field of the stored record, else the action. Its
template masks the variable parts (addresses, numbers, hex ids, quoted
values, paths, key=value values, account names) with placeholders, so messages that differ
only in those parts group together. This is a per-row rewrite with built-in
regular expressions followed by one aggregation with a map-side partial
step: a template shared by a third of all events is pre-counted in every
task and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.syslog import syslog_parts

# Masking rules, applied in order: (pattern, placeholder).
MASKS = [
    (r"\b[\w.+-]+@[\w-]+(\.[\w-]+)+\b", "<EMAIL>"),
    (r"\b(\d{1,3}\.){3}\d{1,3}(:\d+)?\b", "<IP>"),
    (r"\b[0-9a-fA-F]{2}(:[0-9a-fA-F]{2}){5}\b", "<MAC>"),
    (r"\b(https?|s3|git)://\S+", "<URL>"),
    (r"(?<![\w/])(/[\w.@-]+)+/?", "<PATH>"),
    (r"\b[0-9a-fA-F]*\d[0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*\b|\b[0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*\d[0-9a-fA-F]*\b", "<HEX>"),
    (r"\"[^\"]*\"|'[^']*'", "<STR>"),
    (r"(?<==)[^\s;,]+", "<VAL>"),
    (r"\b\d+(\.\d+)?\b", "<NUM>"),
    # Account names: what follows "user", and "for" or "by" without it.
    (r"(?i)(?<=\buser )(?!<)[^\s,;:()]+", "<USER>"),
    (r"(?i)(?<=\b(?:for|by) )(?!<|invalid user\b|user\b)[^\s,;:()]+", "<USER>"),
]


def event_message(raw: Column, action: Column) -> Column:
    """The free-text message of a stored event."""
    line = F.get_json_object(raw, "$.raw")
    return F.coalesce(syslog_parts(line)["message"], line, F.get_json_object(raw, "$.msg"),
                      F.get_json_object(raw, "$.message"), action, F.lit(""))


def template_of(message: Column) -> Column:
    """The message with its variable parts replaced by placeholders."""
    t = message
    for pattern, placeholder in MASKS:
        t = F.regexp_replace(t, pattern, placeholder)
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def log_template_mining(logs: DataFrame, min_count: int = 1) -> DataFrame:
    """Templates of stored event messages with their counts.

    One row per (source, template): events, distinct actions, first and last
    time, and one example message; most frequent first.
    """
    msgs = logs.select("source", "timestamp", "action",
                       event_message(F.col("raw"), F.col("action")).alias("message"))
    grouped = msgs.withColumn("template", template_of(F.col("message"))).groupBy(
        "source", "template").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min("message").alias("example"))
    return grouped.filter(F.col("events") >= min_count).orderBy(
        F.desc("events"), F.asc_nulls_last("source"), F.asc("template"))
