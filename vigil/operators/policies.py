"""Named per-tool finding policies and finding filters.

A policy row is one save of a tool's named settings (severities, only-fixed,
allowed checks, skipped checks); the latest save per exact (tool, name)
wins. Empty or null lists do not filter. The current policy set is small by
nature, so applying it broadcasts it, but only after its row count has been
checked against a bound. Above the bound, policies are filed under what they ask
for first (their checks, else their severities), and a finding meets only those
filed under its own id and severity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest current policy set that is broadcast to every task.
BROADCAST_POLICY_ROWS = 100_000

POLICY_COLUMNS = ["tool", "name", "updated_at", "severities", "only_fixed", "checks",
                  "skip_checks"]


def upsert_policies(saves: DataFrame) -> DataFrame:
    """One row per exact (tool, name): the save with the greatest updated_at.

    Idempotent: merging the output again changes nothing.
    """
    latest = saves.groupBy("tool", "name").agg(
        F.max_by(F.struct(*POLICY_COLUMNS), F.col("updated_at")).alias("p"))
    return latest.select(*[F.col("p")[c].alias(c) for c in POLICY_COLUMNS])


def _in_list(value: Column, lst: Column) -> Column:
    """``value`` is listed, or the list is empty or null (no filter)."""
    return (lst.isNull() | (F.size(lst) == 0)
            | F.coalesce(F.array_contains(lst, value), F.lit(False)))


def _not_skipped(value: Column, lst: Column) -> Column:
    return lst.isNull() | ~F.coalesce(F.array_contains(lst, value), F.lit(False))


def _fixed(only_fixed: Column) -> Column:
    return (~F.coalesce(only_fixed, F.lit(False))
            | (F.col("fixed_version").isNotNull() & (F.col("fixed_version") != "")))


def _entry(kind: str, value: Column, part: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"), part.alias("part"))


def _meet(found: DataFrame, current: DataFrame, parts: int) -> DataFrame:
    """Findings with the policies of their tool that may keep them, each once.

    Policies for a few severities, or for all, would share a handful of keys.
    They are dealt over ``parts``, and findings look into each of these.
    """
    part = F.pmod(F.xxhash64("name"), F.lit(parts)).cast("int")
    asks = lambda column: F.size(F.coalesce(column, F.array().cast("array<string>"))) > 0
    filed = (F.when(asks(F.col("checks")), F.transform(F.array_distinct("checks"), lambda one: _entry("check", one, F.lit(0))))
             .when(asks(F.col("severities")), F.transform(F.array_distinct("severities"), lambda one: _entry("severity", one, part)))
             .otherwise(F.array(_entry("all", F.lit(""), part))))
    every = F.sequence(F.lit(0), F.lit(parts - 1))
    sought = F.concat(F.array(_entry("check", F.col("vuln_id"), F.lit(0))), F.transform(every, lambda i: _entry("severity", F.col("severity"), i)),
                      F.transform(every, lambda i: _entry("all", F.lit(""), i)))
    return found.withColumn("_key", F.explode(sought)).join(
        current.withColumn("_filed", F.explode(filed)), (F.col("tool") == F.col("ptool")) & (F.col("_key") == F.col("_filed")))


def apply_policies(policies: DataFrame, vulns: DataFrame, scans: DataFrame) -> DataFrame:
    """Findings that pass each current policy of their scan's tool.

    One row per (policy, finding): tool, policy_name, finding id, vuln_id and
    severity.
    """
    current = upsert_policies(policies).withColumnRenamed("tool", "ptool")
    found = vulns.join(scans.select(F.col("id").alias("_sid"), F.col("tool")),
                       F.col("scan_id") == F.col("_sid"), "inner")
    count = current.count()
    if count <= BROADCAST_POLICY_ROWS:
        pairs = found.join(F.broadcast(current), F.col("tool") == F.col("ptool"), "inner")
    else:
        pairs = _meet(found, current, -(-count // BROADCAST_POLICY_ROWS))
    passes = (_in_list(F.col("severity"), F.col("severities")) & _fixed(F.col("only_fixed"))
              & _in_list(F.col("vuln_id"), F.col("checks"))
              & _not_skipped(F.col("vuln_id"), F.col("skip_checks")))
    return pairs.filter(passes).select("tool", F.col("name").alias("policy_name"), "id",
                                       "vuln_id", "severity")


def filter_findings(vulns: DataFrame, severities: list[str] | None = None,
                    only_fixed: bool = False, checks: list[str] | None = None,
                    skip_checks: list[str] | None = None) -> DataFrame:
    """Keep findings by severity list, fix availability and allowed or
    skipped ids; an empty list does not filter."""
    cond = F.lit(True)
    if severities:
        cond = cond & F.col("severity").isin(severities)
    if only_fixed:
        cond = cond & F.col("fixed_version").isNotNull() & (F.col("fixed_version") != "")
    if checks:
        cond = cond & F.col("vuln_id").isin(checks)
    if skip_checks:
        cond = cond & ~F.col("vuln_id").isin(skip_checks)
    return vulns.filter(cond)


FILTER_FINDINGS_SQL = """
SELECT * FROM vulnerabilities
WHERE severity IN ('critical', 'high') AND fixed_version IS NOT NULL AND fixed_version <> ''
  AND vuln_id NOT IN ('CKV_AWS_1', 'CKV_K8S_8')
"""


def filter_cloud_findings(cloud: DataFrame, services: list[str] | None = None,
                          regions: list[str] | None = None,
                          compliance: list[str] | None = None) -> DataFrame:
    """Scope posture findings to services, regions and compliance frameworks.

    A framework matches any compliance entry that starts with it, ignoring
    case (``cis`` selects ``CIS-1.5``); an empty list means all.
    """
    cond = F.lit(True)
    if services:
        cond = cond & F.col("service").isin(services)
    if regions:
        cond = cond & F.col("region").isin(regions)
    if compliance:
        wanted = [f.lower() for f in compliance]
        match = F.lit(False)
        for fw in wanted:
            match = match | F.coalesce(F.exists(
                F.col("compliance"), lambda c: F.startswith(F.lower(c), F.lit(fw))), F.lit(False))
        cond = cond & match
    return cloud.filter(cond)


FILTER_CLOUD_FINDINGS_SQL = """
SELECT * FROM cloud_findings
WHERE service IN ('iam', 's3')
  AND coalesce(len(list_filter(compliance, lambda c: starts_with(lower(c), 'cis'))) > 0, false)
"""
