"""Merged timelines of events, scans and posture findings.

Each branch is reduced on its own (a per-branch top-k for the timeline) and
only then united by column name, so the caps apply before the union exactly
as the investigation view expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.time import as_timestamp

def _capped(df: DataFrame, ts: str, cutoff, cap: int | None) -> DataFrame:
    out = df.filter(F.col(ts) >= cutoff).orderBy(F.desc_nulls_last(ts), F.asc("id"))
    return out.limit(cap) if cap is not None else out


def timeline(logs: DataFrame, scans: DataFrame, cloud: DataFrame, as_of, hours: int = 24,
             caps: tuple[int | None, int | None, int | None] = (300, 100, 100)) -> DataFrame:
    """The newest events, scans and cloud findings since ``as_of`` minus
    ``hours`` (no upper bound), capped per branch, newest first."""
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    e = F.lit("")
    log_rows = _capped(logs, "timestamp", cutoff, caps[0]).select(
        F.lit("log").alias("kind"), "id", F.col("timestamp").alias("ts"), "severity",
        F.col("source").alias("detail"), "actor", "action", "source_ip",
        F.col("target_resource").alias("target"), F.col("event_type").alias("type"))
    scan_rows = _capped(scans, "started_at", cutoff, caps[1]).select(
        F.lit("scan").alias("kind"), "id", F.col("started_at").alias("ts"),
        F.col("status").alias("severity"), F.col("tool").alias("detail"), e.alias("actor"),
        F.col("scan_type").alias("action"), e.alias("source_ip"), "target",
        F.col("scan_type").alias("type"))
    cloud_rows = _capped(cloud, "discovered_at", cutoff, caps[2]).select(
        F.lit("cloud_finding").alias("kind"), "id", F.col("discovered_at").alias("ts"),
        "severity", F.col("check_title").alias("detail"), e.alias("actor"),
        F.col("check_id").alias("action"), e.alias("source_ip"),
        F.col("resource_arn").alias("target"), F.col("service").alias("type"))
    return (log_rows.unionByName(scan_rows).unionByName(cloud_rows)
            .orderBy(F.desc_nulls_last("ts"), "kind", "id"))


TIMELINE_SQL = """
(SELECT 'log' AS kind, id, "timestamp" AS ts, severity, source AS detail, actor, action,
        source_ip, target_resource AS target, event_type AS type
 FROM logs WHERE "timestamp" >= TIMESTAMPTZ '2024-01-31 00:00:00+00'
 ORDER BY "timestamp" DESC, id ASC LIMIT 300)
UNION ALL
(SELECT 'scan', id, started_at, status, tool, '', scan_type, '', target, scan_type
 FROM scan_results WHERE started_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00'
 ORDER BY started_at DESC, id ASC LIMIT 100)
UNION ALL
(SELECT 'cloud_finding', id, discovered_at, severity, check_title, '', check_id, '',
        resource_arn, service
 FROM cloud_findings WHERE discovered_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00'
 ORDER BY discovered_at DESC, id ASC LIMIT 100)
"""


def audit_trail(logs: DataFrame, scans: DataFrame, start, end) -> DataFrame:
    """Events and scans inside an inclusive incident window, oldest first."""
    lo, hi = as_timestamp(start), as_timestamp(end)
    e = F.lit("")
    log_rows = logs.filter(F.col("timestamp").between(lo, hi)).select(
        F.col("timestamp").alias("ts"), F.lit("log").alias("kind"), "id", "actor", "action",
        "source_ip", F.col("target_resource").alias("target"))
    scan_rows = scans.filter(F.col("started_at").between(lo, hi)).select(
        F.col("started_at").alias("ts"), F.lit("scan").alias("kind"), "id", e.alias("actor"),
        F.col("scan_type").alias("action"), e.alias("source_ip"), "target")
    return log_rows.unionByName(scan_rows).orderBy("ts", "kind", "id")


AUDIT_TRAIL_SQL = """
SELECT "timestamp" AS ts, 'log' AS kind, id, actor, action, source_ip, target_resource AS target
FROM logs WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-01-31 00:00:00+00'
                                AND TIMESTAMPTZ '2024-02-01 00:00:00+00'
UNION ALL
SELECT started_at, 'scan', id, '', scan_type, '', target
FROM scan_results WHERE started_at BETWEEN TIMESTAMPTZ '2024-01-31 00:00:00+00'
                                       AND TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""
