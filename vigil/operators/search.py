"""Search and lookup over stored events and posture findings.

Filters on stored columns are pushed into the Parquet scan; substring
searches (case-insensitive wildcard match) cannot be pushed down, so callers
should pair them with a time bound, which prunes date partitions and row
groups. Capped lists use ``orderBy().limit()``: a per-task top-k and one
small merge, never a global sort of the matches.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import has
from vigil.functions.time import as_timestamp


def _newest(df: DataFrame, ts: str, limit: int | None) -> DataFrame:
    out = df.orderBy(F.desc_nulls_last(ts), F.asc("id"))
    return out.limit(limit) if limit is not None else out


def search_logs(logs: DataFrame, source: str = "", severity: str = "", actor: str = "",
                action: str = "", source_ip: str = "", start_time=None, end_time=None,
                keyword: str = "", limit: int | None = 100) -> DataFrame:
    """Events matching every non-empty argument, newest first.

    Equality on source, severity and source IP; case-insensitive wildcard
    containment on actor and action; inclusive time bounds; the keyword may
    occur in action, actor, target_resource or raw.
    """
    cond = F.lit(True)
    if source:
        cond = cond & (F.col("source") == source)
    if severity:
        cond = cond & (F.col("severity") == severity)
    if source_ip:
        cond = cond & (F.col("source_ip") == source_ip)
    if actor:
        cond = cond & has("actor", actor)
    if action:
        cond = cond & has("action", action)
    if start_time:
        cond = cond & (F.col("timestamp") >= as_timestamp(start_time))
    if end_time:
        cond = cond & (F.col("timestamp") <= as_timestamp(end_time))
    if keyword:
        cond = cond & (has("action", keyword) | has("actor", keyword)
                       | has("target_resource", keyword) | has("raw", keyword))
    return _newest(logs.filter(cond), "timestamp", limit)


SEARCH_LOGS_SQL = """
SELECT * FROM logs
WHERE severity = 'medium' AND action ILIKE '%ssh%'
  AND "timestamp" >= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  AND "timestamp" <= TIMESTAMPTZ '2024-02-01 23:59:59+00'
  AND (action ILIKE '%fail%' OR actor ILIKE '%fail%' OR target_resource ILIKE '%fail%'
       OR raw ILIKE '%fail%')
ORDER BY "timestamp" DESC, id ASC LIMIT 100
"""


def package_logs(logs: DataFrame, name: str, limit: int | None = 50) -> DataFrame:
    """Events naming a package in action, target_resource or raw (not actor)."""
    hit = has("action", name) | has("target_resource", name) | has("raw", name)
    return _newest(logs.filter(hit), "timestamp", limit).select(
        "id", "timestamp", "source", "severity", "actor", "action", "target_resource",
        "source_ip", "event_type")


PACKAGE_LOGS_SQL = """
SELECT id, "timestamp", source, severity, actor, action, target_resource, source_ip, event_type
FROM logs
WHERE action ILIKE '%corvane%' OR target_resource ILIKE '%corvane%' OR raw ILIKE '%corvane%'
ORDER BY "timestamp" DESC, id ASC LIMIT 50
"""


def ip_events(logs: DataFrame, ip: str, limit: int | None = 200) -> DataFrame:
    """The newest events of one exact source IP."""
    return _newest(logs.filter(F.col("source_ip") == ip), "timestamp", limit).select(
        "id", "timestamp", "source", "severity", "actor", "action", "target_resource",
        "event_type", "tags")


IP_EVENTS_SQL = """
SELECT id, "timestamp", source, severity, actor, action, target_resource, event_type, tags
FROM logs WHERE source_ip = '203.0.113.66' ORDER BY "timestamp" DESC, id ASC LIMIT 200
"""


def vuln_cloud_findings(cloud: DataFrame, vuln_id: str, limit: int | None = 50) -> DataFrame:
    """Posture findings whose check id contains a vulnerability or check id."""
    return _newest(cloud.filter(has("check_id", vuln_id)), "discovered_at", limit).select(
        "id", "check_id", "check_title", "severity", "service", "region", "resource_arn",
        "status", "discovered_at")


VULN_CLOUD_FINDINGS_SQL = """
SELECT id, check_id, check_title, severity, service, region, resource_arn, status, discovered_at
FROM cloud_findings WHERE check_id ILIKE '%CKV_AWS%'
ORDER BY discovered_at DESC, id ASC LIMIT 50
"""

STORED_TABLES = ["logs", "scan_results", "vulnerabilities", "sbom_components", "cloud_findings"]

def run_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str,
            limit: int | None = 100) -> DataFrame:
    """Run a caller's Spark SQL over the stored tables, capped at ``limit``.

    The tables are registered as temporary views under their names. The cap
    is skipped only when the statement's own plan ends in a limit. Meant for
    trusted callers: any statement the session allows will run.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    out = spark.sql(text.strip().rstrip(";"))
    own = out._jdf.queryExecution().analyzed().nodeName()
    if limit is not None and own != "GlobalLimit":
        out = out.limit(limit)
    return out
