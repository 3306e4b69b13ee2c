"""Statistics over stored events: overview, counts, top-k and IP profiles.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key (one address can hold a tenth of all events) is reduced inside each
input task before the shuffle and never lands whole on one reducer. Top-k
results use ``orderBy().limit()``, which Spark plans as a per-partition
top-k followed by a final merge instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import as_timestamp

SEVERITIES = ["critical", "high", "medium", "low", "info"]
# Severities that make an authentication event count as a failure.
FAILED_AUTH_SEVERITIES = ["medium", "high", "critical"]


def _nonempty(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def log_overview(logs: DataFrame) -> DataFrame:
    """total_logs, earliest and latest event time; 0, null, null when empty."""
    return logs.agg(F.count(F.lit(1)).alias("total_logs"),
                    F.min("timestamp").alias("earliest"),
                    F.max("timestamp").alias("latest"))


LOG_OVERVIEW_SQL = """
SELECT count(*) AS total_logs, min("timestamp") AS earliest, max("timestamp") AS latest FROM logs
"""


def _count_by(logs: DataFrame, col: str) -> DataFrame:
    return (logs.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last(col)))


def logs_by_source(logs: DataFrame, by: str = "source") -> DataFrame:
    """Events per source (or per ``by`` column), largest first."""
    return _count_by(logs, by)


def logs_by_source_type(logs: DataFrame) -> DataFrame:
    """Events per source type, largest first."""
    return _count_by(logs, "source_type")


def logs_by_severity(logs: DataFrame) -> DataFrame:
    """Events per severity (null its own group), largest first."""
    return _count_by(logs, "severity")


LOGS_BY_SOURCE_SQL = "SELECT source, count(*) AS count FROM logs GROUP BY source"
LOGS_BY_SOURCE_TYPE_SQL = "SELECT source_type, count(*) AS count FROM logs GROUP BY source_type"
LOGS_BY_SEVERITY_SQL = "SELECT severity, count(*) AS count FROM logs GROUP BY severity"


def ip_profile(logs: DataFrame, ip: str | None) -> DataFrame:
    """first_seen, last_seen and total_events of one exact source IP; with
    ``ip`` None, one row per source IP in a single aggregation."""
    aggs = [F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("total_events")]
    if ip is None:
        return logs.groupBy("source_ip").agg(*aggs)
    return logs.filter(F.col("source_ip") == ip).agg(*aggs)


IP_PROFILE_SQL = """
SELECT min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS total_events
FROM logs WHERE source_ip = '203.0.113.66'
"""


def ip_severity(logs: DataFrame, ip: str | None) -> DataFrame:
    """Events of one source IP per severity, largest first; with ``ip`` None,
    per (source IP, severity) for every IP."""
    if ip is None:
        return (logs.groupBy("source_ip", "severity").agg(F.count(F.lit(1)).alias("count"))
                .orderBy(F.asc_nulls_last("source_ip"), F.desc("count"),
                         F.asc_nulls_last("severity")))
    return _count_by(logs.filter(F.col("source_ip") == ip), "severity")


IP_SEVERITY_SQL = """
SELECT severity, count(*) AS count FROM logs WHERE source_ip = '203.0.113.66' GROUP BY severity
"""


def _top(logs: DataFrame, col: str, k: int | None) -> DataFrame:
    out = (logs.filter(_nonempty(col)).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.desc("count"), F.asc(col)))
    return out.limit(k) if k is not None else out


def top_actors(logs: DataFrame, k: int | None = 10) -> DataFrame:
    """The most frequent non-empty actors."""
    return _top(logs, "actor", k)


def top_actions(logs: DataFrame, k: int | None = 10) -> DataFrame:
    """The most frequent non-empty actions."""
    return _top(logs, "action", k)


def ip_top_actions(logs: DataFrame, ip: str | None, k: int | None = 10) -> DataFrame:
    """The most frequent non-empty actions of one source IP; with ``ip`` None,
    the ``k`` most frequent of every IP, ranked per IP after a reduction to
    (IP, action) counts, so a busy IP never ships its events to one task."""
    if ip is None:
        counts = (logs.filter(_nonempty("action")).groupBy("source_ip", "action")
                  .agg(F.count(F.lit(1)).alias("count")))
        if k is None:
            return counts
        rank = F.row_number().over(Window.partitionBy("source_ip")
                                   .orderBy(F.desc("count"), F.asc("action")))
        return counts.withColumn("_r", rank).filter(F.col("_r") <= k).drop("_r")
    return _top(logs.filter(F.col("source_ip") == ip), "action", k)


TOP_ACTORS_SQL = """
SELECT actor, count(*) AS count FROM logs WHERE actor IS NOT NULL AND actor <> ''
GROUP BY actor ORDER BY count DESC, actor ASC LIMIT 10
"""
TOP_ACTIONS_SQL = """
SELECT action, count(*) AS count FROM logs WHERE action IS NOT NULL AND action <> ''
GROUP BY action ORDER BY count DESC, action ASC LIMIT 10
"""
IP_TOP_ACTIONS_SQL = """
SELECT action, count(*) AS count FROM logs
WHERE source_ip = '203.0.113.66' AND action IS NOT NULL AND action <> ''
GROUP BY action ORDER BY count DESC, action ASC LIMIT 10
"""


def failed_auth(logs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Failed-authentication counts per source IP and actor.

    Authentication events of medium, high or critical severity strictly after
    ``as_of`` minus ``hours`` (no upper bound) are counted per (source_ip,
    actor), repeats included, with the earliest attempt. Successful console
    logins count too, as they are high severity.
    """
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    hits = logs.filter((F.col("event_type") == "authentication")
                       & F.col("severity").isin(FAILED_AUTH_SEVERITIES)
                       & (F.col("timestamp") > cutoff))
    return (hits.groupBy("source_ip", "actor")
            .agg(F.count(F.lit(1)).alias("failed_auths"), F.min("timestamp").alias("first_attempt"))
            .orderBy(F.desc("failed_auths"), F.asc_nulls_last("source_ip"),
                     F.asc_nulls_last("actor")))


FAILED_AUTH_SQL = """
SELECT source_ip, actor, count(*) AS failed_auths, min("timestamp") AS first_attempt
FROM logs
WHERE event_type = 'authentication' AND severity IN ('medium', 'high', 'critical')
  AND "timestamp" > TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY source_ip, actor
"""


def table_counts(logs: DataFrame, scans: DataFrame) -> DataFrame:
    """log_count and scan_count in one row.

    Both sides are single-row global aggregates, placed side by side with a
    constant key so no cross product is planned.
    """
    a = logs.agg(F.count(F.lit(1)).alias("log_count")).withColumn("_k", F.lit(1))
    b = scans.agg(F.count(F.lit(1)).alias("scan_count")).withColumn("_k", F.lit(1))
    return a.join(b, "_k").select("log_count", "scan_count")


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM logs) AS log_count, (SELECT count(*) FROM scan_results) AS scan_count
"""


def package_severity(vulns: DataFrame, name: str) -> DataFrame:
    """Finding rows per severity for packages whose name contains ``name``."""
    from vigil.functions.text import has
    return _count_by(vulns.filter(has("package", name)), "severity")


PACKAGE_SEVERITY_SQL = """
SELECT severity, count(*) AS count FROM vulnerabilities
WHERE package ILIKE '%corvane%' GROUP BY severity
"""


def all_ip_profiles(logs: DataFrame, k: int = 10) -> DataFrame:
    """Profile every non-empty source IP in one pass.

    first_seen, last_seen, total_events, counts per severity and the ``k``
    most frequent non-empty actions joined with ','. Events are first reduced
    per (IP, action); the ranking window and the final aggregate then share
    one hash partitioning on the IP, so the job shuffles twice and the rows
    per IP at the window are only its distinct actions.
    """
    base = logs.filter(_nonempty("source_ip"))
    per_action = base.groupBy("source_ip", "action").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES],
    )
    valid = _nonempty("action")
    rank = F.row_number().over(
        Window.partitionBy("source_ip").orderBy(valid.desc(), F.desc("n"), F.asc("action")))
    ranked = per_action.withColumn("_rank", F.when(valid, rank))
    top = F.when(F.col("_rank") <= k, F.struct(F.col("_rank"), F.col("action")))
    out = ranked.groupBy("source_ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").alias("total_events"),
        *[F.sum(s).alias(s) for s in SEVERITIES],
        F.array_join(F.transform(F.array_sort(F.collect_list(top)), lambda x: x["action"]),
                     ",").alias("top_actions"),
    )
    return out.select("source_ip", "first_seen", "last_seen",
                      F.col("total_events").cast("bigint").alias("total_events"),
                      *[F.col(s).cast("bigint").alias(s) for s in SEVERITIES], "top_actions")


ALL_IP_PROFILES_SQL = """
WITH base AS (SELECT * FROM logs WHERE source_ip IS NOT NULL AND source_ip <> ''),
prof AS (
  SELECT source_ip, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
         count(*) AS total_events,
         count(*) FILTER (WHERE severity = 'critical') AS critical,
         count(*) FILTER (WHERE severity = 'high') AS high,
         count(*) FILTER (WHERE severity = 'medium') AS medium,
         count(*) FILTER (WHERE severity = 'low') AS low,
         count(*) FILTER (WHERE severity = 'info') AS info
  FROM base GROUP BY source_ip),
acts AS (
  SELECT source_ip, action, count(*) AS n FROM base
  WHERE action IS NOT NULL AND action <> '' GROUP BY source_ip, action),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_ip ORDER BY n DESC, action ASC) AS rk FROM acts),
tops AS (
  SELECT source_ip, string_agg(action, ',' ORDER BY rk) AS top_actions
  FROM ranked WHERE rk <= 10 GROUP BY source_ip)
SELECT p.*, coalesce(t.top_actions, '') AS top_actions
FROM prof p LEFT JOIN tops t USING (source_ip)
"""


def rollup_overview(rollup: DataFrame) -> DataFrame:
    """``log_overview`` from the daily counts of the store."""
    return rollup.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("total_logs"),
                      F.min("first_event").alias("earliest"), F.max("last_event").alias("latest"))


def rollup_counts(rollup: DataFrame, by: str) -> DataFrame:
    """Events per ``source``, ``source_type`` or ``severity``, largest first, from
    the daily counts of the store."""
    return rollup.groupBy(by).agg(F.sum("events").alias("count")).orderBy(F.desc("count"), F.asc_nulls_last(by))


def log_stats(logs: DataFrame, k: int = 10) -> DataFrame:
    """Overview, counts by source and severity, and top actors and actions.

    One scan and one aggregation: grouping sets expand each event into its
    five groupings on the map side, so the five answers share a single
    shuffle. Rows are ``(section, key, count, earliest, latest)``; sections
    are overview, source, severity, actor and action (the last two the ``k``
    most frequent non-empty values).
    """
    g = logs.select(
        "source", "severity",
        F.when(_nonempty("actor"), F.col("actor")).alias("actor"),
        F.when(_nonempty("action"), F.col("action")).alias("action"),
        "timestamp",
    ).groupingSets(
        [[], ["source"], ["severity"], ["actor"], ["action"]],
        "source", "severity", "actor", "action",
    ).agg(F.count(F.lit(1)).alias("count"), F.min("timestamp").alias("earliest"),
          F.max("timestamp").alias("latest"), F.grouping_id().alias("_gid"))
    # grouping_id bits, most significant first: source, severity, actor, action.
    section = (F.when(F.col("_gid") == 15, "overview").when(F.col("_gid") == 7, "source")
               .when(F.col("_gid") == 11, "severity").when(F.col("_gid") == 13, "actor")
               .otherwise("action"))
    key = F.coalesce(*[F.col(c) for c in ("source", "severity", "actor", "action")])
    rows = g.select(section.alias("section"), key.alias("key"), "count", "earliest", "latest")
    ranked = _top_per_section(rows, k)
    keep = (F.col("section").isin("overview", "source", "severity")
            | (F.col("key").isNotNull() & (F.col("_rk") <= k)))
    return (ranked.filter(keep).drop("_rk")
            .orderBy("section", F.desc("count"), F.asc_nulls_last("key")))


def _top_per_section(rows: DataFrame, k: int, buckets: int = 256) -> DataFrame:
    """Rank keys within each section, bounded per task.

    A section (all distinct actors, say) can be large, so keys are first
    ranked inside hash buckets and only each bucket's best ``k`` reach the
    per-section ranking: at most ``buckets * k`` rows per section.
    """
    order = [F.desc("count"), F.asc_nulls_last("key")]
    bucket = F.pmod(F.hash("key"), F.lit(buckets))
    whole = F.col("section").isin("overview", "source", "severity")
    rows = rows.filter(whole | F.col("key").isNotNull())
    local = rows.withColumn("_b", bucket).withColumn(
        "_lrk", F.row_number().over(Window.partitionBy("section", "_b").orderBy(*order)))
    small = local.filter((F.col("_lrk") <= k) | whole)
    # Sections that are kept whole need no rank, so their keys stay apart.
    return small.withColumn("_b", F.when(whole, F.col("_b"))).withColumn(
        "_rk", F.row_number().over(Window.partitionBy("section", "_b").orderBy(*order))
    ).drop("_b", "_lrk")
