"""Report sections, scan summaries and release gates over the stored tables.

Findings are dated by their scan: a left join keeps orphan findings (no
stored scan) until a date, target or scan-type filter asks for a scan
column. Per-scan summaries aggregate findings by ``scan_id`` first (partial
aggregation absorbs scans with very many findings) and then left-join the
small per-scan result to the scan headers, so every scan gets a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import has
from vigil.functions.time import as_timestamp

ALL_SEVERITIES = ["critical", "high", "medium", "low", "info", "unknown"]
# Rank of each severity for release gates; others rank 0.
SEVERITY_RANK = {"critical": 4, "high": 3, "medium": 2, "low": 1}

# The standard report window of the examples: February 2024, both ends inclusive.
REPORT_FROM = "2024-02-01"
REPORT_TO = "2024-03-01"


def _date_bounds(col: str, date_from, date_to):
    cond = F.lit(True)
    if date_from:
        cond = cond & (F.col(col) >= as_timestamp(date_from))
    if date_to:
        cond = cond & (F.col(col) <= as_timestamp(date_to))
    return cond


def findings_with_scans(vulns: DataFrame, scans: DataFrame) -> DataFrame:
    """Findings left-joined to their scan's target, type, start and tool."""
    side = scans.select(F.col("id").alias("_sid"), "target", "scan_type", "started_at",
                        F.col("tool").alias("scan_tool"), F.col("status").alias("scan_status"))
    return vulns.join(side, F.col("scan_id") == F.col("_sid"), "left")


def report_vulnerabilities(vulns: DataFrame, scans: DataFrame, date_from=None, date_to=None,
                           target: str = "", severity: list[str] | None = None,
                           scan_type: str = "", scan_ids: list[int] | None = None,
                           limit: int | None = 2000) -> DataFrame:
    """The vulnerability report section, highest CVSS first.

    Filters apply after the left join, so orphan findings stay only while no
    scan-side filter is set. Order: CVSS descending (nulls last), severity as
    text, finding id.
    """
    order = [F.desc_nulls_last("cvss_score"), F.asc_nulls_last("severity"), F.asc("id")]
    if limit is not None and not (date_from or date_to or target or scan_type):
        # Nothing about the scan decides: only the findings shown need theirs.
        own = [F.col("severity").isin(severity)] if severity else []
        own += [F.col("scan_id").isin(scan_ids)] if scan_ids else []
        for condition in own:
            vulns = vulns.filter(condition)
        vulns = vulns.orderBy(*order).limit(limit)
    df = findings_with_scans(vulns, scans).filter(_date_bounds("started_at", date_from, date_to))
    if target:
        df = df.filter(has("target", target))
    if severity:
        df = df.filter(F.col("severity").isin(severity))
    if scan_type:
        df = df.filter(F.col("scan_type") == scan_type)
    if scan_ids:
        df = df.filter(F.col("scan_id").isin(scan_ids))
    out = df.orderBy(*order).select(
        "id", "vuln_id", "severity", "cvss_score", "package", "installed_version",
        "fixed_version", "description", "target", "scan_type", "started_at")
    return out.limit(limit) if limit is not None else out


REPORT_VULNERABILITIES_SQL = """
SELECT v.id, v.vuln_id, v.severity, v.cvss_score, v.package, v.installed_version,
       v.fixed_version, v.description, s.target, s.scan_type, s.started_at
FROM vulnerabilities v LEFT JOIN scan_results s ON v.scan_id = s.id
ORDER BY v.cvss_score DESC NULLS LAST, v.severity ASC, v.id ASC LIMIT 2000
"""


def top_cves(vulns: DataFrame, scans: DataFrame, date_from=None, date_to=None,
             k: int | None = 10) -> DataFrame:
    """The findings with the highest CVSS scores in a date range."""
    df = findings_with_scans(vulns, scans).filter(_date_bounds("started_at", date_from, date_to))
    out = df.orderBy(F.desc_nulls_last("cvss_score"), F.asc("id")).select(
        "id", "vuln_id", "cvss_score", "severity", "package", "target")
    return out.limit(k) if k is not None else out


TOP_CVES_SQL = """
SELECT v.id, v.vuln_id, v.cvss_score, v.severity, v.package, s.target
FROM vulnerabilities v LEFT JOIN scan_results s ON v.scan_id = s.id
WHERE s.started_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND s.started_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
ORDER BY v.cvss_score DESC NULLS LAST, v.id ASC LIMIT 10
"""


def executive_severity(vulns: DataFrame, scans: DataFrame, date_from=None,
                       date_to=None) -> DataFrame:
    """Findings per severity for scans started in the range, largest first."""
    df = findings_with_scans(vulns, scans).filter(_date_bounds("started_at", date_from, date_to))
    return (df.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("severity")))


EXECUTIVE_SEVERITY_SQL = """
SELECT v.severity, count(*) AS count
FROM vulnerabilities v LEFT JOIN scan_results s ON v.scan_id = s.id
WHERE s.started_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND s.started_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
GROUP BY v.severity
"""


def scan_activity(scans: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Per scan type: total scans, completed scans and the latest start."""
    df = scans.filter(_date_bounds("started_at", date_from, date_to))
    return (df.groupBy("scan_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.max("started_at").alias("last_scan"))
        .orderBy(F.desc("total"), F.asc_nulls_last("scan_type")))


SCAN_ACTIVITY_SQL = """
SELECT scan_type, count(*) AS total, count(*) FILTER (WHERE status = 'completed') AS completed,
       max(started_at) AS last_scan
FROM scan_results
WHERE started_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND started_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
GROUP BY scan_type
"""


def risk_score(vulns: DataFrame, scans: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """total_vulns and a 0-100 score: (10 x critical + 3 x high) divided by
    max(total, 1), times 100, truncated, capped at 100."""
    df = findings_with_scans(vulns, scans).filter(_date_bounds("started_at", date_from, date_to))
    agg = df.agg(F.count(F.lit(1)).alias("total_vulns"),
                 F.count_if(F.col("severity") == "critical").alias("c"),
                 F.count_if(F.col("severity") == "high").alias("h"))
    raw = ((F.lit(10) * F.col("c") + F.lit(3) * F.col("h")).cast("double")
           / F.greatest(F.col("total_vulns"), F.lit(1)).cast("double")) * F.lit(100.0)
    return agg.select("total_vulns",
                      F.least(F.floor(raw), F.lit(100)).cast("bigint").alias("risk_score"))


RISK_SCORE_SQL = """
WITH f AS (
  SELECT v.severity FROM vulnerabilities v LEFT JOIN scan_results s ON v.scan_id = s.id
  WHERE s.started_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
    AND s.started_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00')
SELECT count(*) AS total_vulns,
       least(floor((10 * count(*) FILTER (WHERE severity = 'critical')
                    + 3 * count(*) FILTER (WHERE severity = 'high'))::DOUBLE
                   / greatest(count(*), 1)::DOUBLE * 100.0), 100)::BIGINT AS risk_score
FROM f
"""


def _severity_counts(vulns: DataFrame) -> DataFrame:
    return vulns.filter(F.col("scan_id").isNotNull()).groupBy("scan_id").agg(
        *[F.count_if(F.col("severity") == s).alias(s) for s in ALL_SEVERITIES],
        F.count(F.lit(1)).alias("total"))


def scan_summary(scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per stored scan, its findings per severity and in total (zeros when
    clean). Findings without a stored scan are ignored."""
    counts = _severity_counts(vulns)
    out = scans.select(F.col("id").alias("scan_id")).join(counts, "scan_id", "left")
    return out.select("scan_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ALL_SEVERITIES + ["total"]])


SCAN_SUMMARY_SQL = """
SELECT s.id AS scan_id,
       count(v.id) FILTER (WHERE v.severity = 'critical') AS critical,
       count(v.id) FILTER (WHERE v.severity = 'high') AS high,
       count(v.id) FILTER (WHERE v.severity = 'medium') AS medium,
       count(v.id) FILTER (WHERE v.severity = 'low') AS low,
       count(v.id) FILTER (WHERE v.severity = 'info') AS info,
       count(v.id) FILTER (WHERE v.severity = 'unknown') AS unknown,
       count(v.id) AS total
FROM scan_results s LEFT JOIN vulnerabilities v ON v.scan_id = s.id
GROUP BY s.id
"""


def sbom_summary(scans: DataFrame, components: DataFrame) -> DataFrame:
    """Per SBOM scan, the number of stored components (0 when none)."""
    counts = components.filter(F.col("scan_id").isNotNull()).groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("components"))
    base = scans.filter(F.col("scan_type") == "sbom").select(F.col("id").alias("scan_id"))
    return base.join(counts, "scan_id", "left").select(
        "scan_id", F.coalesce("components", F.lit(0)).cast("bigint").alias("components"))


SBOM_SUMMARY_SQL = """
SELECT s.id AS scan_id, count(c.id) AS components
FROM scan_results s LEFT JOIN sbom_components c ON c.scan_id = s.id
WHERE s.scan_type = 'sbom' GROUP BY s.id
"""


def severity_gate(scans: DataFrame, vulns: DataFrame, fail_on: str = "high") -> DataFrame:
    """Per scan, the findings at or above ``fail_on`` and a pass/fail verdict.

    Ranks: critical 4, high 3, medium 2, low 1, anything else 0. With
    ``fail_on`` ``never`` nothing blocks. A failed scan never passes; a
    running scan is judged on its findings so far.
    """
    if fail_on == "never":
        blocking = F.lit(False)
    elif fail_on not in SEVERITY_RANK:
        raise ValueError(f"fail_on is never or one of {', '.join(SEVERITY_RANK)}, not {fail_on!r}")
    else:
        threshold = SEVERITY_RANK[fail_on]
        rank = F.lit(0)
        for name, value in SEVERITY_RANK.items():
            rank = F.when(F.col("severity") == name, F.lit(value)).otherwise(rank)
        blocking = rank >= threshold
    counts = vulns.filter(F.col("scan_id").isNotNull()).groupBy("scan_id").agg(
        F.count_if(blocking).alias("blocking"))
    out = scans.select(F.col("id").alias("scan_id"), "status").join(counts, "scan_id", "left")
    n = F.coalesce(F.col("blocking"), F.lit(0)).cast("bigint")
    verdict = (F.when(F.col("status") == "failed", "fail").when(n > 0, "fail")
               .otherwise("pass"))
    return out.select("scan_id", "status", n.alias("blocking"), verdict.alias("verdict"))


SEVERITY_GATE_SQL = """
WITH b AS (SELECT scan_id, count(*) FILTER (WHERE severity IN ('critical', 'high')) AS blocking
           FROM vulnerabilities WHERE scan_id IS NOT NULL GROUP BY scan_id)
SELECT s.id AS scan_id, s.status, coalesce(b.blocking, 0) AS blocking,
       CASE WHEN s.status = 'failed' THEN 'fail'
            WHEN coalesce(b.blocking, 0) > 0 THEN 'fail' ELSE 'pass' END AS verdict
FROM scan_results s LEFT JOIN b ON b.scan_id = s.id
"""


def scan_history(scans: DataFrame, scan_type: str = "", limit: int | None = 50) -> DataFrame:
    """The latest stored scans, optionally of one scan type."""
    df = scans.filter(F.col("scan_type") == scan_type) if scan_type else scans
    out = df.orderBy(F.desc_nulls_last("started_at"), F.asc("id"))
    return out.limit(limit) if limit is not None else out


SCAN_HISTORY_SQL = """
SELECT * FROM scan_results WHERE scan_type = 'sca' ORDER BY started_at DESC, id ASC LIMIT 50
"""


def vulnerability_history(vulns: DataFrame, limit: int | None = 100) -> DataFrame:
    """The latest stored findings, orphans included."""
    out = vulns.orderBy(F.desc_nulls_last("discovered_at"), F.asc("id"))
    return out.limit(limit) if limit is not None else out


VULNERABILITY_HISTORY_SQL = """
SELECT * FROM vulnerabilities ORDER BY discovered_at DESC, id ASC LIMIT 100
"""


def report_sbom(components: DataFrame, date_from=None, date_to=None, target: str = "",
                scan_ids: list[int] | None = None, limit: int | None = 5000) -> DataFrame:
    """The SBOM report section, ordered by component name."""
    df = components.filter(_date_bounds("discovered_at", date_from, date_to))
    if target:
        df = df.filter(has("target", target))
    if scan_ids:
        df = df.filter(F.col("scan_id").isin(scan_ids))
    out = df.orderBy(F.asc_nulls_last("name"), F.asc("id")).select(
        "id", "name", "version", "type", "purl", "licenses", "target", "discovered_at")
    return out.limit(limit) if limit is not None else out


REPORT_SBOM_SQL = """
SELECT id, name, version, type, purl, licenses, target, discovered_at FROM sbom_components
WHERE discovered_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND discovered_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
ORDER BY name ASC, id ASC LIMIT 5000
"""


def report_cloud(cloud: DataFrame, date_from=None, date_to=None,
                 severity: list[str] | None = None, limit: int | None = 2000) -> DataFrame:
    """The cloud posture report section, by severity text then provider."""
    df = cloud.filter(_date_bounds("discovered_at", date_from, date_to))
    if severity:
        df = df.filter(F.col("severity").isin(severity))
    out = df.orderBy(F.asc_nulls_last("severity"), F.asc_nulls_last("provider"),
                     F.asc("id")).select(
        "id", "provider", "service", "check_id", "check_title", "severity", "resource_arn",
        "status", "description", "remediation", "discovered_at")
    return out.limit(limit) if limit is not None else out


REPORT_CLOUD_SQL = """
SELECT id, provider, service, check_id, check_title, severity, resource_arn, status,
       description, remediation, discovered_at
FROM cloud_findings
WHERE discovered_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
  AND discovered_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
ORDER BY severity ASC, provider ASC, id ASC LIMIT 2000
"""


def target_kind(target):
    """public_url, s3, git, local_path or container, by the first rule that holds."""
    t = F.coalesce(target, F.lit(""))
    return (F.when(t.startswith("http://") | t.startswith("https://"), "public_url")
            .when(t.startswith("s3://"), "s3")
            .when(t.startswith("git@") | t.startswith("git://")
                  | (t.contains("://") & t.endswith(".git")), "git")
            .when(t.startswith("/") | t.startswith("./") | t.startswith("../"), "local_path")
            .otherwise("container"))


def scan_target_inventory(scans: DataFrame) -> DataFrame:
    """Scanned targets with their kind and number of scans."""
    return (scans.groupBy("target").agg(F.count(F.lit(1)).alias("scans"))
            .select("target", target_kind(F.col("target")).alias("kind"), "scans")
            .orderBy(F.desc("scans"), F.asc_nulls_last("target")))


SCAN_TARGET_INVENTORY_SQL = """
SELECT target,
  CASE WHEN starts_with(target, 'http://') OR starts_with(target, 'https://') THEN 'public_url'
       WHEN starts_with(target, 's3://') THEN 's3'
       WHEN starts_with(target, 'git@') OR starts_with(target, 'git://')
            OR (contains(target, '://') AND ends_with(target, '.git')) THEN 'git'
       WHEN starts_with(target, '/') OR starts_with(target, './') OR starts_with(target, '../')
            THEN 'local_path'
       ELSE 'container' END AS kind,
  count(*) AS scans
FROM scan_results GROUP BY target
"""
