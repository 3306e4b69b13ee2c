"""Investigations: several related answers about one subject in one call.

Each investigation returns its sections as a dict of DataFrames; the
``flatten`` helper turns them into one frame of ``(section, item)`` with
``item`` the row as JSON, for callers that want a single result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators import correlate, search, stats


def investigate_ip(logs: DataFrame, ip: str, k: int = 10, limit: int = 200) -> dict[str, DataFrame]:
    """Profile, severity mix, most frequent actions and recent events of an IP."""
    return {
        "profile": stats.ip_profile(logs, ip),
        "severity": stats.ip_severity(logs, ip),
        "top_actions": stats.ip_top_actions(logs, ip, k),
        "recent_events": search.ip_events(logs, ip, limit),
    }


def investigate_package(components: DataFrame, scans: DataFrame, vulns: DataFrame,
                        logs: DataFrame, name: str, limit: int | None = None) -> dict[str, DataFrame]:
    """Where SBOMs list a package, findings that name it, events that mention
    it and its severity counts; ``limit`` caps each list."""
    return {
        "sbom_occurrences": correlate.package_sbom_occurrences(components, scans, name, limit),
        "vulnerabilities": correlate.package_vulnerabilities(vulns, scans, name, limit),
        "log_mentions": search.package_logs(logs, name, limit),
        "severity_counts": stats.package_severity(vulns, name),
    }


def investigate_vuln(vulns: DataFrame, scans: DataFrame, cloud: DataFrame, logs: DataFrame,
                     vuln_id: str, hours: int = 1, limit: int | None = None) -> dict[str, DataFrame]:
    """Scans that found a vulnerability, posture findings that name it, and
    events within ``hours`` of any of those scans, each once."""
    nearby = correlate.vuln_log_window(vulns, scans, logs, vuln_id, hours)
    return {
        "scan_hits": correlate.vuln_scan_hits(vulns, scans, vuln_id),
        "cloud_findings": search.vuln_cloud_findings(cloud, vuln_id, limit),
        "nearby_events": nearby.drop("scan_id", "started_at", "target").distinct(),
    }


def flatten(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections as ``(section, item)``, item the row as JSON."""
    frames = []
    for name, df in sections.items():
        item = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        frames.append(df.select(F.lit(name).alias("section"), item.alias("item")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
