"""Job entry points: read the tables under ``root`` and run one job.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) plus the job's parameters, whose defaults are the
standard settings of the job (for example a 90-day retention, or the 2,000-row
cap of the vulnerability report). Investigation jobs carry an example subject
as their default so they run unattended; pass your own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import (correlate, exposure, findings, normalize, policies, posture, reports, search,
                             stats, templates, timeline)
from vigil.plans import export, investigate, scans, store
from vigil.schemas import LOGS, RAW_LOGS
from vigil.session import scratch_path
from vigil.sources import logs as log_sources
from vigil.sources.tables import read_table
from vigil.streaming import jobs as streaming

# The as-of instant of the standard batch runs: the end of the stored quarter.
QUARTER_END = "2024-04-01 00:00:00"
# The as-of instant of the standard daily investigations.
FEB_FIRST = "2024-02-01 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------ log ingestion
def failing_login_ips_job(spark: SparkSession, root: str, as_of: str = QUARTER_END,
                          hours: int = 168) -> DataFrame:
    """Which source IPs and actors fail to authenticate: normalise the raw
    feed and count failed authentications in the week before ``as_of``."""
    events = normalize.ingest_logs(_t(spark, root, "raw_logs"), as_of).events
    return stats.failed_auth(events, as_of, hours)


def ingest_logs_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """Every accepted raw record as one normalised event."""
    return normalize.ingest_logs(_t(spark, root, "raw_logs"), as_of).events


def route_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """The format label of every non-blank raw record."""
    return normalize.route_logs(_t(spark, root, "raw_logs"))


def classify_cloudtrail_job(spark: SparkSession, root: str) -> DataFrame:
    """Severity, event type and tags of every CloudTrail object."""
    return normalize.classify_cloudtrail(_t(spark, root, "raw_logs"))


def normalize_cloudtrail_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """CloudTrail objects as events."""
    return normalize.normalize_cloudtrail(_t(spark, root, "raw_logs"), as_of)


def normalize_syslog_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """Syslog-routed records as events."""
    return normalize.normalize_syslog(_t(spark, root, "raw_logs"), as_of)


def ssh_auth_events_job(spark: SparkSession, root: str) -> DataFrame:
    """SSH login outcomes in syslog messages."""
    return normalize.ssh_auth_events(_t(spark, root, "raw_logs"))


def firewall_events_job(spark: SparkSession, root: str) -> DataFrame:
    """UFW verdicts in syslog messages."""
    return normalize.firewall_events(_t(spark, root, "raw_logs"))


def normalize_vpc_flow_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """VPC flow objects as network events."""
    return normalize.normalize_vpc_flow(_t(spark, root, "raw_logs"), as_of)


def normalize_generic_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """Generic application records as events."""
    return normalize.normalize_generic(_t(spark, root, "raw_logs"), as_of)


# ------------------------------------------------------- scanner report jobs
def _reports(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "scan_reports")


def cyclonedx_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of every CycloneDX SBOM report."""
    return findings.cyclonedx_components(_reports(spark, root))


def spdx_components_job(spark: SparkSession, root: str) -> DataFrame:
    """Packages of every SPDX SBOM report."""
    return findings.spdx_components(_reports(spark, root))


def grype_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every grype report."""
    return findings.grype_findings(_reports(spark, root))


def trivy_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every trivy report."""
    return findings.trivy_findings(_reports(spark, root))


def nuclei_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every nuclei run."""
    return findings.nuclei_findings(_reports(spark, root))


def checkov_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed checks of every checkov report."""
    return findings.checkov_findings(_reports(spark, root))


def zap_report_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of every ZAP JSON report."""
    return findings.zap_report_findings(_reports(spark, root))


def zap_alert_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of every ZAP API alert list."""
    return findings.zap_alert_findings(_reports(spark, root))


def zap_console_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert lines of every ZAP console output."""
    return findings.zap_console_findings(_reports(spark, root))


def prowler_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Posture findings of every prowler run."""
    return findings.prowler_findings(_reports(spark, root))


def scoutsuite_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Posture findings of every ScoutSuite report."""
    return findings.scoutsuite_findings(_reports(spark, root))


def append_in_parallel(spark: SparkSession, store_root: str, raw: DataFrame, as_of, writers: int = 4) -> None:
    """Normalise a raw feed and append it to a store with several writers at a
    time, each on its own share of the records."""
    share = F.pmod(F.xxhash64("origin", "payload", "received_at"), F.lit(writers))

    def write(own: int) -> None:
        store.write_logs(normalize.ingest_logs(raw.filter(share == own), as_of).events, store_root, as_of)

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(write, range(writers)))


def log_rollup_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """Daily event counts of the stored events and a new raw feed appended to
    them, as the store keeps them."""
    base = scratch_path(spark, "log-rollup")
    store.seed_table(_t(spark, root, "logs"), base, "logs")
    store.write_logs(normalize.ingest_logs(_t(spark, root, "raw_logs"), as_of).events, base, as_of)
    return store.read_rollup(spark, base)


# ------------------------------------------------------------- stored events
# Example subjects of the investigation jobs.
EXAMPLE_IP = "203.0.113.66"
EXAMPLE_PACKAGE = "corvane"


def log_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Event count and time range of the event store."""
    return stats.log_overview(_t(spark, root, "logs"))


def logs_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per source."""
    return stats.logs_by_source(_t(spark, root, "logs"))


def logs_by_source_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per source type."""
    return stats.logs_by_source_type(_t(spark, root, "logs"))


def logs_by_severity_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per severity."""
    return stats.logs_by_severity(_t(spark, root, "logs"))


def ip_profile_job(spark: SparkSession, root: str, ip: str = EXAMPLE_IP) -> DataFrame:
    """First and last sighting and event count of one source IP."""
    return stats.ip_profile(_t(spark, root, "logs"), ip)


def ip_severity_job(spark: SparkSession, root: str, ip: str = EXAMPLE_IP) -> DataFrame:
    """Severity mix of one source IP."""
    return stats.ip_severity(_t(spark, root, "logs"), ip)


def ip_top_actions_job(spark: SparkSession, root: str, ip: str = EXAMPLE_IP,
                       k: int = 10) -> DataFrame:
    """Most frequent actions of one source IP."""
    return stats.ip_top_actions(_t(spark, root, "logs"), ip, k)


def top_actors_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent actors."""
    return stats.top_actors(_t(spark, root, "logs"), k)


def top_actions_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent actions."""
    return stats.top_actions(_t(spark, root, "logs"), k)


def failed_auth_job(spark: SparkSession, root: str, as_of: str = FEB_FIRST,
                    hours: int = 24) -> DataFrame:
    """Failed authentications per source IP and actor in the last ``hours``."""
    return stats.failed_auth(_t(spark, root, "logs"), as_of, hours)


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored event and scan counts."""
    return stats.table_counts(_t(spark, root, "logs"), _t(spark, root, "scan_results"))


def log_stats_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Overview, source and severity counts, and top actors and actions."""
    return stats.log_stats(_t(spark, root, "logs"), k)


def all_ip_profiles_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """A profile of every source IP in one pass."""
    return stats.all_ip_profiles(_t(spark, root, "logs"), k)


def search_logs_job(spark: SparkSession, root: str, source: str = "", severity: str = "medium",
                    actor: str = "", action: str = "ssh", source_ip: str = "",
                    start_time: str = "2024-01-31 00:00:00",
                    end_time: str = "2024-02-01 23:59:59", keyword: str = "fail",
                    limit: int = 100) -> DataFrame:
    """Filtered event search, newest first."""
    return search.search_logs(_t(spark, root, "logs"), source, severity, actor, action,
                              source_ip, start_time, end_time, keyword, limit)


def package_logs_job(spark: SparkSession, root: str, name: str = EXAMPLE_PACKAGE,
                     limit: int = 50) -> DataFrame:
    """Events that mention a package."""
    return search.package_logs(_t(spark, root, "logs"), name, limit)


def ip_events_job(spark: SparkSession, root: str, ip: str = EXAMPLE_IP,
                  limit: int = 200) -> DataFrame:
    """Newest events of one source IP."""
    return search.ip_events(_t(spark, root, "logs"), ip, limit)


def vuln_cloud_findings_job(spark: SparkSession, root: str, vuln_id: str = "CKV_AWS",
                            limit: int = 50) -> DataFrame:
    """Posture findings naming a check id."""
    return search.vuln_cloud_findings(_t(spark, root, "cloud_findings"), vuln_id, limit)


def run_sql_job(spark: SparkSession, root: str,
                text: str = "SELECT source, severity, count(*) AS events FROM logs "
                            "GROUP BY source, severity ORDER BY events DESC, source, severity",
                limit: int = 100) -> DataFrame:
    """Ad hoc Spark SQL over the five stored tables, capped at ``limit`` rows."""
    tables = {name: _t(spark, root, name) for name in search.STORED_TABLES}
    return search.run_sql(spark, tables, text, limit)


# ---------------------------------------------------------- correlation jobs
def package_sbom_occurrences_job(spark: SparkSession, root: str, name: str = EXAMPLE_PACKAGE,
                                 limit: int = 50) -> DataFrame:
    """Where SBOMs list a package."""
    return correlate.package_sbom_occurrences(_t(spark, root, "sbom_components"),
                                              _t(spark, root, "scan_results"), name, limit)


def package_vulnerabilities_job(spark: SparkSession, root: str, name: str = EXAMPLE_PACKAGE,
                                limit: int = 50) -> DataFrame:
    """Findings that name a package."""
    return correlate.package_vulnerabilities(_t(spark, root, "vulnerabilities"),
                                             _t(spark, root, "scan_results"), name, limit)


def package_severity_job(spark: SparkSession, root: str, name: str = EXAMPLE_PACKAGE) -> DataFrame:
    """Severity counts of a package's findings."""
    return stats.package_severity(_t(spark, root, "vulnerabilities"), name)


def vuln_scan_hits_job(spark: SparkSession, root: str, vuln_id: str = "CVE-2021") -> DataFrame:
    """Every finding of a vulnerability id, with its scan."""
    return correlate.vuln_scan_hits(_t(spark, root, "vulnerabilities"),
                                    _t(spark, root, "scan_results"), vuln_id)


def critical_cve_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Critical findings ranked by distinct affected targets."""
    return correlate.critical_cve_spread(_t(spark, root, "vulnerabilities"),
                                         _t(spark, root, "scan_results"))


def approx_critical_cve_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Critical findings ranked by an estimate of distinct affected targets."""
    return correlate.approx_critical_cve_spread(_t(spark, root, "vulnerabilities"),
                                                _t(spark, root, "scan_results"))


def iac_cloud_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """IaC failures whose check id is also a live posture check."""
    return correlate.iac_cloud_overlap(_t(spark, root, "vulnerabilities"),
                                       _t(spark, root, "scan_results"),
                                       _t(spark, root, "cloud_findings"))


def component_vulnerabilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Targets carrying packages with known findings."""
    return correlate.component_vulnerabilities(_t(spark, root, "sbom_components"),
                                               _t(spark, root, "vulnerabilities"))


def vuln_log_window_job(spark: SparkSession, root: str, vuln_id: str = "CVE-2021-2",
                        hours: int = 1) -> DataFrame:
    """Events near the start of each scan that found a vulnerability."""
    return correlate.vuln_log_window(_t(spark, root, "vulnerabilities"),
                                     _t(spark, root, "scan_results"), _t(spark, root, "logs"),
                                     vuln_id, hours)


# --------------------------------------------------------------- report jobs
def report_vulnerabilities_job(spark: SparkSession, root: str, limit: int = 2000) -> DataFrame:
    """The vulnerability report section, unfiltered."""
    return reports.report_vulnerabilities(_t(spark, root, "vulnerabilities"),
                                          _t(spark, root, "scan_results"), limit=limit)


def top_cves_job(spark: SparkSession, root: str, date_from: str = reports.REPORT_FROM,
                 date_to: str = reports.REPORT_TO, k: int = 10) -> DataFrame:
    """Highest-CVSS findings of the report window."""
    return reports.top_cves(_t(spark, root, "vulnerabilities"), _t(spark, root, "scan_results"),
                            date_from, date_to, k)


def executive_severity_job(spark: SparkSession, root: str, date_from: str = reports.REPORT_FROM,
                           date_to: str = reports.REPORT_TO) -> DataFrame:
    """Findings per severity in the report window."""
    return reports.executive_severity(_t(spark, root, "vulnerabilities"),
                                      _t(spark, root, "scan_results"), date_from, date_to)


def scan_activity_job(spark: SparkSession, root: str, date_from: str = reports.REPORT_FROM,
                      date_to: str = reports.REPORT_TO) -> DataFrame:
    """Scan counts per type in the report window."""
    return reports.scan_activity(_t(spark, root, "scan_results"), date_from, date_to)


def risk_score_job(spark: SparkSession, root: str, date_from: str = reports.REPORT_FROM,
                   date_to: str = reports.REPORT_TO) -> DataFrame:
    """Risk score of the report window."""
    return reports.risk_score(_t(spark, root, "vulnerabilities"), _t(spark, root, "scan_results"),
                              date_from, date_to)


def scan_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Findings per severity of every stored scan."""
    return reports.scan_summary(_t(spark, root, "scan_results"), _t(spark, root, "vulnerabilities"))


def sbom_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Component count of every SBOM scan."""
    return reports.sbom_summary(_t(spark, root, "scan_results"), _t(spark, root, "sbom_components"))


def severity_gate_job(spark: SparkSession, root: str, fail_on: str = "high") -> DataFrame:
    """Release-gate verdict of every stored scan."""
    return reports.severity_gate(_t(spark, root, "scan_results"),
                                 _t(spark, root, "vulnerabilities"), fail_on)


def scan_history_job(spark: SparkSession, root: str, scan_type: str = "sca",
                     limit: int = 50) -> DataFrame:
    """Latest stored scans of one type."""
    return reports.scan_history(_t(spark, root, "scan_results"), scan_type, limit)


def vulnerability_history_job(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Latest stored findings."""
    return reports.vulnerability_history(_t(spark, root, "vulnerabilities"), limit)


def report_sbom_job(spark: SparkSession, root: str, date_from: str = reports.REPORT_FROM,
                    date_to: str = reports.REPORT_TO, limit: int = 5000) -> DataFrame:
    """The SBOM report section of the report window."""
    return reports.report_sbom(_t(spark, root, "sbom_components"), date_from, date_to, limit=limit)


def report_cloud_job(spark: SparkSession, root: str, date_from: str = reports.REPORT_FROM,
                     date_to: str = reports.REPORT_TO, limit: int = 2000) -> DataFrame:
    """The cloud posture report section of the report window."""
    return reports.report_cloud(_t(spark, root, "cloud_findings"), date_from, date_to, limit=limit)


def scan_target_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Scanned targets with kind and scan count."""
    return reports.scan_target_inventory(_t(spark, root, "scan_results"))


def timeline_job(spark: SparkSession, root: str, as_of: str = FEB_FIRST,
                 hours: int = 24) -> DataFrame:
    """Merged timeline of the last ``hours`` before ``as_of``."""
    return timeline.timeline(_t(spark, root, "logs"), _t(spark, root, "scan_results"),
                             _t(spark, root, "cloud_findings"), as_of, hours)


def audit_trail_job(spark: SparkSession, root: str, start: str = "2024-01-31 00:00:00",
                    end: str = FEB_FIRST) -> DataFrame:
    """Events and scans of an incident window."""
    return timeline.audit_trail(_t(spark, root, "logs"), _t(spark, root, "scan_results"),
                                start, end)


# ---------------------------------------------------------------- policy jobs
def apply_policies_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored findings that pass each current policy of their tool."""
    return policies.apply_policies(_t(spark, root, "policies"),
                                   _t(spark, root, "vulnerabilities"),
                                   _t(spark, root, "scan_results"))


def filter_findings_job(spark: SparkSession, root: str,
                        severities: tuple[str, ...] = ("critical", "high"),
                        only_fixed: bool = True, checks: tuple[str, ...] = (),
                        skip_checks: tuple[str, ...] = ("CKV_AWS_1", "CKV_K8S_8")) -> DataFrame:
    """Stored findings kept by a severity list, fix availability and check ids."""
    return policies.filter_findings(_t(spark, root, "vulnerabilities"), list(severities),
                                    only_fixed, list(checks), list(skip_checks))


def filter_cloud_findings_job(spark: SparkSession, root: str,
                              services: tuple[str, ...] = ("iam", "s3"),
                              regions: tuple[str, ...] = (),
                              compliance: tuple[str, ...] = ("cis",)) -> DataFrame:
    """Posture findings scoped to services, regions and frameworks."""
    return policies.filter_cloud_findings(_t(spark, root, "cloud_findings"), list(services),
                                          list(regions), list(compliance))


# ------------------------------------------------------- scan ingestion jobs
def ingest_scans_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan headers (status and severity summary) of every non-cloud run."""
    return scans.ingest_scans(_reports(spark, root)).headers


def _saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved with the run in a new folder, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Scanner runs whose report is missing or unreadable."""
    return _saved(scans.ingest_scans(_reports(spark, root)).rejects, "scan-rejects")


def build_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Per target, a verdict over the latest run of every scanner."""
    return posture.build_gate(scans.ingest_scans(_reports(spark, root)).headers)


def ingest_cloud_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Posture findings of all providers and tools, appended to the store."""
    base = scratch_path(spark, "cloud-store")
    found = scans.multi_cloud_findings(_reports(spark, root))
    store.write_cloud_findings(found, base, lineage=("scan_id",))
    return store.read_store(spark, base, "cloud_findings", lineage=("scan_id",)).select(*found.columns)


def cloud_report_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Prowler lines of unknown providers and unreadable ScoutSuite reports."""
    both = _reports(spark, root).unionByName(_t(spark, root, "posture_reports").select(*_reports(spark, root).columns))
    return _saved(scans.ingest_cloud_reports(both).rejects, "cloud-rejects")


def cloud_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per posture run, findings per severity with pass and fail counts."""
    return scans.cloud_summary(_reports(spark, root))


def ingest_syslog_messages_job(spark: SparkSession, root: str,
                               as_of: str = QUARTER_END) -> DataFrame:
    """Landed syslog datagrams (``udp:`` senders) as events of the store."""
    raw = _t(spark, root, "raw_logs")
    landed = raw.filter(F.col("origin").startswith("udp:"))
    lineage = ("origin", "received_at")
    result = normalize.ingest_logs(log_sources.read_syslog_messages(landed), as_of, keep=lineage)
    base = scratch_path(spark, "syslog-store")
    store.write_logs(result.events, base, as_of, lineage)
    return store.read_store(spark, base, "logs", lineage).select("origin", "received_at", "timestamp", "source", "source_type",
                                "severity", "event_type", "actor", "action", "target_resource",
                                "source_ip", "tags")


def upsert_policies_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the policy saves and write the current policy table."""
    out = scratch_path(spark, "policies") + "/current"
    store.write_policies(policies.upsert_policies(_t(spark, root, "policies")), out)
    return spark.read.parquet(out)


def ingest_log_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Records of the mixed feed that the ingest rejects, with the reason."""
    raw = _t(spark, root, "raw_logs")
    return _saved(normalize.reject_records(raw, ["record_key", "origin", "received_at"]), "log-rejects")


def ingest_log_summary_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """Events per source type and rejected records of one ingest."""
    return _saved(normalize.ingest_logs(_t(spark, root, "raw_logs"), as_of).summary, "log-summary")


# ------------------------------------------------- gates, changes, inventories
def severity_gate_never_job(spark: SparkSession, root: str) -> DataFrame:
    """The release gate that only failed scans fail."""
    return reports.severity_gate(_t(spark, root, "scan_results"), _t(spark, root, "vulnerabilities"), "never")


def finding_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """New, persisting and fixed findings of each scan."""
    return posture.finding_changes(_t(spark, root, "scan_results"), _t(spark, root, "vulnerabilities"))


def suspected_takeovers_job(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins right after repeated failures of the same actor."""
    return posture.suspected_takeovers(_t(spark, root, "logs"))


def finding_lifecycles_job(spark: SparkSession, root: str) -> DataFrame:
    """Every finding of a target from first sight to fix."""
    return exposure.finding_lifecycles(_t(spark, root, "scan_results"), _t(spark, root, "vulnerabilities"))


def dependency_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Packages that each inventory scan adds, removes or changes."""
    return exposure.dependency_changes(_t(spark, root, "scan_results"), _t(spark, root, "sbom_components"))


def unreported_vulnerabilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Vulnerable package versions in inventories that no scan of the target reports."""
    return exposure.unreported_vulnerabilities(_t(spark, root, "sbom_components"), _t(spark, root, "vulnerabilities"), _t(spark, root, "scan_results"))


def upgrade_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Package upgrades that resolve the findings of each target's latest scans."""
    ingest = scans.parse_scans(_t(spark, root, "scan_reports").filter(F.col("tool").isin("grype", "trivy")))
    return exposure.upgrade_plan(ingest.headers, ingest.findings)


def cloud_account_risk_job(spark: SparkSession, root: str, as_of: str = QUARTER_END) -> DataFrame:
    """Failing posture checks and sensitive activity of each cloud account."""
    runs = _t(spark, root, "posture_reports").unionByName(_t(spark, root, "scan_reports")).filter(F.col("tool").isin("prowler", "scoutsuite"))
    ingest, logs = scans.ingest_cloud_reports(runs), normalize.ingest_logs(_t(spark, root, "raw_logs"), as_of)
    return exposure.cloud_account_risk(runs, ingest.findings, ingest.rejects, logs.events)


def unfamiliar_logins_job(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins from an address new to the actor."""
    return posture.unfamiliar_logins(_t(spark, root, "logs"))


def compliance_posture_job(spark: SparkSession, root: str) -> DataFrame:
    """Passing and failing posture findings per provider and framework."""
    return posture.compliance_posture(_t(spark, root, "cloud_findings"))


def license_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Licenses of the stored software inventory."""
    return posture.license_inventory(_t(spark, root, "sbom_components"))


def failed_auth_sliding_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed authentications of the last 24 hours, for every hour."""
    return streaming.failed_auth_windows(_t(spark, root, "logs"), "24 hours", "1 hour")


# --------------------------------------------------------------- export jobs
def _export(spark: SparkSession, root: str, kind: str) -> DataFrame:
    tables = {name: _t(spark, root, name) for name in
              ("vulnerabilities", "scan_results", "sbom_components", "cloud_findings")}
    return export.export_report(spark, kind, tables, scratch_path(spark, f"report-{kind}"))


def _export_section(spark: SparkSession, section: DataFrame, name: str,
                    columns: list[str]) -> DataFrame:
    path = scratch_path(spark, f"report-{name}") + "/" + name
    export.write_section(section, path)
    return export.read_section(spark, path, columns)


def export_vulnerability_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The vulnerability section written as CSV; returns the written rows."""
    section = export.vulnerability_section(_t(spark, root, "vulnerabilities"),
                                           _t(spark, root, "scan_results"))
    return _export_section(spark, section, "vulnerabilities", export.VULNERABILITY_COLUMNS)


def export_sbom_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The SBOM section written as CSV; returns the written rows."""
    section = export.sbom_section(_t(spark, root, "sbom_components"))
    return _export_section(spark, section, "sbom", export.SBOM_COLUMNS)


def export_cloud_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The cloud section written as CSV; returns the written rows."""
    section = export.cloud_section(_t(spark, root, "cloud_findings"))
    return _export_section(spark, section, "cloud", export.CLOUD_COLUMNS)


def export_executive_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The executive sections written as CSV; one row per section."""
    return _export(spark, root, "executive")


def export_full_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every report section written as CSV; one row per section."""
    return _export(spark, root, "full")


def export_report_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """The sections that a full export wrote, with their row counts."""
    return _export(spark, root, "full").select("section", F.col("rows").alias("row_count"))


# ------------------------------------------------------------ streaming jobs
def stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Run continuous ingestion over the raw feed until it is consumed, then
    read the stream's output."""
    base = scratch_path(spark, "stream-ingest")
    raw = streaming.read_table_stream(spark, root, "raw_logs.parquet", RAW_LOGS, max_bytes=1 << 30)
    q1, q2 = streaming.stream_ingest(raw, f"{base}/events", f"{base}/rejects",
                                     f"{base}/checkpoint", available_now=True)
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(f"{base}/events")


def stream_log_counts_job(spark: SparkSession, root: str, files: str = "logs.parquet") -> DataFrame:
    """Running counts per source and severity after all ``files`` streamed in."""
    base = scratch_path(spark, "stream-counts")
    logs = streaming.read_table_stream(spark, root, files, LOGS)
    streaming.stream_log_counts(logs, f"{base}/snapshot", f"{base}/checkpoint",
                                available_now=True).awaitTermination()
    return streaming.read_latest_snapshot(spark, f"{base}/snapshot")


def stream_failed_auth_job(spark: SparkSession, root: str, files: str = "logs.parquet",
                           window: str = "24 hours", delay: str = "30 days") -> DataFrame:
    """Daily failed-authentication windows after all ``files`` streamed in.
    Events later than ``delay`` are dropped; the default outlasts the longest
    delivery."""
    base = scratch_path(spark, "stream-auth")
    logs = streaming.read_table_stream(spark, root, files, LOGS)
    streaming.stream_failed_auth(logs, f"{base}/windows", f"{base}/checkpoint", window,
                                 None, delay, available_now=True).awaitTermination()
    return streaming.read_updated_windows(spark, f"{base}/windows")


# --------------------------------------------------------- investigation jobs
def investigate_ip_job(spark: SparkSession, root: str, ip: str = EXAMPLE_IP) -> DataFrame:
    """Profile, severity mix, top actions and recent events of an IP."""
    return investigate.flatten(investigate.investigate_ip(_t(spark, root, "logs"), ip))


def investigate_package_job(spark: SparkSession, root: str,
                            name: str = EXAMPLE_PACKAGE) -> DataFrame:
    """SBOM listings, findings, log mentions and severity counts of a package."""
    return investigate.flatten(investigate.investigate_package(
        _t(spark, root, "sbom_components"), _t(spark, root, "scan_results"),
        _t(spark, root, "vulnerabilities"), _t(spark, root, "logs"), name))


def investigate_vuln_job(spark: SparkSession, root: str, vuln_id: str = "CVE-2021-2") -> DataFrame:
    """Scans, posture findings and nearby events of a vulnerability."""
    return investigate.flatten(investigate.investigate_vuln(
        _t(spark, root, "vulnerabilities"), _t(spark, root, "scan_results"),
        _t(spark, root, "cloud_findings"), _t(spark, root, "logs"), vuln_id))


def log_template_mining_job(spark: SparkSession, root: str) -> DataFrame:
    """Recurring message templates of the stored events with their counts."""
    return templates.log_template_mining(_t(spark, root, "logs"))
