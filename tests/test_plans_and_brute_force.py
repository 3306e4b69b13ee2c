"""Plan shape (no Python evaluation, no nested-loop join, pushed filters,
pruned columns) and brute-force checks for jobs that SQL does not state."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from vigil import jobs
from vigil.operators import  policies, stats, templates
from vigil.plans import investigate
from vigil.sources.tables import read_table

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.failing_login_ips_job, jobs.ingest_logs_job, jobs.ingest_scans_job,
    jobs.ingest_cloud_reports_job, jobs.all_ip_profiles_job, jobs.log_stats_job,
    jobs.vuln_log_window_job, jobs.component_vulnerabilities_job, jobs.apply_policies_job,
    jobs.log_template_mining_job, jobs.checkov_findings_job, jobs.zap_report_findings_job])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_range_join_is_bucketed_not_nested_loop(spark, sf0001):
    text = plan(jobs.vuln_log_window_job(spark, sf0001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_flagship_parses_each_payload_once(spark, sf0001):
    text = plan(jobs.failing_login_ips_job(spark, sf0001))
    assert text.count("from_json") <= 2
    assert len(text) < 200_000


def test_filters_pushed_and_columns_pruned(spark, sf0001):
    text = plan(jobs.failed_auth_job(spark, sf0001))
    pushed = text[text.find("PushedFilters"):]
    assert "EqualTo(event_type,authentication)" in pushed and "IsNotNull(timestamp)" in pushed
    overview = plan(jobs.log_overview_job(spark, sf0001))
    assert "ReadSchema: struct<timestamp:timestamp>" in overview


def _pdf(spark, root, name):
    return read_table(spark, root, name).toPandas()


@pytest.mark.parametrize("broadcast_rows", [100_000, 2])
@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_apply_policies_equals_brute_force(spark, data_dir, table, broadcast_rows, monkeypatch):
    monkeypatch.setattr(policies, "BROADCAST_POLICY_ROWS", broadcast_rows)
    root = f"{data_dir}/{table}"
    pol, vulns, scans = (_pdf(spark, root, n) for n in ("policies", "vulnerabilities", "scan_results"))
    pol = pol.sort_values("updated_at").groupby(["tool", "name"], as_index=False).last()
    found = vulns.merge(scans[["id", "tool"]].rename(columns={"id": "scan_id"}), on="scan_id")
    want = set()

    def listed(x, lst):
        return lst is None or len(lst) == 0 or x in list(lst)

    for p in pol.itertuples():
        for f in found[found["tool"] == p.tool].itertuples():
            fixed = (not p.only_fixed) or (isinstance(f.fixed_version, str) and f.fixed_version != "")
            skipped = p.skip_checks is not None and f.vuln_id in list(p.skip_checks)
            if (listed(f.severity, p.severities) and fixed and listed(f.vuln_id, p.checks)
                    and not skipped):
                want.add((p.tool, p.name, f.id))
    got = policies.apply_policies(read_table(spark, root, "policies"),
                                  read_table(spark, root, "vulnerabilities"),
                                  read_table(spark, root, "scan_results"))
    rows = [(r["tool"], r["policy_name"], r["id"]) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_upsert_policies_latest_wins_and_is_idempotent(spark, odd):
    saves = read_table(spark, odd, "policies")
    once = policies.upsert_policies(saves)
    twice = policies.upsert_policies(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    pdf = saves.toPandas()
    latest = pdf.groupby(["tool", "name"])["updated_at"].max()
    got = {(r["tool"], r["name"]): r["updated_at"] for r in once.collect()}
    assert got.keys() == set(latest.index)
    assert all(pd.Timestamp(got[k]) == pd.Timestamp(v).tz_localize(None) for k, v in latest.items())


def test_template_mining_covers_every_event(spark, sf001):
    logs = read_table(spark, sf001, "logs")
    mined = templates.log_template_mining(logs)
    assert mined.agg(F.sum("events")).first()[0] == logs.count()
    assert mined.filter(F.col("template").rlike(r"\b\d+\b")).count() == 0
    assert mined.count() < logs.count()


def test_investigations_return_all_sections(spark, sf001):
    logs = read_table(spark, sf001, "logs")
    ip = investigate.flatten(investigate.investigate_ip(logs, "203.0.113.66"))
    sections = {r["section"] for r in ip.select("section").distinct().collect()}
    assert sections == {"profile", "severity", "top_actions", "recent_events"}
    profile = stats.ip_profile(logs, "203.0.113.66").first()
    assert profile["total_events"] > 0


def test_all_ip_variants_equal_per_ip_runs(spark, sf001):
    logs = read_table(spark, sf001, "logs")
    ip = "203.0.113.66"
    every = {r["source_ip"]: r for r in stats.ip_profile(logs, None).collect()}
    one = stats.ip_profile(logs, ip).first()
    assert every[ip]["total_events"] == one["total_events"]
    assert every[ip]["first_seen"] == one["first_seen"]
    sev_all = {r["severity"]: r["count"]
               for r in stats.ip_severity(logs, None).filter(F.col("source_ip") == ip).collect()}
    assert sev_all == {r["severity"]: r["count"] for r in stats.ip_severity(logs, ip).collect()}
    top_all = stats.ip_top_actions(logs, None, 10).filter(F.col("source_ip") == ip)
    assert sorted((r["action"], r["count"]) for r in top_all.collect()) == sorted(
        (r["action"], r["count"]) for r in stats.ip_top_actions(logs, ip, 10).collect())


@pytest.mark.parametrize("job", [jobs.failing_login_ips_job, jobs.normalize_syslog_job,
                                 jobs.top_cves_job, jobs.export_vulnerability_report_job])
def test_results_do_not_depend_on_session_time_zone(spark, sf0001, job):
    def run():
        rows = job(spark, sf0001).collect()
        return sorted((tuple(r[c] if not hasattr(r[c], "timestamp") else r[c].timestamp()
                             for c in r.__fields__) for r in rows), key=repr)
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_run_sql_caps_rows_unless_statement_limits(spark, sf001):
    from vigil.operators import search
    tables = {n: read_table(spark, sf001, n) for n in search.STORED_TABLES}
    capped = search.run_sql(spark, tables, "SELECT id FROM logs", limit=100)
    assert capped.count() == 100
    own = search.run_sql(spark, tables, "SELECT id FROM logs ORDER BY id LIMIT 250;", limit=100)
    assert own.count() == 250
    word = search.run_sql(spark, tables, "SELECT 'limit' AS w, id FROM logs", limit=100)
    assert word.count() == 100


def test_log_stats_equals_separate_queries(spark, sf001):
    logs = read_table(spark, sf001, "logs")
    got = {}
    for r in stats.log_stats(logs, 10).collect():
        got.setdefault(r["section"], {})[r["key"]] = r["count"]
    assert got["overview"] == {None: logs.count()}
    assert got["source"] == {r["source"]: r["count"] for r in stats.logs_by_source(logs).collect()}
    assert got["severity"] == {r["severity"]: r["count"]
                               for r in stats.logs_by_severity(logs).collect()}
    assert got["actor"] == {r["actor"]: r["count"] for r in stats.top_actors(logs, 10).collect()}
    assert got["action"] == {r["action"]: r["count"] for r in stats.top_actions(logs, 10).collect()}
