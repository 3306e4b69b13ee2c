"""Edge cases of the stored-table queries, on small rows built here (all
names, addresses and ids are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vigil.operators import reports, search, timeline
from vigil.schemas import CLOUD_FINDINGS, LOGS, SCAN_RESULTS, VULNERABILITIES

T = dt.datetime(2024, 2, 10, 12, 0)


def log(i, actor="", action="", raw=None, ts=T):
    return (i, ts, "app", "file", "info", "t", actor, action, "", "192.0.2.1", "", "", raw, [],
            ts)


def vuln(i, scan_id, severity, cvss=None):
    return (i, scan_id, f"CVE-2024-{i}", severity, "pkg", "1", "", "", cvss, "", T)


def scan(i, target="app", scan_type="sca"):
    return (i, scan_type, target, "grype", T, T, "completed", None, T)


def test_search_keeps_backslashes_literal_and_underscores_wild(spark):
    logs = spark.createDataFrame([log(1, actor="CORP\\ana"), log(2, actor="CORPXana"),
                                  log(3, action="axb"), log(4, action="ab")], LOGS)
    by_actor = search.search_logs(logs, actor="corp\\ana")
    assert [r["id"] for r in by_actor.collect()] == [1]
    by_keyword = search.search_logs(logs, keyword="a_b")
    assert sorted(r["id"] for r in by_keyword.collect()) == [3]
    nothing = search.search_logs(logs, keyword="zzz")
    assert nothing.count() == 0


def test_orphan_findings_stay_until_a_scan_filter(spark):
    vulns = spark.createDataFrame([vuln(1, 10, "high", 5.0), vuln(2, None, "low", 9.0),
                                   vuln(3, 99, "critical")], VULNERABILITIES)
    scans = spark.createDataFrame([scan(10, "web")], SCAN_RESULTS)
    unfiltered = reports.report_vulnerabilities(vulns, scans)
    assert [r["id"] for r in unfiltered.collect()] == [2, 1, 3]
    by_target = reports.report_vulnerabilities(vulns, scans, target="we")
    assert [r["id"] for r in by_target.collect()] == [1]
    by_severity = reports.report_vulnerabilities(vulns, scans, severity=["low", "critical"])
    assert sorted(r["id"] for r in by_severity.collect()) == [2, 3]


def test_risk_score_examples(spark):
    sev = ["critical"] * 2 + ["high"] * 3 + ["info"] * 95
    vulns = spark.createDataFrame([vuln(i, 10, s) for i, s in enumerate(sev)], VULNERABILITIES)
    scans = spark.createDataFrame([scan(10)], SCAN_RESULTS)
    row = reports.risk_score(vulns, scans).first()
    assert (row["total_vulns"], row["risk_score"]) == (100, 28)
    empty = reports.risk_score(vulns.limit(0), scans).first()
    assert (empty["total_vulns"], empty["risk_score"]) == (0, 0)
    heavy = spark.createDataFrame([vuln(i, 10, "critical") for i in range(5)], VULNERABILITIES)
    assert reports.risk_score(heavy, scans).first()["risk_score"] == 100


def test_timeline_caps_each_branch_before_the_union(spark):
    as_of = dt.datetime(2024, 2, 11)
    logs = spark.createDataFrame(
        [log(i, ts=as_of - dt.timedelta(minutes=i)) for i in range(400)], LOGS)
    scans = spark.createDataFrame([], SCAN_RESULTS)
    cloud = spark.createDataFrame([], CLOUD_FINDINGS)
    got = timeline.timeline(logs, scans, cloud, as_of, 24)
    rows = got.collect()
    assert len(rows) == 300
    assert [r["id"] for r in rows] == list(range(300))
    assert got.filter(F.col("kind") != "log").count() == 0


def test_severity_gate_thresholds(spark):
    vulns = spark.createDataFrame([vuln(1, 10, "medium"), vuln(2, 11, "high"),
                                   vuln(3, 12, "info")], VULNERABILITIES)
    scans = spark.createDataFrame([scan(10), scan(11), scan(12), scan(13)], SCAN_RESULTS)
    failed = scans.withColumn("status", F.when(F.col("id") == 13, "failed")
                              .otherwise(F.col("status")))
    high = {r["scan_id"]: (r["blocking"], r["verdict"])
            for r in reports.severity_gate(failed, vulns, "high").collect()}
    assert high == {10: (0, "pass"), 11: (1, "fail"), 12: (0, "pass"), 13: (0, "fail")}
    never = {r["scan_id"]: r["verdict"]
             for r in reports.severity_gate(failed, vulns, "never").collect()}
    assert never == {10: "pass", 11: "pass", 12: "pass", 13: "fail"}
