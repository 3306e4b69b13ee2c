"""Golden cases for every scanner mapping, severity vocabulary and the
scan and cloud ingest summaries. Reports here are made up for the test."""

from __future__ import annotations

import json

from helpers import report_frame
from vigil.operators import findings as fx


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_cyclonedx_components_and_licences(spark):
    doc = {"components": [
        {"name": "a", "version": "1", "purl": "pkg:a", "licenses": [{"expression": "MIT"}, "BSD"]},
        {"SPDXID": "S1", "versionInfo": "2", "externalRefs": [{"referenceLocator": "pkg:b"}],
         "licenses": [{"license": {"id": "MIT"}}, {"license": {"name": "Custom"}}],
         "supplier": {"name": "Acme"}},
        {"supplier": "plain text"}],
        "packages": [{"name": "ignored"}]}
    got = rows(fx.cyclonedx_components(report_frame(spark, [(1, "syft", "", json.dumps(doc))])))
    assert [(r["name"], r["version"], r["type"], r["purl"], r["licenses"], r["supplier"])
            for r in got] == [
        ("a", "1", "library", "pkg:a", [""], ""),
        ("S1", "2", "library", "pkg:b", ["MIT", "Custom"], "Acme"),
        ("unknown", "", "library", "", [], "")]
    assert rows(fx.spdx_components(report_frame(spark, [(1, "syft", "", json.dumps(doc))]))) == []


def test_spdx_packages_and_unreadable(spark):
    doc = {"packages": [{"name": "p", "versionInfo": "3", "licenseConcluded": "MIT"}]}
    got = rows(fx.spdx_components(report_frame(spark, [(1, "syft", "", json.dumps(doc)),
                                                       (2, "syft", "", "{not json")])))
    assert [(r["scan_id"], r["name"], r["version"], r["licenses"]) for r in got] == [
        (1, "p", "3", [])]


def test_grype_mapping(spark):
    doc = {"matches": [
        {"vulnerability": {"id": "CVE-1", "severity": "HIGH", "description": "d" * 300,
                           "urls": ["u1", "u2", "u3", "u4"], "fix": {"versions": ["9.9"]},
                           "cvss": [{"version": "2"}, {"metrics": {"baseScore": 7.5}}],
                           "dataSource": "ds"},
         "artifact": {"name": "lib", "version": "1.0"}},
        {"vulnerability": {"id": "CVE-2", "severity": "Negligible", "fix": {"versions": []}},
         "artifact": {"name": "lib"}}]}
    got = rows(fx.grype_findings(report_frame(spark, [(1, "grype", "", json.dumps(doc))])))
    assert got[0]["severity"] == "unknown"
    assert (got[0]["fixed_version"], len(got[0]["description"]), got[0]["urls"],
            got[0]["cvss_score"], got[0]["data_source"]) == ("9.9", 200, ["u1", "u2", "u3"], 7.5, "ds")
    assert (got[1]["severity"], got[1]["fixed_version"], got[1]["cvss_score"],
            got[1]["installed_version"]) == ("info", "", None, "")


def test_trivy_first_vendor_in_document_order(spark):
    doc = {"Results": [{"Vulnerabilities": [
        {"VulnerabilityID": "CVE-3", "Severity": "high", "PkgName": "p",
         "CVSS": {"z": {"V3Score": 5.0}, "a": {"V3Score": 9.0}}, "PrimaryURL": "u",
         "DataSource": {"Name": "ghsa"}}]},
        {"Vulnerabilities": None},
        {"Vulnerabilities": [{"VulnerabilityID": "CVE-4", "Severity": "weird",
                              "CVSS": {"x": {}, "y": {"V3Score": 1.0}}}]}]}
    got = rows(fx.trivy_findings(report_frame(spark, [(1, "trivy", "", json.dumps(doc))])))
    assert [(r["vuln_id"], r["severity"], r["cvss_score"], r["urls"], r["data_source"])
            for r in got] == [("CVE-3", "high", 5.0, ["u"], "ghsa"),
                              ("CVE-4", "unknown", 1.0, [], "")]


def test_nuclei_lines(spark):
    lines = "\n".join([
        json.dumps({"template-id": "t1", "matched-at": "http://x/a",
                    "info": {"severity": "MEDIUM", "name": "n"}}),
        "", "   ", "not json", "{}", "[1]",
        json.dumps({"matcher-name": "m", "info": {"description": "long" * 100}}),
        json.dumps({"template-id": "t3", "info": {"severity": "bogus"}})])
    got = rows(fx.nuclei_findings(report_frame(spark, [(1, "nuclei", "", lines)])))
    assert [(r["vuln_id"], r["severity"], r["package"], r["urls"]) for r in got] == [
        ("t1", "medium", "http://x/a", ["http://x/a"]),
        ("m", "info", "", [""]),
        ("t3", "unknown", "", [""])]
    assert got[0]["description"] == "n" and len(got[1]["description"]) == 200


def test_checkov_object_or_list(spark):
    check = {"check_id": "CKV_1", "resource": "r", "repo_file_path": "/m.tf",
             "file_line_range": [3, 9], "name": "nm", "severity": None,
             "check_result": {"evaluated_keys": ["k"]}, "guideline": "g"}
    lone = {"results": {"failed_checks": [check]}}
    as_list = [lone, {"results": {"failed_checks": [dict(check, severity="LOW", guideline="")]}}]
    got = rows(fx.checkov_findings(report_frame(spark, [(1, "checkov", "", json.dumps(lone)),
                                                        (2, "checkov", "", json.dumps(as_list))])))
    assert [(r["scan_id"], r["severity"], r["installed_version"], r["description"], r["urls"])
            for r in got] == [(1, "medium", "/m.tf:3", "nm", ["g"]),
                              (2, "medium", "/m.tf:3", "nm", ["g"]),
                              (2, "low", "/m.tf:3", "nm", [])]


def test_zap_report_alerts_and_console(spark):
    site = {"alerts": [
        {"pluginid": "10", "name": "XSS", "desc": "d", "riskcode": "3", "solution": "s",
         "instances": [{"uri": f"u{i}"} for i in range(7)]},
        {"pluginid": "", "alertRef": "20-1", "alert": "Alt", "riskcode": "9"},
        {"riskcode": None}]}
    report = {"site": site}
    alerts = [{"pluginId": "7", "risk": "High", "url": "u", "alert": "A", "description": "x"},
              {"pluginId": "", "risk": "informational", "url": "v"},
              {"risk": "2"}, {"risk": "bad"}]
    console = "Total\nHIGH: big one [1] x 2\nhigh: ignored\n  WARN-NEW: warned \nALERT: a\nPASS: p"
    frame = report_frame(spark, [(1, "zap", "report", json.dumps(report), "https://t"),
                                 (2, "zap", "alerts", json.dumps(alerts), "https://t"),
                                 (3, "zap", "console", console, "https://t")])
    rep = rows(fx.zap_report_findings(frame))
    assert [(r["vuln_id"], r["severity"], r["package"], len(r["urls"])) for r in rep] == [
        ("ZAP-10", "high", "u0", 5), ("ZAP-20-1", "unknown", "https://t", 1),
        ("ZAP-ZAP", "info", "https://t", 1)]
    assert rep[0]["description"] == "XSS: d" and rep[1]["description"] == "Alt: "
    assert rep[2]["description"] == "Unknown: "
    alr = rows(fx.zap_alert_findings(frame))
    assert [(r["vuln_id"], r["severity"]) for r in alr] == [
        ("ZAP-7", "high"), ("ZAP-alert", "info"), ("ZAP-alert", "medium"), ("ZAP-alert", "unknown")]
    con = rows(fx.zap_console_findings(frame))
    assert [(r["severity"], r["description"], r["package"]) for r in con] == [
        ("high", "big one [1] x 2", "https://t"), ("medium", "warned", "https://t"),
        ("info", "a", "https://t")]
