"""Nothing is cut off unasked, and plans read no more than they need. All
findings, components and events here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vigil.operators import  reports, search, templates
from vigil.plans import export, investigate
from vigil.schemas import CLOUD_FINDINGS, LOGS, SBOM_COMPONENTS, SCAN_RESULTS, VULNERABILITIES
from vigil.session import scratch_path

DAY = dt.datetime(2024, 3, 1, 12)


def table(spark, schema, n, **values):
    """``n`` rows with ascending ids, the given values and nulls elsewhere."""
    frame = spark.range(n)
    return frame.select(*[(values[f.name] if f.name in values else F.col("id") if f.name == "id" else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in schema.fields])


@pytest.fixture(scope="module")
def tables(spark):
    text = F.lit("one\ntwo, \"three\"\n")
    return {
        "vulnerabilities": table(spark, VULNERABILITIES, 2100, scan_id=F.lit(1), vuln_id=F.lit("CVE-1"), severity=F.lit("high"),
                                 package=F.lit("corvane"), description=text, cvss_score=F.lit(5)),
        "scan_results": table(spark, SCAN_RESULTS, 3, scan_type=F.lit("sca"), target=F.lit("t"), tool=F.lit("grype"),
                              status=F.lit("completed"), started_at=F.lit(DAY)),
        "sbom_components": table(spark, SBOM_COMPONENTS, 60, scan_id=F.lit(1), name=F.lit("corvane"), target=F.lit("t")),
        "cloud_findings": table(spark, CLOUD_FINDINGS, 60, provider=F.lit("aws"), check_id=F.lit("CVE-1"), description=text),
        "logs": table(spark, LOGS, 150, timestamp=F.lit(DAY) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("id")),
                      source=F.lit("s"), source_type=F.lit("file")),
    }


def test_full_export_has_every_record_once(spark, tables):
    written = {r["section"]: r["rows"] for r in export.export_report(spark, "full", tables, scratch_path(spark, "out")).collect()}
    assert (written["vulnerabilities"], written["sbom"], written["cloud"]) == (2100, 60, 60)


def test_investigations_list_everything_once(tables):
    package = investigate.investigate_package(tables["sbom_components"], tables["scan_results"], tables["vulnerabilities"],
                                              tables["logs"], "corvane")
    assert package["sbom_occurrences"].count() == 60 and package["vulnerabilities"].count() == 2100
    found = investigate.investigate_vuln(tables["vulnerabilities"], tables["scan_results"], tables["cloud_findings"],
                                         tables["logs"], "CVE-1")
    assert found["cloud_findings"].count() == 60 and found["nearby_events"].count() == 150


@pytest.mark.parametrize("text, rows", [("SELECT id FROM logs -- limit 5", 100), ("SELECT id FROM logs LIMIT 120", 120),
                                        ("SELECT id FROM (SELECT id FROM logs LIMIT 130)", 100)])
def test_ad_hoc_sql_is_capped_unless_it_has_its_own_limit(spark, tables, text, rows):
    assert search.run_sql(spark, tables, text).count() == rows


def test_gate_refuses_unknown_thresholds(tables):
    with pytest.raises(ValueError):
        reports.severity_gate(tables["scan_results"], tables["vulnerabilities"], "hgih")


def test_report_joins_only_the_findings_it_shows(tables):
    plan = reports.report_vulnerabilities(tables["vulnerabilities"], tables["scan_results"])._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 2000" in plan[plan.index("Join"):]


def test_failed_logins_share_a_template(spark):
    rows = [(f"Failed password for {who} from 10.0.0.{i} port 22{i} ssh2",) for i, who in enumerate(["root", "ana", "b.ob"])]
    found = spark.createDataFrame(rows, "m string").select(templates.template_of(F.col("m")).alias("t")).distinct().collect()
    assert [r["t"] for r in found] == ["Failed password for <USER> from <IP> port <NUM> ssh2"]
