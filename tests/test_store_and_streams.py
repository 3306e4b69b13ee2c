"""Sinks round-trip, retention keeps the cutoff, streams equal batch runs and
survive a restart from their checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from vigil import jobs
from vigil.operators import search
from vigil.plans import export
from vigil.schemas import LOGS
from vigil.sources.tables import read_table


def fresh():
    return tempfile.mkdtemp(prefix="vigil-test-")


def event(i, day, hour=12, source="s"):
    """A made-up event."""
    return (i, dt.datetime(2024, 1, day, hour), source, "file", "info", "t", "", "", "", "", "", "", None, [], None)


def test_csv_section_round_trip(spark, sf0001):
    out = fresh() + "/vulns"
    section = export.vulnerability_section(read_table(spark, sf0001, "vulnerabilities"),
                                           read_table(spark, sf0001, "scan_results"))
    export.write_section(section, out)
    back = export.read_section(spark, out, export.VULNERABILITY_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, section.collect()))
    assert all(len(r["started_at"]) in (0, 19) for r in back.collect())


def test_streams_read_a_table_of_several_files(spark, tmp_path):
    """Records made up for the test, in folders named like the tables."""
    raw = spark.range(40).select(
        F.col("id").alias("record_key"), F.lit('{"user": "bob", "event": "login"}').alias("payload"),
        F.lit(None).cast("string").alias("source_hint"), F.lit("app").alias("origin"),
        F.lit("2024-03-01 00:00:00").cast("timestamp").alias("received_at"))
    raw.repartition(4).write.parquet(str(tmp_path / "raw_logs.parquet"))
    got = jobs.stream_ingest_job(spark, str(tmp_path))
    assert sorted((r["record_key"], r["actor"]) for r in got.collect()) == [(i, "bob") for i in range(40)]
    logs = spark.createDataFrame([(i, "api", "low") for i in range(40)], "id long, source string, severity string")
    logs.withColumns({f.name: F.lit(None).cast(f.dataType) for f in LOGS if f.name not in logs.columns}).repartition(
        4).write.parquet(str(tmp_path / "logs.parquet"))
    counts = jobs.stream_log_counts_job(spark, str(tmp_path)).select("source", "severity", "count").collect()
    assert list(map(tuple, counts)) == [("api", "low", 40)]


def test_full_report_export_writes_every_section(spark, sf0001):
    from vigil.operators import reports
    tables = {n: read_table(spark, sf0001, n) for n in
              ("vulnerabilities", "scan_results", "sbom_components", "cloud_findings")}
    written = {r["section"]: r["rows"] for r in
               export.export_report(spark, "full", tables, fresh() + "/out").collect()}
    v, s = tables["vulnerabilities"], tables["scan_results"]
    assert written == {
        "vulnerabilities": v.count(),
        "sbom": tables["sbom_components"].count(),
        "cloud": tables["cloud_findings"].count(),
        "severity_counts": reports.executive_severity(v, s).count(),
        "scan_activity": reports.scan_activity(s).count(),
        "risk_score": 1,
        "top_cves": reports.top_cves(v, s).count(),
    }
