"""Export report sections as CSV datasets.

Each section is written as one CSV dataset with a header: timestamps as
``yyyy-MM-ddTHH:mm:ss`` (UTC), arrays joined with ``", "``, null values as
empty text, quotes doubled as RFC 4180 has it (values may span lines).
A capped section is a single ordered partition, so its file
keeps the report order; an uncapped one is range-partitioned by the sort
and its part files follow the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.time import in_utc
from vigil.operators import reports

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"

VULNERABILITY_COLUMNS = ["vuln_id", "severity", "cvss_score", "package", "installed_version",
                         "fixed_version", "description", "target", "scan_type", "started_at"]
SBOM_COLUMNS = ["name", "version", "type", "purl", "licenses", "target", "discovered_at"]
CLOUD_COLUMNS = ["provider", "service", "check_id", "check_title", "severity", "resource_arn",
                 "status", "description", "remediation", "discovered_at"]


def as_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column rendered as the text written to CSV."""
    out = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(in_utc(c), ISO_SECONDS)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, ", ")
        else:
            c = c.cast("string")
        out.append(F.coalesce(c, F.lit("")).alias(f.name))
    text = df.select(*out)
    return text.select(*columns) if columns is not None else text


def write_section(df: DataFrame, path: str) -> None:
    """Write one section as CSV with a header."""
    (df.write.mode("errorifexists").option("header", True).option("emptyValue", "")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_section(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written section back as text columns ('' for empty)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .schema(schema).csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def vulnerability_section(vulns: DataFrame, scans: DataFrame, **filters) -> DataFrame:
    return as_text(reports.report_vulnerabilities(vulns, scans, **filters), VULNERABILITY_COLUMNS)


def sbom_section(components: DataFrame, **filters) -> DataFrame:
    return as_text(reports.report_sbom(components, **filters), SBOM_COLUMNS)


def cloud_section(cloud: DataFrame, **filters) -> DataFrame:
    return as_text(reports.report_cloud(cloud, **filters), CLOUD_COLUMNS)


def executive_sections(vulns: DataFrame, scans: DataFrame, date_from=None,
                       date_to=None) -> dict[str, DataFrame]:
    """Severity counts, scan activity, risk score and top CVEs as text."""
    return {
        "severity_counts": as_text(reports.executive_severity(vulns, scans, date_from, date_to)),
        "scan_activity": as_text(reports.scan_activity(scans, date_from, date_to)),
        "risk_score": as_text(reports.risk_score(vulns, scans, date_from, date_to)),
        "top_cves": as_text(reports.top_cves(vulns, scans, date_from, date_to)),
    }


def export_report(spark: SparkSession, kind: str, tables: dict[str, DataFrame], out: str,
                  date_from=None, date_to=None, target: str = "",
                  severity: list[str] | None = None, scan_type: str = "",
                  scan_ids: list[int] | None = None, limit: int | None = None) -> DataFrame:
    """Write the sections of a report type under ``out``: vulnerability,
    sbom, cloud, executive or full (all). Each section takes the filters it
    knows (dates everywhere; target, severity, scan type and scan ids for
    findings; target and scan ids for components; severity for posture);
    executive sections take only the dates. ``limit`` caps the rows of the
    first three. Returns one row per written section: section, path and rows,
    counted as records, whose text may span lines."""
    v, s = tables.get("vulnerabilities"), tables.get("scan_results")
    c, k = tables.get("sbom_components"), tables.get("cloud_findings")
    sections: dict[str, DataFrame] = {}
    if kind in ("vulnerability", "full"):
        sections["vulnerabilities"] = vulnerability_section(
            v, s, date_from=date_from, date_to=date_to, target=target, severity=severity,
            scan_type=scan_type, scan_ids=scan_ids, limit=limit)
    if kind in ("sbom", "full"):
        sections["sbom"] = sbom_section(c, date_from=date_from, date_to=date_to, target=target,
                                        scan_ids=scan_ids, limit=limit)
    if kind in ("cloud", "full"):
        sections["cloud"] = cloud_section(k, date_from=date_from, date_to=date_to,
                                          severity=severity, limit=limit)
    if kind in ("executive", "full"):
        sections.update(executive_sections(v, s, date_from, date_to))
    written = []
    for name, df in sections.items():
        path = f"{out.rstrip('/')}/{name}"
        write_section(df, path)
        written.append(read_section(spark, path, df.columns).agg(
            F.lit(name).alias("section"), F.lit(path).alias("path"),
            F.count(F.lit(1)).alias("rows")))
    result = written[0]
    for w in written[1:]:
        result = result.unionByName(w)
    return result
