"""Flatten saved scanner reports into finding, component and cloud rows.

Each tool's parser turns one report row into an *array* of flat structs with
higher-order functions (``transform``, ``filter``, ``flatten``), all on the
JVM. A per-tool job then filters its tool and ``posexplode``s the array; the
combined jobs pick the parser with one ``CASE`` on the tool, so the whole
report table is scanned and exploded once whatever the mix of tools. No
step shuffles.

A large whole-document report is one row and so one task; line-format output
(nuclei, prowler, ZAP console) can instead be read line by line with
``vigil.sources.reports``, which splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import fence
from vigil.functions.json import ddl_struct, parse_envelope
from vigil.functions.text import strip
from vigil.schemas import (CHECKOV_REPORT_JSON, GRYPE_REPORT_JSON, NUCLEI_LINE_JSON,
                           PROWLER_LINE_JSON, SBOM_REPORT_JSON, SCOUTSUITE_REPORT_JSON,
                           TRIVY_REPORT_JSON, ZAP_ALERTS_JSON, ZAP_SITES_JSON)

VULN_FIELDS = ["vuln_id", "severity", "package", "installed_version", "fixed_version",
               "description", "cvss_score", "data_source", "urls"]
COMPONENT_FIELDS = ["name", "version", "type", "purl", "licenses", "supplier"]
CLOUD_FIELDS = ["provider", "service", "region", "resource_id", "resource_arn", "check_id",
                "check_title", "severity", "status", "description", "remediation", "compliance"]

# Tools that report cloud posture rather than vulnerabilities.
CLOUD_TOOLS = ["prowler", "scoutsuite"]

# Cloud providers a prowler line may name.
PROVIDERS = ["aws", "azure", "gcp"]


def _s(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def _nonempty(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def _strings() -> Column:
    return F.array().cast("array<string>")


def _lines(payload: Column, pattern: str = "\n") -> Column:
    return F.split(F.coalesce(payload, F.lit("")), pattern)


def document(payload: Column, schema: str) -> Column:
    """A whole-document report parsed strictly: struct ``<v, ok>``."""
    return parse_envelope(strip(payload), schema)


def _vuln(**kw) -> Column:
    defaults = {"installed_version": F.lit(""), "fixed_version": F.lit(""),
                "cvss_score": F.lit(None).cast("double"), "data_source": F.lit(""),
                "urls": _strings()}
    defaults.update(kw)
    return F.struct(*[defaults[f].alias(f) for f in VULN_FIELDS])


# ------------------------------------------------------------------- severity
def _map_exact(value: Column, mapping: dict[str, str], absent: str, other: str) -> Column:
    expr = F.when(value.isNull(), F.lit(absent))
    for k, v in mapping.items():
        expr = expr.when(value == k, F.lit(v))
    return expr.otherwise(F.lit(other))


# Grype severity words (exact case) and their stored severities.
GRYPE_SEVERITY = {"Critical": "critical", "High": "high", "Medium": "medium",
                  "Low": "low", "Negligible": "info"}
# ZAP risk codes.
ZAP_RISK = {"3": "high", "2": "medium", "1": "low", "0": "info"}
# ZAP API risk words (any case) in addition to the codes.
ZAP_RISK_WORDS = {"high": "high", "medium": "medium", "low": "low",
                  "info": "info", "informational": "info"}
# ScoutSuite rule levels (any case).
SCOUTSUITE_LEVEL = {"danger": "critical", "warning": "high", "info": "info"}
# ZAP console line prefixes (exact case) and their severities.
ZAP_CONSOLE_PREFIXES = {"WARN-NEW:": "medium", "ALERT:": "info", "HIGH:": "high",
                        "MEDIUM:": "medium", "LOW:": "low", "INFO:": "info"}


def _lower_in(value: Column, kept: list[str], absent: str, other: str,
              extra: dict[str, str] | None = None) -> Column:
    low = F.lower(value)
    expr = F.when(value.isNull(), F.lit(absent)).when(low.isin(kept), low)
    for k, v in (extra or {}).items():
        expr = expr.when(low == k, F.lit(v))
    return expr.otherwise(F.lit(other))


# ------------------------------------------------------------------ components
def _licenses(text: Column) -> Column:
    """Licence ids (else names, else '') of the object elements, in order."""
    elems = F.from_json(text, "array<string>")
    lic_schema = "struct<license:struct<id:string, name:string>>"
    parsed = F.transform(F.coalesce(elems, _strings()),
                         lambda e: parse_envelope(strip(e), lic_schema))
    objects = F.filter(F.zip_with(F.coalesce(elems, _strings()), parsed,
                                  lambda e, p: F.struct(e.alias("e"), p.alias("p"))),
                       lambda x: x["p"]["ok"] & strip(x["e"]).startswith("{"))
    return F.transform(objects, lambda x: F.coalesce(
        x["p"]["v"]["license"]["id"], x["p"]["v"]["license"]["name"], F.lit("")))


def _component(c: Column) -> Column:
    refs = F.from_json(c["externalRefs"], "array<struct<referenceLocator:string>>")
    supplier = parse_envelope(strip(c["supplier"]), "struct<name:string>")
    supplier_is_obj = supplier["ok"] & strip(c["supplier"]).startswith("{")
    return F.struct(
        F.coalesce(c["name"], c["SPDXID"], F.lit("unknown")).alias("name"),
        F.coalesce(c["version"], c["versionInfo"], F.lit("")).alias("version"),
        F.coalesce(c["type"], F.lit("library")).alias("type"),
        F.coalesce(c["purl"], F.when(F.size(refs) > 0, _s(F.get(refs, 0)["referenceLocator"])),
                   F.lit("")).alias("purl"),
        F.coalesce(_licenses(c["licenses"]), _strings()).alias("licenses"),
        F.when(supplier_is_obj, _s(supplier["v"]["name"])).otherwise("").alias("supplier"),
    )


def sbom_doc(payload: Column) -> Column:
    return document(payload, ddl_struct(SBOM_REPORT_JSON))


def sbom_components_array(payload: Column, which: str = "any", doc: Column | None = None) -> Column:
    """Components of a CycloneDX (``components``) or SPDX (``packages``)
    document; ``components`` wins when both are present."""
    doc = sbom_doc(payload) if doc is None else doc
    v = doc["v"]
    is_obj = doc["ok"] & strip(payload).startswith("{")
    has_cdx = v["components"].isNotNull()
    chosen = {"cyclonedx": F.when(has_cdx, v["components"]),
              "spdx": F.when(~has_cdx, v["packages"]),
              "any": F.coalesce(v["components"], v["packages"])}[which]
    return F.when(is_obj, F.transform(F.coalesce(chosen, F.array()), _component))


# ----------------------------------------------------------- vulnerabilities
def grype_doc(payload: Column) -> Column:
    return document(payload, ddl_struct(GRYPE_REPORT_JSON))


def grype_array(payload: Column, doc: Column | None = None) -> Column:
    doc = grype_doc(payload) if doc is None else doc
    is_obj = doc["ok"] & strip(payload).startswith("{")

    def one(m):
        v, a = m["vulnerability"], m["artifact"]
        versions = v["fix"]["versions"]
        scored = F.filter(F.coalesce(v["cvss"], F.array()), lambda c: c["metrics"].isNotNull())
        return _vuln(
            vuln_id=_s(v["id"]),
            severity=_map_exact(v["severity"], GRYPE_SEVERITY, "unknown", "unknown"),
            package=_s(a["name"]), installed_version=_s(a["version"]),
            fixed_version=F.when(F.size(versions) > 0, _s(F.get(versions, 0))).otherwise(""),
            description=F.substring(_s(v["description"]), 1, 200),
            cvss_score=F.get(scored, 0)["metrics"]["baseScore"],
            data_source=_s(v["dataSource"]),
            urls=F.coalesce(F.slice(v["urls"], 1, 3), _strings()))
    return F.when(is_obj, F.transform(F.coalesce(doc["v"]["matches"], F.array()), one))


def trivy_doc(payload: Column) -> Column:
    return document(payload, ddl_struct(TRIVY_REPORT_JSON))


def trivy_array(payload: Column, doc: Column | None = None) -> Column:
    doc = trivy_doc(payload) if doc is None else doc
    is_obj = doc["ok"] & strip(payload).startswith("{")
    vulns = F.flatten(F.transform(F.coalesce(doc["v"]["Results"], F.array()),
                                  lambda r: F.coalesce(r["Vulnerabilities"], F.array())))

    def one(v):
        scores = F.filter(F.map_values(F.coalesce(v["CVSS"], F.create_map().cast(
            "map<string,struct<V3Score:double>>"))), lambda s: s["V3Score"].isNotNull())
        return _vuln(
            vuln_id=_s(v["VulnerabilityID"]),
            severity=_lower_in(v["Severity"], ["critical", "high", "medium", "low"],
                               "unknown", "unknown"),
            package=_s(v["PkgName"]), installed_version=_s(v["InstalledVersion"]),
            fixed_version=_s(v["FixedVersion"]),
            description=F.substring(_s(v["Description"]), 1, 200),
            cvss_score=F.get(scores, 0)["V3Score"],
            data_source=_s(v["DataSource"]["Name"]),
            urls=F.when(_nonempty(v["PrimaryURL"]), F.array(v["PrimaryURL"])).otherwise(_strings()))
    return F.when(is_obj, F.transform(vulns, one))


def nuclei_array(payload: Column) -> Column:
    """One finding per JSON-object line; blank, invalid and ``{}`` lines skip."""
    lines = F.transform(_lines(strip(payload)), lambda l: F.struct(
        strip(l).alias("t"), parse_envelope(strip(l), ddl_struct(NUCLEI_LINE_JSON)).alias("p")))
    good = F.filter(lines, lambda x: x["p"]["ok"] & x["t"].startswith("{")
                    & (F.regexp_replace(x["t"], r"\s", "") != "{}"))

    def one(x):
        d = x["p"]["v"]
        info = d["info"]
        matched = _s(d["matched-at"])
        return _vuln(
            vuln_id=F.coalesce(d["template-id"], d["matcher-name"], F.lit("")),
            severity=_lower_in(info["severity"], ["critical", "high", "medium", "low", "info"],
                               "info", "unknown"),
            package=matched,
            description=F.substring(F.coalesce(info["description"], info["name"], F.lit("")), 1, 200),
            urls=F.array(matched))
    return F.transform(good, one)


def checkov_doc(payload: Column) -> Column:
    """A checkov report whose root is an object or a list; a lone object is
    read as a one-item list."""
    text = strip(payload)
    as_list = F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return parse_envelope(as_list, CHECKOV_REPORT_JSON)


def checkov_array(payload: Column, doc: Column | None = None) -> Column:
    """Failed checks of every object of a checkov report."""
    doc = checkov_doc(payload) if doc is None else doc
    checks = F.flatten(F.transform(F.coalesce(doc["v"], F.array()),
                                   lambda b: F.coalesce(b["results"]["failed_checks"], F.array())))

    def one(c):
        lines = c["file_line_range"]
        return _vuln(
            vuln_id=_s(c["check_id"]),
            severity=_lower_in(c["severity"], ["critical", "high", "medium", "low", "info"],
                               "medium", "medium"),
            package=_s(c["resource"]),
            installed_version=F.concat(_s(c["repo_file_path"]), F.lit(":"),
                                       _s(F.get(lines, 0))),
            description=_s(c["name"]),
            urls=F.when(_nonempty(c["guideline"]), F.array(c["guideline"])).otherwise(_strings()))
    return F.when(doc["ok"], F.transform(checks, one))


def _zap_risk(code: Column) -> Column:
    t = F.trim(code)
    return F.when(code.isNull(), F.lit("info")).when(t.isin(list(ZAP_RISK)), _map_exact(
        t, ZAP_RISK, "info", "unknown")).otherwise(F.lit("unknown"))


def zap_report_doc(payload: Column) -> Column:
    return document(payload, "struct<site:string>")


def zap_report_array(payload: Column, target: Column, doc: Column | None = None) -> Column:
    doc = zap_report_doc(payload) if doc is None else doc
    is_obj = doc["ok"] & strip(payload).startswith("{")
    sites = F.from_json(doc["v"]["site"], ZAP_SITES_JSON)
    alerts = F.flatten(F.transform(F.coalesce(sites, F.array()),
                                   lambda s: F.coalesce(s["alerts"], F.array())))

    def one(a):
        uris = F.transform(F.slice(F.coalesce(a["instances"], F.array()), 1, 5),
                           lambda i: _s(i["uri"]))
        pid = F.when(_nonempty(a["pluginid"]), a["pluginid"]).when(
            _nonempty(a["alertRef"]), a["alertRef"]).otherwise("ZAP")
        name = F.coalesce(a["name"], a["alert"], F.lit("Unknown"))
        return _vuln(
            vuln_id=F.concat(F.lit("ZAP-"), pid),
            severity=_zap_risk(a["riskcode"]),
            package=F.when(F.size(uris) > 0, F.get(uris, 0)).otherwise(target),
            fixed_version=F.substring(_s(a["solution"]), 1, 200),
            description=F.substring(F.concat(name, F.lit(": "), _s(a["desc"])), 1, 400),
            urls=F.when(F.size(uris) > 0, uris).otherwise(F.array(target)))
    return F.when(is_obj, F.transform(alerts, one))


def zap_alerts_doc(payload: Column) -> Column:
    return document(payload, ZAP_ALERTS_JSON)


def zap_alerts_array(payload: Column, doc: Column | None = None) -> Column:
    doc = zap_alerts_doc(payload) if doc is None else doc
    is_list = doc["ok"] & strip(payload).startswith("[")

    def one(a):
        risk = F.lower(F.trim(a["risk"]))
        sev = F.when(a["risk"].isNull(), F.lit("info"))
        for k, v in ZAP_RISK.items():
            sev = sev.when(risk == k, F.lit(v))
        for k, v in ZAP_RISK_WORDS.items():
            sev = sev.when(risk == k, F.lit(v))
        url = _s(a["url"])
        return _vuln(
            vuln_id=F.when(_nonempty(a["pluginId"]), F.concat(F.lit("ZAP-"), a["pluginId"]))
            .otherwise("ZAP-alert"),
            severity=sev.otherwise("unknown"),
            package=url,
            fixed_version=F.substring(_s(a["solution"]), 1, 200),
            description=F.substring(F.concat(F.coalesce(a["alert"], F.lit("Unknown")), F.lit(": "),
                                             _s(a["description"])), 1, 400),
            urls=F.array(url))
    return F.when(is_list, F.transform(F.coalesce(doc["v"], F.array()), one))


# Line breaks as Python's str.splitlines() knows them.
SPLITLINES = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"


def zap_console_array(payload: Column, target: Column) -> Column:
    lines = F.transform(_lines(payload, SPLITLINES), lambda l: strip(l))

    def prefix_of(l):
        expr = None
        for p in ZAP_CONSOLE_PREFIXES:
            expr = (F.when(l.startswith(p), F.lit(p)) if expr is None
                    else expr.when(l.startswith(p), F.lit(p)))
        return expr

    tagged = F.transform(lines, lambda l: F.struct(l.alias("l"), prefix_of(l).alias("p")))
    hits = F.filter(tagged, lambda x: x["p"].isNotNull())

    def one(x):
        sev = None
        for p, s in ZAP_CONSOLE_PREFIXES.items():
            sev = F.when(x["p"] == p, F.lit(s)) if sev is None else sev.when(x["p"] == p, F.lit(s))
        rest = strip(F.substring(x["l"], F.length(x["p"]) + 1, F.length(x["l"])))
        return _vuln(vuln_id=F.lit("ZAP-alert"), severity=sev, package=target,
                     description=F.substring(rest, 1, 300))
    return F.transform(hits, one)


# ----------------------------------------------------------------------- cloud
def prowler_array(payload: Column) -> Column:
    """One posture finding per JSON-object line, with a ``valid`` flag that is
    false for a provider other than aws, azure or gcp."""
    schema = ddl_struct(PROWLER_LINE_JSON)
    lines = F.transform(_lines(payload), lambda l: F.struct(
        strip(l).alias("t"), parse_envelope(strip(l), schema).alias("p")))
    good = F.filter(lines, lambda x: x["p"]["ok"] & x["t"].startswith("{"))

    def one(x):
        d = x["p"]["v"]
        provider = F.lower(F.coalesce(d["Provider"], F.lit("aws")))
        return F.struct(
            provider.alias("provider"), _s(d["ServiceName"]).alias("service"),
            _s(d["Region"]).alias("region"), _s(d["ResourceId"]).alias("resource_id"),
            _s(d["ResourceArn"]).alias("resource_arn"), _s(d["CheckID"]).alias("check_id"),
            _s(d["CheckTitle"]).alias("check_title"),
            _lower_in(d["Severity"], ["critical", "high", "medium", "low", "info"], "info",
                      "unknown", {"informational": "info"}).alias("severity"),
            F.coalesce(d["Status"], F.lit("FAIL")).alias("status"),
            _s(d["StatusExtended"]).alias("description"),
            _s(d["Remediation"]["Recommendation"]["Text"]).alias("remediation"),
            F.transform(F.coalesce(d["Compliance"], F.array()),
                        lambda c: _s(c["Framework"])).alias("compliance"),
            provider.isin(PROVIDERS).alias("valid"),
        )
    return F.transform(good, one)


def unknown_provider_lines(payload: Column) -> Column:
    """The prowler lines that are JSON objects of another provider than aws,
    azure or gcp."""
    lines = F.transform(_lines(payload), lambda l: F.struct(
        strip(l).alias("t"), parse_envelope(strip(l), "struct<Provider:string>").alias("p")))
    provider = lambda x: F.lower(F.coalesce(x["p"]["v"]["Provider"], F.lit("aws")))
    bad = F.filter(lines, lambda x: x["p"]["ok"] & x["t"].startswith("{") & ~provider(x).isin(PROVIDERS))
    return F.transform(bad, lambda x: x["t"])


def scoutsuite_doc(payload: Column) -> Column:
    return document(payload, ddl_struct(SCOUTSUITE_REPORT_JSON))


def scoutsuite_array(payload: Column, doc: Column | None = None) -> Column:
    doc = scoutsuite_doc(payload) if doc is None else doc
    is_obj = doc["ok"] & strip(payload).startswith("{")
    v = doc["v"]
    provider = F.lower(F.coalesce(v["provider_code"], F.lit("aws")))
    services = F.map_entries(F.coalesce(v["services"], F.create_map().cast(
        "map<string,struct<findings:map<string,struct<flagged_items:string, items:array<string>, "
        "description:string, level:string, rationale:string, remediation:string, "
        "compliance:array<string>>>>>")))

    def per_service(s):
        rules = F.map_entries(F.coalesce(s["value"]["findings"], F.create_map().cast(
            "map<string,struct<flagged_items:string, items:array<string>, description:string, "
            "level:string, rationale:string, remediation:string, compliance:array<string>>>")))
        flagged = F.filter(rules, lambda r: F.coalesce(
            r["value"]["flagged_items"].try_cast("double") > 0, F.lit(False)))

        def per_rule(r):
            f = r["value"]
            title = F.when(_nonempty(f["description"]), f["description"]).otherwise(r["key"])
            return F.transform(F.coalesce(f["items"], _strings()), lambda item: F.struct(
                provider.alias("provider"), s["key"].alias("service"), F.lit("").alias("region"),
                item.alias("resource_id"), F.lit("").alias("resource_arn"),
                r["key"].alias("check_id"), title.alias("check_title"),
                _lower_in(f["level"], [], "high", "medium", SCOUTSUITE_LEVEL).alias("severity"),
                F.lit("FAIL").alias("status"), _s(f["rationale"]).alias("description"),
                _s(f["remediation"]).alias("remediation"),
                F.coalesce(f["compliance"], _strings()).alias("compliance"),
                F.lit(True).alias("valid")))
        return F.flatten(F.transform(flagged, per_rule))
    return F.when(is_obj, F.flatten(F.transform(services, per_service)))


# ------------------------------------------------------------ per-tool jobs
def _explode(reports: DataFrame, arr: Column, fields: list[str], keep: list[str]) -> DataFrame:
    out = reports.select(*keep, F.posexplode(arr).alias("pos", "f"))
    return out.select(*keep, "pos", *[F.col("f")[f].alias(f) for f in fields])


def _of_tool(reports: DataFrame, tool: str, fmt: str | None = None) -> DataFrame:
    r = reports.filter(F.col("tool") == tool)
    if fmt is not None:
        r = r.filter(F.col("format") == fmt)
    kinds = [k for k, (t, f, _) in DOCUMENT_KINDS.items() if t == tool and f in (None, fmt)]
    return parse_documents(r, kinds)


def _tool_array(tool: str, fmt: str | None) -> Column:
    payload, target = F.col("payload"), F.col("target")
    return {
        ("grype", None): lambda: grype_array(payload, _doc("grype")),
        ("trivy", None): lambda: trivy_array(payload, _doc("trivy")),
        ("nuclei", None): lambda: nuclei_array(payload),
        ("checkov", None): lambda: checkov_array(payload, _doc("checkov")),
        ("zap", "report"): lambda: zap_report_array(payload, target, _doc("zap_report")),
        ("zap", "alerts"): lambda: zap_alerts_array(payload, _doc("zap_alerts")),
        ("zap", "console"): lambda: zap_console_array(payload, target),
    }[(tool, fmt)]()


def _vulns(reports: DataFrame, tool: str, fmt: str | None = None) -> DataFrame:
    r = _of_tool(reports, tool, fmt)
    return _explode(r, _tool_array(tool, fmt), VULN_FIELDS, ["scan_id"]).drop("pos")


def _components(reports: DataFrame, which: str) -> DataFrame:
    r = _of_tool(reports, "syft")
    arr = sbom_components_array(F.col("payload"), which, _doc("syft"))
    return _explode(r, arr, COMPONENT_FIELDS, ["scan_id", "target"]).drop("pos")


def cyclonedx_components(reports: DataFrame) -> DataFrame:
    """One row per top-level CycloneDX component."""
    return _components(reports, "cyclonedx")


def spdx_components(reports: DataFrame) -> DataFrame:
    """One row per SPDX package (documents without ``components``)."""
    return _components(reports, "spdx")


def grype_findings(reports: DataFrame) -> DataFrame:
    """One finding per grype match."""
    return _vulns(reports, "grype")


def trivy_findings(reports: DataFrame) -> DataFrame:
    """One finding per trivy result vulnerability."""
    return _vulns(reports, "trivy")


def nuclei_findings(reports: DataFrame) -> DataFrame:
    """One finding per nuclei JSON line."""
    return _vulns(reports, "nuclei").drop("data_source")


def checkov_findings(reports: DataFrame) -> DataFrame:
    """One finding per checkov failed check."""
    return _vulns(reports, "checkov").drop("data_source")


def zap_report_findings(reports: DataFrame) -> DataFrame:
    """One finding per ZAP report site alert."""
    return _vulns(reports, "zap", "report").drop("data_source")


def zap_alert_findings(reports: DataFrame) -> DataFrame:
    """One finding per ZAP API alert."""
    return _vulns(reports, "zap", "alerts").drop("data_source")


def zap_console_findings(reports: DataFrame) -> DataFrame:
    """One finding per ZAP console line with an alert prefix."""
    return _vulns(reports, "zap", "console").drop("data_source")


def _cloud(reports: DataFrame, tool: str) -> DataFrame:
    r = _of_tool(reports, tool)
    arr = (prowler_array(F.col("payload")) if tool == "prowler"
           else scoutsuite_array(F.col("payload"), _doc("scoutsuite")))
    out = _explode(r, arr, CLOUD_FIELDS + ["valid"], ["scan_id"])
    return out.filter("valid").select("scan_id", "provider", F.lit(tool).alias("tool"),
                                      *CLOUD_FIELDS[1:])


def prowler_findings(reports: DataFrame) -> DataFrame:
    """One posture finding per prowler JSON line of a known provider."""
    return _cloud(reports, "prowler")


def scoutsuite_findings(reports: DataFrame) -> DataFrame:
    """One posture finding per ScoutSuite service, flagged rule and item."""
    return _cloud(reports, "scoutsuite")


# ---------------------------------------------------------- combined (one pass)
# Whole-document report kinds: (tool, format or None for any) -> document parser.
DOCUMENT_KINDS = {
    "syft": ("syft", None, sbom_doc),
    "grype": ("grype", None, grype_doc),
    "trivy": ("trivy", None, trivy_doc),
    "checkov": ("checkov", None, checkov_doc),
    "zap_report": ("zap", "report", zap_report_doc),
    "zap_alerts": ("zap", "alerts", zap_alerts_doc),
    "scoutsuite": ("scoutsuite", None, scoutsuite_doc),
}


def _kind_is(tool: Column, fmt: Column, kind: str) -> Column:
    t, f, _ = DOCUMENT_KINDS[kind]
    cond = tool == t
    return cond & (fmt == f) if f is not None else cond


def parse_documents(reports: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Parse every whole-document report once: one column ``_doc_<kind>`` per
    document kind (all, or ``kinds``), set only on rows of that kind and
    computed below a fence so later use of the parse (validity, findings)
    never repeats it. Kinds left out read as null."""
    tool, fmt, payload = F.col("tool"), F.col("format"), F.col("payload")
    chosen = DOCUMENT_KINDS if kinds is None else {k: DOCUMENT_KINDS[k] for k in kinds}
    docs = [F.when(_kind_is(tool, fmt, k), parser(payload)).alias(f"_doc_{k}")
            for k, (_, _, parser) in chosen.items()]
    fenced = fence(reports.select(*reports.columns, *docs)) if docs else reports
    # Typed nulls for the other kinds: the never-true branch folds to a null literal.
    missing = [F.when(F.lit(False), parser(payload)).alias(f"_doc_{k}")
               for k, (_, _, parser) in DOCUMENT_KINDS.items() if k not in chosen]
    return fenced.select("*", *missing)


def _doc(kind: str) -> Column:
    return F.col(f"_doc_{kind}")


def vulnerability_array(tool: Column, fmt: Column, payload: Column, target: Column) -> Column:
    """The findings of any vulnerability tool's report, chosen by tool; reads
    the parsed documents of ``parse_documents``."""
    return (F.when(tool == "grype", grype_array(payload, _doc("grype")))
            .when(tool == "trivy", trivy_array(payload, _doc("trivy")))
            .when(tool == "nuclei", nuclei_array(payload))
            .when(tool == "checkov", checkov_array(payload, _doc("checkov")))
            .when((tool == "zap") & (fmt == "report"),
                  zap_report_array(payload, target, _doc("zap_report")))
            .when((tool == "zap") & (fmt == "alerts"), zap_alerts_array(payload, _doc("zap_alerts")))
            .when((tool == "zap") & (fmt == "console"), zap_console_array(payload, target)))


def line_format_array(tool: Column, fmt: Column, payload: Column, target: Column) -> Column:
    """The findings of line-format output (nuclei JSON lines, ZAP console
    text), from a whole output or from a single line of it."""
    return (F.when(tool == "nuclei", nuclei_array(payload))
            .when((tool == "zap") & (fmt == "console"), zap_console_array(payload, target)))


def components_array(payload: Column) -> Column:
    """The components of an SBOM report; reads ``parse_documents`` output."""
    return sbom_components_array(payload, "any", _doc("syft"))


def cloud_array(tool: Column, payload: Column) -> Column:
    """The posture findings of a prowler or ScoutSuite report; reads
    ``parse_documents`` output."""
    return (F.when(tool == "prowler", prowler_array(payload))
            .when(tool == "scoutsuite", scoutsuite_array(payload, _doc("scoutsuite"))))


def report_readable(tool: Column, fmt: Column, payload: Column) -> Column:
    """False for a whole-document report that is null or not valid JSON;
    reads ``parse_documents`` output.

    Line-format output (nuclei, prowler, ZAP console) is always readable: empty
    output is a clean run.
    """
    line_format = tool.isin("nuclei", "prowler") | ((tool == "zap") & (fmt == "console"))
    parsed_ok = F.coalesce(*[_doc(k).getField("ok") for k in DOCUMENT_KINDS], F.lit(False))
    return line_format | (payload.isNotNull() & parsed_ok)
