"""Declared schemas: stored tables, input frames and the JSON shapes parsed.

Nothing is inferred. JSON fields whose shape varies between producers are
declared ``string``; Spark then hands numbers and nested values over as their
JSON text, and a field of the wrong shape is null on its own without
invalidating its siblings.
"""

from pyspark.sql import types as T

# ---------------------------------------------------------------- stored tables
LOGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("target_resource", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

SCAN_RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scan_type", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("tool", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("raw_output", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

VULNERABILITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scan_id", T.LongType()),
    T.StructField("vuln_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("package", T.StringType()),
    T.StructField("installed_version", T.StringType()),
    T.StructField("fixed_version", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("cvss_score", T.DoubleType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("discovered_at", T.TimestampType()),
])

SBOM_COMPONENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scan_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("purl", T.StringType()),
    T.StructField("licenses", T.ArrayType(T.StringType())),
    T.StructField("discovered_at", T.TimestampType()),
])

CLOUD_FINDINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("tool", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("resource_arn", T.StringType()),
    T.StructField("check_id", T.StringType()),
    T.StructField("check_title", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("remediation", T.StringType()),
    T.StructField("compliance", T.ArrayType(T.StringType())),
    T.StructField("discovered_at", T.TimestampType()),
])

# ------------------------------------------------------------------ input frames
RAW_LOGS = T.StructType([
    T.StructField("record_key", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("source_hint", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SCAN_REPORTS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("tool", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("scan_type", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

POLICIES = T.StructType([
    T.StructField("tool", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("severities", T.ArrayType(T.StringType())),
    T.StructField("only_fixed", T.BooleanType()),
    T.StructField("checks", T.ArrayType(T.StringType())),
    T.StructField("skip_checks", T.ArrayType(T.StringType())),
])

TABLES = {
    "logs": LOGS,
    "scan_results": SCAN_RESULTS,
    "vulnerabilities": VULNERABILITIES,
    "sbom_components": SBOM_COMPONENTS,
    "cloud_findings": CLOUD_FINDINGS,
    "raw_logs": RAW_LOGS,
    "scan_reports": SCAN_REPORTS,
    "policies": POLICIES,
}

# ---------------------------------------------------------------- JSON: logs
# One union schema covers every log shape, so each payload is parsed once.
LOG_RECORD_JSON = (
    "struct<eventTime:string, eventName:string, sourceIPAddress:string, awsRegion:string, "
    "errorCode:string, "
    "userIdentity:struct<userName:string, principalId:string, arn:string, accountId:string>, "
    "requestParameters:struct<bucketName:string, key:string, instanceId:string, roleArn:string, "
    "userName:string, functionName:string, tableName:string>, "
    "resources:array<struct<ARN:string>>, "
    "raw:string, _source:string, "
    "srcaddr:string, dstaddr:string, dstport:string, action:string, "
    "timestamp:string, `@timestamp`:string, time:string, event_type:string, type:string, "
    "user:string, actor:string, event:string, source_ip:string, ip:string>"
)

# ------------------------------------------------------------- JSON: reports
SBOM_ELEMENT_STRUCT = (
    "struct<name:string, SPDXID:string, version:string, versionInfo:string, type:string, "
    "purl:string, externalRefs:string, licenses:string, supplier:string>"
)
# externalRefs, licenses and supplier vary in shape and are parsed a second time.
SBOM_REPORT_JSON = (
    f"components array<{SBOM_ELEMENT_STRUCT}>, packages array<{SBOM_ELEMENT_STRUCT}>"
)

GRYPE_REPORT_JSON = (
    "matches array<struct<"
    "vulnerability:struct<id:string, severity:string, description:string, dataSource:string, "
    "urls:array<string>, fix:struct<versions:array<string>>, "
    "cvss:array<struct<metrics:struct<baseScore:double>>>>, "
    "artifact:struct<name:string, version:string>>>"
)

TRIVY_REPORT_JSON = (
    "Results array<struct<Vulnerabilities:array<struct<"
    "VulnerabilityID:string, Severity:string, PkgName:string, InstalledVersion:string, "
    "FixedVersion:string, Description:string, DataSource:struct<Name:string>, PrimaryURL:string, "
    "CVSS:map<string, struct<V3Score:double>>>>>>"
)

NUCLEI_LINE_JSON = (
    "`template-id` string, `matcher-name` string, `matched-at` string, "
    "info struct<severity:string, description:string, name:string>"
)

CHECKOV_REPORT_JSON = (
    "array<struct<results:struct<failed_checks:array<struct<"
    "check_id:string, severity:string, resource:string, name:string, repo_file_path:string, "
    "file_line_range:array<string>, guideline:string>>>>>"
)

ZAP_SITES_JSON = (
    "array<struct<alerts:array<struct<pluginid:string, alertRef:string, name:string, "
    "alert:string, `desc`:string, solution:string, riskcode:string, "
    "instances:array<struct<uri:string>>>>>>"
)

ZAP_ALERTS_JSON = (
    "array<struct<pluginId:string, risk:string, url:string, alert:string, "
    "description:string, solution:string>>"
)

PROWLER_LINE_JSON = (
    "Provider string, ServiceName string, Region string, ResourceId string, ResourceArn string, "
    "CheckID string, CheckTitle string, Severity string, Status string, StatusExtended string, "
    "Remediation struct<Recommendation:struct<Text:string>>, "
    "Compliance array<struct<Framework:string>>"
)

SCOUTSUITE_REPORT_JSON = (
    "provider_code string, "
    "services map<string, struct<findings:map<string, struct<flagged_items:string, "
    "items:array<string>, description:string, level:string, rationale:string, "
    "remediation:string, compliance:array<string>>>>>"
)
