"""Release gates, changes between scans, and inventories over the store.

Every job is a few aggregations with map-side partial steps, each with DuckDB
reference SQL where SQL can state the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import utc_date


def build_gate(headers: DataFrame) -> DataFrame:
    """Per target, a verdict over the latest run of each tool.

    ``headers`` are run headers with their severity summary
    (``plans.scans.ingest_scans``). A target fails if one of those runs failed
    or found anything of severity high or critical.
    """
    blocking = sum((F.coalesce(F.col("summary")[s], F.lit(0)) for s in ("high", "critical")), F.lit(0))
    latest = headers.groupBy("target", "tool").agg(F.max_by(
        F.struct("status", blocking.cast("bigint").alias("blocking")), F.struct("started_at", "scan_id")).alias("run"))
    out = latest.groupBy("target").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("run.status") == "failed").alias("failed_runs"),
        F.sum("run.blocking").alias("blocking"))
    bad = (F.col("failed_runs") > 0) | (F.col("blocking") > 0)
    return out.withColumn("verdict", F.when(bad, "fail").otherwise("pass"))


def finding_changes(scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per completed scan, its findings that are new, persisting or fixed since
    the scan before it of the same target with the same tool.

    Findings are distinct (vuln_id, package) pairs. Each scan's pairs count for
    itself and for its successor, so one aggregation tells the three apart.
    """
    order = Window.partitionBy("target", "tool").orderBy("started_at", "id")
    runs = scans.filter(F.col("status") == "completed").select(
        F.col("id").alias("scan_id"), F.lag("id").over(order).alias("previous_scan_id")).filter("previous_scan_id is not null")
    pairs = vulns.select(F.col("scan_id").alias("_of"), "vuln_id", "package").distinct()
    sides = runs.select("scan_id", "previous_scan_id", F.inline(F.array(
        F.struct(F.col("scan_id").alias("_of"), F.lit(True).alias("_now")),
        F.struct(F.col("previous_scan_id").alias("_of"), F.lit(False).alias("_now")))))
    found = sides.join(pairs, "_of").groupBy("scan_id", "previous_scan_id", "vuln_id", "package").agg(
        F.bool_or("_now").alias("now"), F.bool_or(~F.col("_now")).alias("before"))
    change = F.when(~F.col("before"), "new").when(~F.col("now"), "fixed").otherwise("persisting")
    return found.select("scan_id", "previous_scan_id", "vuln_id", "package", change.alias("change"))


FINDING_CHANGES_SQL = """
WITH runs AS (SELECT id, lag(id) OVER (PARTITION BY target, tool ORDER BY started_at, id) AS prev
              FROM scan_results WHERE status = 'completed'),
f AS (SELECT DISTINCT scan_id, vuln_id, package FROM vulnerabilities),
both_sides AS (
  SELECT r.id, r.prev, f.vuln_id, f.package, 1 AS now, 0 AS before FROM runs r JOIN f ON f.scan_id = r.id WHERE r.prev IS NOT NULL
  UNION ALL SELECT r.id, r.prev, f.vuln_id, f.package, 0, 1 FROM runs r JOIN f ON f.scan_id = r.prev)
SELECT id AS scan_id, prev AS previous_scan_id, vuln_id, package,
       CASE WHEN max(before) = 0 THEN 'new' WHEN max(now) = 0 THEN 'fixed' ELSE 'persisting' END AS change
FROM both_sides GROUP BY ALL
"""


def suspected_takeovers(logs: DataFrame, min_failures: int = 3, hours: int = 24) -> DataFrame:
    """Successful logins after at least ``min_failures`` failures of the same
    actor within ``hours`` (one or more) before them.

    Logins never meet failures in pairs. A failure counts from its moment until
    it expires ``hours`` later, and so does an address until its last failure
    expires, so both numbers are running sums over the moments of an actor. The
    failure that expires next is the earliest one that counts. Sums run within
    an hour and over the totals of the hours, so a busy actor is many groups.
    """
    width, hour = hours * 3_600_000_000, 3_600_000_000
    at = F.unix_micros("timestamp")
    named = logs.filter((F.col("actor") != "") & F.col("timestamp").isNotNull())
    logins = named.filter(F.array_contains("tags", "successful_auth")).select(
        "id", "actor", "source_ip", "timestamp", at.alias("_at"))
    failures = named.filter(F.array_contains("tags", "failed_auth")).select(
        "actor", "source_ip", at.alias("_at"), F.floor(at / hour).alias("_hour"))

    # An address enters with a failure that no other precedes within the width,
    # and leaves when one expires that no other follows: seen from whole hours.
    visits = Window.partitionBy("actor", "source_ip").orderBy("_hour")
    addresses = failures.filter(F.col("source_ip") != "").groupBy("actor", "source_ip", "_hour").agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last")).select(
        "actor", "_first", "_last", F.lag("_last").over(visits).alias("_before"), F.lead("_first").over(visits).alias("_after"))
    enters = F.coalesce(F.col("_first") - F.col("_before") > width, F.lit(True)).cast("bigint")
    leaves = F.coalesce(F.col("_after") - F.col("_last") > width, F.lit(True)).cast("bigint")

    def moment(when: Column, failures: int = 0, ips: Column | None = None, expires: bool = False, login: bool = False) -> Column:
        return F.struct(when.alias("_at"), F.lit(failures).cast("bigint").alias("_failures"),
                        (F.lit(0).cast("bigint") if ips is None else ips).alias("_ips"),
                        F.lit(expires).alias("_expires"), F.lit(login).alias("_login"))

    moments = (failures.select("actor", F.inline(F.array(
                   moment(F.col("_at"), failures=1), moment(F.col("_at") + width, failures=-1, expires=True))))
               .union(addresses.select("actor", F.inline(F.array(
                   moment(F.col("_first"), ips=enters), moment(F.col("_last") + width, ips=-leaves)))))
               .union(logins.select("actor", F.inline(F.array(moment(F.col("_at"), login=True)))))
               .groupBy("actor", F.floor(F.col("_at") / hour).alias("_hour"), "_at").agg(
                   F.sum("_failures").alias("_failures"), F.sum("_ips").alias("_ips"),
                   F.max(F.when(F.col("_expires"), F.col("_at"))).alias("_expiry"), F.bool_or("_login").alias("_login")))

    def run(keys: list[str], order: str, include: int) -> list[Column]:
        """Sums of what came before, and the next expiry from here on."""
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        onwards = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, include)
        return [F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_run") for name in ("_failures", "_ips")] + [
            F.min("_expiry").over(onwards).alias("_expiry_run")]

    totals = moments.groupBy("actor", "_hour").agg(
        F.sum("_failures").alias("_failures"), F.sum("_ips").alias("_ips"), F.min("_expiry").alias("_expiry"))
    earlier = totals.select("actor", "_hour", *run(["actor"], "_hour", -1)).toDF("actor", "_hour", "_f", "_i", "_e")
    judged = moments.select("actor", "_hour", "_at", "_login", *run(["actor", "_hour"], "_at", 0)).filter("_login").join(
        earlier, ["actor", "_hour"]).select(
        "actor", "_at", (F.col("_failures_run") + F.col("_f")).alias("failures"),
        (F.col("_ips_run") + F.col("_i")).alias("failing_ips"),
        F.timestamp_micros(F.coalesce("_expiry_run", "_e") - width).alias("first_failure")).filter(
        F.col("failures") >= min_failures)
    return logins.join(judged, ["actor", "_at"]).select(
        "id", "actor", "source_ip", "timestamp", "failures", "failing_ips", "first_failure")


SUSPECTED_TAKEOVERS_SQL = """
SELECT s.id, s.actor, s.source_ip, s."timestamp", count(*) AS failures,
       count(DISTINCT nullif(f.source_ip, '')) AS failing_ips, min(f."timestamp") AS first_failure
FROM logs s JOIN logs f ON f.actor = s.actor AND f."timestamp" < s."timestamp"
  AND f."timestamp" >= s."timestamp" - INTERVAL 24 HOUR
WHERE s.actor <> '' AND list_contains(s.tags, 'successful_auth') AND list_contains(f.tags, 'failed_auth')
GROUP BY s.id, s.actor, s.source_ip, s."timestamp" HAVING count(*) >= 3
"""


def unfamiliar_logins(logs: DataFrame) -> DataFrame:
    """Successful logins from an address that the actor, who has logged in
    before, never logged in from: with the number of addresses known by then and
    the time of the login before.

    An address is new at its first login only, so addresses are ranked by their
    first login, and logins never meet in pairs. The login before is looked up
    among those of the same day, else it is the last of the latest day before;
    so a busy actor's logins are split by day.
    """
    named = F.coalesce(F.col("actor") != "", F.lit(False)) & F.coalesce(F.col("source_ip") != "", F.lit(False))
    logins = logs.filter(named & F.array_contains("tags", "successful_auth")).select("id", "actor", "source_ip", "timestamp")
    first = logins.groupBy("actor", "source_ip").agg(F.min("timestamp").alias("timestamp")).withColumn(
        "known_ips", F.rank().over(Window.partitionBy("actor").orderBy("timestamp")).cast("bigint") - 1).filter("known_ips > 0")
    times = logins.select("actor", "timestamp", utc_date(F.col("timestamp")).alias("_day")).distinct()
    same_day = Window.partitionBy("actor", "_day").orderBy("timestamp")
    days = times.groupBy("actor", "_day").agg(F.max("timestamp").alias("_last")).withColumn(
        "_last", F.lag("_last").over(Window.partitionBy("actor").orderBy("_day")))
    before = times.withColumn("_before", F.lag("timestamp").over(same_day)).join(days, ["actor", "_day"])
    return logins.join(first, ["actor", "source_ip", "timestamp"]).join(before, ["actor", "timestamp"]).select(
        "id", "actor", "source_ip", "timestamp", "known_ips", F.coalesce("_before", "_last").alias("previous_login"))


UNFAMILIAR_LOGINS_SQL = """
WITH l AS (SELECT id, actor, source_ip, "timestamp" AS t FROM logs
           WHERE actor <> '' AND source_ip <> '' AND list_contains(tags, 'successful_auth'))
SELECT l.id, l.actor, l.source_ip, l.t AS "timestamp", count(DISTINCT e.source_ip) AS known_ips, max(e.t) AS previous_login
FROM l JOIN l e ON e.actor = l.actor AND e.t < l.t
GROUP BY l.id, l.actor, l.source_ip, l.t HAVING count(*) FILTER (WHERE e.source_ip = l.source_ip) = 0
"""


def compliance_posture(cloud: DataFrame) -> DataFrame:
    """Per provider and compliance framework: findings, those that pass and
    fail, and distinct failing checks."""
    frameworks = F.array_distinct(F.filter("compliance", lambda name: name != ""))
    each = cloud.select("provider", F.explode(frameworks).alias("framework"), "check_id",
                        F.coalesce(F.col("status") == "PASS", F.lit(False)).alias("_ok"))
    return each.groupBy("provider", "framework").agg(
        F.count(F.lit(1)).alias("findings"), F.count_if("_ok").alias("passed"), F.count_if(~F.col("_ok")).alias("failed"),
        F.count_distinct(F.when(~F.col("_ok"), F.col("check_id"))).alias("failing_checks"))


COMPLIANCE_POSTURE_SQL = """
WITH e AS (SELECT provider, check_id, coalesce(status = 'PASS', false) AS ok,
                  unnest(list_distinct(list_filter(compliance, lambda x: x <> ''))) AS framework FROM cloud_findings)
SELECT provider, framework, count(*) AS findings, count(*) FILTER (WHERE ok) AS passed,
       count(*) FILTER (WHERE NOT ok) AS failed, count(DISTINCT check_id) FILTER (WHERE NOT ok) AS failing_checks
FROM e GROUP BY provider, framework
"""


def license_inventory(components: DataFrame) -> DataFrame:
    """Per license, the distinct components and targets that carry it; '' for
    components without one."""
    named = F.array_distinct(F.filter(F.coalesce("licenses", F.array().cast("array<string>")), lambda name: name != ""))
    each = components.select("name", "version", "target", named.alias("_named")).select(
        "name", "version", "target",
        F.explode(F.when(F.size("_named") > 0, F.col("_named")).otherwise(F.array(F.lit("")))).alias("license"))
    return each.groupBy("license").agg(F.count_distinct(F.struct("name", "version")).alias("components"),
                                       F.count_distinct("target").alias("targets"))


LICENSE_INVENTORY_SQL = """
WITH n AS (SELECT name, version, target, list_distinct(list_filter(coalesce(licenses, []), lambda x: x <> '')) AS l FROM sbom_components),
e AS (SELECT name, version, target, unnest(CASE WHEN len(l) > 0 THEN l ELSE [''] END) AS license FROM n)
SELECT license, count(DISTINCT (name, version)) AS components, count(DISTINCT target) AS targets FROM e GROUP BY license
"""
