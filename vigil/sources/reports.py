"""Load saved scanner output in bulk and attach each run's manifest entry.

A manifest row describes one run (scan_id, tool, format, scan_type, target,
started_at, completed_at, path). The report folder is read once, each file
whole, on the executors, and joined to the manifest on its normalised path;
no report content passes through the driver. A manifest row whose file is missing
keeps a null payload and ``found`` false. Spark's file sources produce no
row for a zero-length file, so the folder's file names are also listed (on
the executors) to tell an empty report (a clean line-format run) from a
missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.logs import list_files, read_text_files


def _bare_path(col):
    """A file path without scheme or authority, for joining."""
    return F.regexp_replace(col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def with_presence(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """The manifest with ``found``: whether the file of each run is there."""
    present = list_files(spark, folder).select(_bare_path(F.col("path")).alias("_path"), F.lit(True).alias("_found"))
    return manifest.withColumn("_path", _bare_path(F.col("path"))).join(present, "_path", "left").withColumn(
        "found", F.coalesce("_found", F.lit(False))).drop("_found")


def read_scan_reports(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """The ``scan_reports`` shape for every manifest row, payload read whole
    from its file under ``folder``; adds ``found``."""
    files = read_text_files(spark, folder, whole=True).select(
        F.col("value").alias("_content"), _bare_path(F.col("path")).alias("_path"))
    joined = with_presence(spark, folder, manifest).join(files, "_path", "left")
    payload = F.when(F.col("found"), F.coalesce(F.col("_content"), F.lit("")))
    return joined.select("scan_id", "tool", "format", "scan_type", "target", "started_at",
                         "completed_at", payload.alias("payload"), "found")


def read_scan_report_lines(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Line-format reports (JSON lines or console text) read line by line.

    Spark's text source splits large files across tasks, so one big output
    file is never one row. One row per line with the run's manifest columns
    and the line as ``payload``; runs without lines (empty or missing files)
    give no rows.
    """
    lines = read_text_files(spark, folder).select(
        F.col("value").alias("payload"), _bare_path(F.col("path")).alias("_path"))
    runs = manifest.withColumn("_path", _bare_path(F.col("path")))
    return lines.join(runs, "_path", "inner").select(
        "scan_id", "tool", "format", "scan_type", "target", "started_at", "completed_at",
        "payload")
