"""Log ingestion from files: read, normalise, and tag the read mode."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vigil.operators import normalize
from vigil.sources import logs as log_sources

FILE_EVENT_COLUMNS = ["origin", "timestamp", "source", "source_type", "severity", "event_type",
                      "actor", "action", "target_resource", "source_ip", "region", "account_id",
                      "raw", "tags"]


def ingest_log_files(spark: SparkSession, path: str, fmt: str = "json",
                     as_of=None) -> normalize.IngestResult:
    """Normalise every non-blank line of a file or directory tree.

    ``fmt`` ``json`` decodes each line that is one JSON value (other lines
    are text); any other value decodes nothing, so every line is the text
    record ``{"raw": line}`` and only the syslog header rule or the generic
    mapping applies. Events carry the mode in a ``mode`` column.
    """
    records = log_sources.read_log_files(spark, path)
    result = normalize.ingest_logs(records, as_of, keep=("origin",),
                                   decode_json=(fmt == "json"))
    events = result.events.select(F.lit(fmt).alias("mode"), *FILE_EVENT_COLUMNS)
    return normalize.IngestResult(events, result.rejects, result.summary)

