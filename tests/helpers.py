"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from vigil.schemas import RAW_LOGS, SCAN_REPORTS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
AS_OF = "2024-04-01 00:00:00"
AS_OF_DT = dt.datetime(2024, 4, 1)


def raw_frame(spark, rows):
    """rows: (payload, hint) or (payload, hint, origin); keys are positions."""
    data = []
    for i, r in enumerate(rows):
        payload, hint = r[0], r[1]
        origin = r[2] if len(r) > 2 else f"test:{i}"
        data.append((i, payload, hint, origin, T0))
    return spark.createDataFrame(data, RAW_LOGS)


def report_frame(spark, rows):
    """rows: (scan_id, tool, format, payload[, target])."""
    data = []
    for r in rows:
        target = r[4] if len(r) > 4 else "https://app.example.test"
        data.append((r[0], r[1], r[2], "sca", target, T0, T0, r[3]))
    return spark.createDataFrame(data, SCAN_REPORTS)


def by_key(df, key="record_key"):
    return {r[key]: r for r in df.collect()}
