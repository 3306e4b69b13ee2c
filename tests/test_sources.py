"""File and object readers on small trees written here (contents are made up
for the test, including the deliberately truncated archive)."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile
from vigil.plans import ingest

SYSLOG = "Jan  5 09:00:01 gw1 sshd[7]: Failed password for ana from 192.0.2.9 port 5022"
GENERIC = json.dumps({"user": "bob", "event": "login", "level": "warn"})


def _write(root, rel, text, gz=False):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)


def test_log_files_read_hidden_names_in_both_modes(spark):
    root = tempfile.mkdtemp(prefix="vigil-src-")
    _write(root, "app/visible.anything", GENERIC)
    _write(root, "app/_hidden.log", SYSLOG)
    _write(root, "_dir/inner.log", GENERIC)
    as_json = ingest.ingest_log_files(spark, root, "json", "2024-04-01").events
    rows = {os.path.basename(r["origin"]): r for r in as_json.collect()}
    assert set(rows) == {"visible.anything", "_hidden.log", "inner.log"}
    assert rows["visible.anything"]["actor"] == "bob"
    assert rows["_hidden.log"]["source_type"] == "syslog"
    assert {r["mode"] for r in rows.values()} == {"json"}
    as_text = ingest.ingest_log_files(spark, root, "text", "2024-04-01").events
    text_rows = {os.path.basename(r["origin"]): r for r in as_text.collect()}
    assert text_rows["visible.anything"]["actor"] == ""
    assert text_rows["_hidden.log"]["source_type"] == "syslog"
