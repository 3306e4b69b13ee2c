"""A text index of the stored events, so that a search for a rare word reads few
files.

For each data file the index holds a Bloom filter of all runs of three bytes in
the lower-cased texts that a keyword search looks at. A file without one of the
keyword's runs can't hold the keyword. ``index_logs`` adds the files that came
since it last ran; files that it hasn't seen are always read, so a search gives
the same rows at any time, only sooner after indexing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans.manifest import Change, commit, read_tables
from vigil.plans.store import read_store

TEXTS = ["action", "actor", "target_resource", "raw"]
#: Bits of a file's filter: 32 KB, a quarter set by some 75,000 different runs.
BITS = 1 << 18
INDEX = "folder string, file string, bits binary"


def places(text: bytes) -> np.ndarray:
    """The bits of all runs of three bytes."""
    b = np.frombuffer(text, "u1").astype("u4")
    runs = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return np.unique(runs * np.uint32(2654435761) >> np.uint32(14))


def keyword_places(keyword: str) -> list[int]:
    """The bits that a file with the keyword must have. ``%`` and ``_`` stand for
    other text, and only ASCII characters have one lower case everywhere."""
    parts = [places(part.lower().encode()) for part in re.split(r"[^\x00-\x7f]|[%_]", keyword) if len(part) > 2]
    return np.unique(np.concatenate(parts)).tolist() if parts else []


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One filter for each file that a task reads from."""
    files: dict[str, np.ndarray] = {}
    for batch in batches:
        for path in batch.column("path").unique():
            own = batch.column("text").filter(pa.compute.equal(batch.column("path"), path))
            files.setdefault(path.as_py(), np.zeros(BITS, bool))[places("\n".join(own.to_pylist()).encode() + b"\n\n\n")] = True
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(files), pa.string()), pa.array([np.packbits(bits).tobytes() for bits in files.values()], pa.binary())], ["path", "bits"])


def _together(parts: pa.Table) -> pa.Table:
    """The filter of a file from those of the tasks that read a part of it."""
    bits = np.bitwise_or.reduce([np.frombuffer(part.as_py(), "u1") for part in parts["bits"]])
    return pa.table({"path": parts["path"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})


def _index(spark: SparkSession, store: str) -> DataFrame:
    folders = read_tables(spark, store).folders.get("log_text_index", {})
    if not folders:
        return spark.createDataFrame([], INDEX)
    return spark.read.schema(INDEX).parquet(*[f"{store.rstrip('/')}/{folder}" for folder in folders])


def _indexed(spark: SparkSession, store: str) -> set[str]:
    return {row.folder for row in _index(spark, store).select("folder").distinct().collect()}


def index_logs(spark: SparkSession, store: str) -> int:
    """Index the event files that aren't yet. Returns how many folders of a date
    that were."""
    known = _indexed(spark, store)
    new = {path: date for path, date in read_tables(spark, store).folders.get("logs", {}).items() if path not in known}
    if new:
        text = F.lower(F.concat_ws("\n", *TEXTS))
        events = read_store(spark, store, "logs", folders=new, files=True).select(text.alias("text"), F.col("file").alias("path"))
        filters = events.mapInArrow(_filters, "path string, bits binary").groupBy("path").applyInArrow(_together, "path string, bits binary")
        folder = f"log_text_index/{uuid.uuid4().hex}"
        filters.select(F.regexp_extract("path", "^(.*)/", 1).alias("folder"), F.col("path").alias("file"), "bits").write.parquet(
            f"{store.rstrip('/')}/{folder}")
        commit(spark, store, lambda _: Change(add={"log_text_index": {folder: ""}}))
    return len(new)


def may_mention(spark: SparkSession, store: str, keyword: str, start=None, end=None, lineage: tuple[str, ...] = ()) -> DataFrame:
    """The stored events, as ``read_store`` gives them, but for files that can't
    hold the keyword. Search the result for it with ``search_logs`` or
    ``package_logs``."""
    stored = read_tables(spark, store).folders.get("logs", {})
    known, has_all = _indexed(spark, store), F.lit(True)
    for place in keyword_places(keyword):
        byte = F.conv(F.hex(F.substring("bits", place // 8 + 1, 1)), 16, 10).cast("int")
        has_all &= byte.bitwiseAND(F.lit(128 >> place % 8)) != 0
    found = {row.file: stored[row.folder] for row in _index(spark, store).filter(has_all).select("folder", "file").collect() if row.folder in stored}
    return read_store(spark, store, "logs", lineage, start, end, folders=found | {path: date for path, date in stored.items() if path not in known})
