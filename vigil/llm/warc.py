"""Web archives (WARC 1.1): writing pages, and reading them back whole.

Pages become gzipped records that hold an HTTP response with a chunked body.
Long records are cut into segments, as crawlers do: a first record and
continuation records that name it as their origin. Reading groups segments by
that origin, puts them in order by number, checks the total length that the
last one states, and takes the chunked framing off.

A page whose payload an earlier ``page_id`` already has is written as a
``revisit`` record that refers to that page and has no payload of its own.

Defined cases: a null payload is empty; payloads under ``REVISIT_BYTES`` are
always written; repeated rows and pages without ``page_id`` are each written as
a response; a record with missing segments comes back with ``intact`` false and
no payload; an empty table gives no archive and an empty result; other columns
are ignored.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import open_file, read_table, scratch, spread
from vigil.session import scratch_path

#: Payloads from this size on are written once.
REVISIT_BYTES = 100
#: Longest content of a record; longer ones are cut into segments.
SEGMENT_BYTES = 32 << 10
#: Size of a chunk of an HTTP body.
CHUNK_BYTES = 8 << 10
#: Compressed bytes after which an archive is closed.
ARCHIVE_BYTES = 64 << 20

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[at:at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk of another length than stated")
        parts.append(body[line + 2:at])
        at += 2


def payload_of(content: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = content.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(fields: dict[str, object], content: bytes) -> bytes:
    """One gzipped WARC record; fields without value are left out."""
    fields = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>"} | fields | {"Content-Length": len(content)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n", 1, mtime=0)


def page_records(page: dict) -> Iterator[bytes]:
    """The records of a page, a long one in segments."""
    url = " ".join((page["url"] or "about:blank").split())
    fields = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url, "Page-ID": page["page_id"],
              "WARC-Payload-Digest": f"sha256:{page['digest']}"}
    if page["refers_to"] is not None:
        yield record({"WARC-Type": "revisit"} | fields | {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Refers-To-Page-ID": page["refers_to"], "Payload-Length": len(page["payload"])}, b"")
        return
    content = HTTP_HEAD + chunked(page["payload"])
    fields = {"WARC-Type": "response", "Content-Type": "application/http;msgtype=response"} | fields
    if len(content) <= SEGMENT_BYTES:
        yield record(fields, content)
        return
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    yield record(fields | {"WARC-Record-ID": origin, "WARC-Segment-Number": 1}, content[:SEGMENT_BYTES])
    for at in range(SEGMENT_BYTES, len(content), SEGMENT_BYTES):
        last = at + SEGMENT_BYTES >= len(content)
        yield record({"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin,
                      "WARC-Segment-Number": 1 + at // SEGMENT_BYTES,
                      "WARC-Segment-Total-Length": len(content) if last else None}, content[at:at + SEGMENT_BYTES])


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload a smaller id
    has. A page that was fetched twice can have other payloads besides."""
    digests = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("n"))
    return (digests.join(first.where("n > 1").drop("n"), "digest").where("page_id <> refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as archives in ``folder``. Returns their
    ``path``s: of each task's attempts only those of the one that counted."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            with open_file(path, "w") as file:
                file.write(b"".join(records))
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            for at in range(batch.num_rows):
                for written in page_records(batch.slice(at, 1).to_pylist()[0]):
                    records.append(written)
                    size += len(written)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()

    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    whole = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    known = scratch(revisits(whole), "revisits")
    return scratch(whole.join(known, ["page_id", "digest"], "left").mapInArrow(write, "path string"), "archives")


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive: fields by lower-case name, and content."""
    with open_file(path) as stored, gzip.GzipFile(fileobj=stored) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := file.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(":")
                fields[name.strip().lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


RECORD = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, intact boolean"
_NAMES = [field.split()[0] for field in RECORD.split(", ")]


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def _row(fields: dict[str, str], content: bytes | None) -> tuple:
    """A row of RECORD, less the digest and size of a payload that is there."""
    kind = fields["warc-type"]
    payload = None
    if kind == "response" and content is not None:
        try:
            payload = payload_of(content)
        except ValueError:
            pass
    return (_number(fields.get("page-id")), fields.get("warc-target-uri"), kind, _number(fields.get("refers-to-page-id")),
            payload, _number(fields.get("payload-length")), fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
            kind == "revisit" or payload is not None)


def _batches(rows: Iterator[tuple], names: list[str], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``most`` bytes of content."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(value) for value in row if isinstance(value, bytes))
        if size > most:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in held], schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in held], schema)


_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def _arrow_schema(schema: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, schema.split(", "))])


def read_archives(archives: DataFrame) -> DataFrame:
    """Every response and revisit record of the archives (column ``path``),
    with the columns of RECORD; segmented ones are put together again."""
    files = spread(archives.select("path"), "path")
    segment = "origin string, number long, total long, fields string, content binary"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_row(fields, content) for batch in batches for path in batch.column("path")
                for fields, content in read_records(path.as_py())
                if fields["warc-type"] in ("response", "revisit") and "warc-segment-number" not in fields)
        return _batches(rows, _NAMES, _arrow_schema(RECORD))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(fields["warc-segment-number"]),
                 _number(fields.get("warc-segment-total-length")),
                 "\n".join(f"{k}:{v}" for k, v in fields.items()) if fields["warc-type"] != "continuation" else None, content)
                for batch in batches for path in batch.column("path")
                for fields, content in read_records(path.as_py()) if "warc-segment-number" in fields)
        return _batches(rows, ["origin", "number", "total", "fields", "content"], _arrow_schema(segment))

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(record: dict) -> tuple:
            parts = sorted(record["parts"], key=lambda part: part["number"])
            content = b"".join(part["content"] for part in parts)
            complete = [part["number"] for part in parts] == [*range(1, len(parts) + 1)] and len(content) == record["total"]
            fields = dict(line.split(":", 1) for line in record["fields"].split("\n"))
            return _row(fields, content if complete else None)

        rows = (row(batch.slice(at, 1).to_pylist()[0]) for batch in batches for at in range(batch.num_rows))
        return _batches(rows, _NAMES, _arrow_schema(RECORD))

    grouped = files.mapInArrow(segments, segment).groupBy("origin").agg(
        F.max("total").alias("total"), F.max("fields").alias("fields"),
        F.collect_list(F.struct("number", "content")).alias("parts")).where("fields is not null")
    return files.mapInArrow(whole, RECORD).unionByName(grouped.mapInArrow(together, RECORD)).withColumns({
        "payload_bytes": F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes"),
        "payload_digest": F.coalesce(F.sha2("payload", 256), "payload_digest")})


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and say what each page's
    record holds."""
    archives = write_archives(read_table(spark, tables, "pages"), scratch_path(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
