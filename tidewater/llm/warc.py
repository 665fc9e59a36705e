"""WARC archives of web pages: write them, read them back, reassemble each capture.

A page becomes three records: the response (or, for a payload that another page's response
already holds, a revisit), the request, and metadata.  The last two name the first as
concurrent to them.  Reading joins the three again into one nested row per capture.
Records are written by Spark's own text writer, since headers and HTML are UTF-8.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import col, staged
from tidewater.session import shared_dir

CRLF = "\r\n"
DATE = "2025-01-01T00:00:00Z"


def sha1_base32(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*parts: object) -> str:
    """A record name that depends on nothing but ``parts``."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.md5(repr(parts).encode('utf-8', 'surrogatepass')).digest())}>"


def record(kind: str, name: str, target: str, media: str, block: str, **more: str | None) -> str:
    """One record without its closing blank lines."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": DATE, "WARC-Target-URI": target,
              **{k.replace("_", "-"): v for k, v in more.items() if v}, "Content-Type": media,
              "Content-Length": len(block.encode())}
    return CRLF.join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), "", block])


def page_records(page_id: object, url: str | None, html: str | None, first_id: object, first_url: str | None) -> Iterator[str]:
    """Response or revisit, request and metadata record of a page whose payload ``first_id`` holds."""
    html, payload = html or "", (html or "").encode()
    digest, target = sha1_base32(payload), quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%")
    name, revisit = record_id("page", page_id, url, digest), (page_id, url) != (first_id, first_url)
    http = CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""])
    yield record("revisit" if revisit else "response", name, target, "application/http;msgtype=response", http + html * (not revisit),
                 WARC_Payload_Digest=f"sha1:{digest}",
                 WARC_Refers_To=revisit and record_id("page", first_id, first_url, digest),
                 WARC_Profile=revisit and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    path = re.match(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)", target)
    ask = CRLF.join([f"GET {path[2] or '/'} HTTP/1.1", f"Host: {path[1] or ''}", "", ""])
    yield record("request", record_id("request", name), target, "application/http;msgtype=request", ask, WARC_Concurrent_To=name)
    about = {"page-id": page_id, "original-page-id": first_id if revisit else None}
    yield record("metadata", record_id("metadata", name), target, "application/warc-fields",
                 "".join(f"{k}: {v}{CRLF}" for k, v in about.items() if v is not None), WARC_Concurrent_To=name)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 30_000) -> None:
    """Write gzipped WARC files for ``pages`` (page_id, url, html) to the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest page_id
    (then url) is the response and the others revisit it; rows that tie in both are all
    responses.  A null html is an empty payload, a null page_id the smallest.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    firsts = rows.groupBy("sha1").agg(F.max(F.struct("page_id", "url")).alias("first"))
    own = F.octet_length("html") < least_bytes
    rows = rows.join(firsts, "sha1").select(
        "page_id", "url", "html", F.when(own, F.struct("page_id", "url")).otherwise(F.col("first")).alias("first"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64).to_pylist()
                made = [r for p in part for r in page_records(p["page_id"], p["url"], p["html"], *p["first"].values())]
                yield pa.RecordBatch.from_pydict({"value": made})

    (rows.mapInArrow(build, "value string").write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record, one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields.get("content-length", 0)))


RECORD = ("record_id string, kind string, concurrent_to string, refers_to string, target string, payload_bytes long, "
          "payload_digest string, intact boolean, fields map<string,string>, payload binary")


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives under ``path``, plain or gzipped.

    Of a response ``payload_digest`` is computed from the payload, and ``intact`` says if it
    is the declared one; a revisit only has what it declares.
    """
    def row(head: dict[str, str], block: bytes) -> dict:
        kind, declared = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:")
        out = {"record_id": head.get("warc-record-id"), "kind": kind, "concurrent_to": head.get("warc-concurrent-to"),
               "refers_to": head.get("warc-refers-to"), "target": head.get("warc-target-uri")}
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
            digest = sha1_base32(payload) if kind == "response" else declared
            out |= {"payload_bytes": len(payload) if kind == "response" else length and int(length[1]), "payload_digest": digest,
                    "intact": not declared or digest == declared, "payload": payload if with_payload else None}
        elif kind == "metadata":
            pairs = (x.partition(":") for x in block.decode("utf-8", "replace").splitlines())
            out["fields"] = [(k.strip(), v.strip()) for k, _, v in pairs if k.strip()]
        return out

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in rows], f.type) for f in shape], schema=shape)

        for batch in batches:
            for content in batch.column(0):
                raw, rows, size = content.as_buffer(), [], 0
                stream = pa.BufferReader(raw)
                archive = gzip.open(stream) if raw[:2].to_pybytes() == b"\x1f\x8b" else io.BufferedReader(stream)
                for head, block in parse_records(archive):
                    rows.append(row(head, block))
                    size += len(block) + 500
                    if size > 4_000_000:
                        yield flush(rows)
                        rows, size = [], 0
                yield flush(rows)

    text = pa.string()
    shape = pa.schema([*((n, text) for n in ("record_id", "kind", "concurrent_to", "refers_to", "target")),
                       ("payload_bytes", pa.int64()), ("payload_digest", text), ("intact", pa.bool_()),
                       ("fields", pa.map_(text, text)), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit with nested ``response``, ``request`` and ``metadata``.

    A capture without one of the latter has a null there; repeated responses stay repeated.
    """
    records = staged(records, "warc-records")
    shown = F.struct(*(c for c in records.columns if c not in ("fields", "concurrent_to")))

    def beside(kind: str, value) -> DataFrame:
        own = records.where((F.col("kind") == kind) & F.col("concurrent_to").isNotNull())
        return own.select(F.col("concurrent_to").alias("id"), value.alias(kind)).dropDuplicates(["id"])

    return (records.where(F.col("kind").isin("response", "revisit"))
            .select(F.col("record_id").alias("id"), shown.alias("response"))
            .join(beside("request", F.struct("record_id", "target")), "id", "left")
            .join(beside("metadata", F.struct("record_id", "fields")), "id", "left"))


def archived(pages: DataFrame, least_bytes: int = 0, with_payload: bool = False) -> DataFrame:
    """Write ``pages`` to archives in the cluster's shared folder and return their captures."""
    spark = pages.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(pages.select(*map(col, ("page_id", "url", "html"))), path, least_bytes)
    return captures(read_records(spark, path, with_payload))
