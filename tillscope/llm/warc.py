"""Web archives: write captures as WARC files, and assemble their records into captures again.

A capture is a transaction of several records: the request, the response (or a
revisit, when an identical payload is already archived) and metadata, tied
together by their concurrent-to identifiers. Files are written by Spark's own text
writer, so they are committed as a whole on any storage it reaches.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.storage import written

LEAST_REVISIT_BYTES = 1_000
"""Smaller payloads are stored again rather than referred to."""

RECORDS_PER_FILE = 30_000
BATCH_BYTES = 8 << 20

RECORDS = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, http_head string, payload binary"
)


def _lines(*lines: Column | str) -> Column:
    return F.concat(*[part for line in lines for part in (F.lit(line) if isinstance(line, str) else line, F.lit("\r\n"))])


def _record_id(kind: str, source_id: Column) -> Column:
    return F.regexp_replace(F.md5(F.concat(F.lit(f"{kind} "), source_id.cast("string"))), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    kind = F.lit(kind) if isinstance(kind, str) else kind
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = _lines("WARC/1.1", field("WARC-Type", kind), field("WARC-Record-ID", record_id), f"WARC-Date: {date}", field("WARC-Target-URI", F.col("uri")), f"Content-Type: {content_type}")
    return F.concat(head, *headers, _lines(field("Content-Length", F.octet_length(block).cast("string")), ""), block)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Archive every page as a request, a response or revisit, and a metadata record.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with the largest id
    is a response and the others are revisits that refer to it. A null payload is
    empty; a null url becomes a ``urn:page:`` name, and white space and control
    characters in urls are left out. Ids must be distinct and not null.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    uri = F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", ""), F.concat(F.lit("urn:page:"), F.col(page_id).cast("string")))
    pages = pages.select(F.col(page_id).alias("page_id"), uri.alias("uri"), payload.alias("payload"))
    marks = written(pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")).where(F.col("size") >= LEAST_REVISIT_BYTES))
    repeated = marks.groupBy("digest", "size").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = written(marks.join(repeated, ["digest", "size"]).where("page_id <> original").select("page_id", "original"))
    response, revisit = _record_id("response", F.col("page_id")), F.col("original").isNotNull()
    crlf = F.lit("\r\n")
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.octet_length("payload").cast("string"))), crlf)
    path = F.coalesce(F.nullif(F.regexp_extract("uri", "^[^:/]+://[^/]*(/.*)$", 1), F.lit("")), F.lit("/"))
    request = F.concat(_lines(F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1")), F.concat(F.lit("Host: "), F.regexp_extract("uri", "^[^:/]+://([^/]*)", 1))), crlf)
    refers = F.when(revisit, _lines(F.concat(F.lit("WARC-Refers-To: "), _record_id("response", F.col("original"))), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")).otherwise("")
    digest = _lines(F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("payload")))
    concurrent = _lines(F.concat(F.lit("WARC-Concurrent-To: "), response))
    records = F.array(
        _record("request", _record_id("request", F.col("page_id")), "application/http; msgtype=request", request, concurrent),
        _record(F.when(revisit, "revisit").otherwise("response"), response, "application/http; msgtype=response", F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))), digest, refers),
        _record("metadata", _record_id("metadata", F.col("page_id")), "application/warc-fields", _lines(F.concat(F.lit("source-id: "), F.col("page_id").cast("string"))), concurrent),
    )
    archive = pages.join(revisits, "page_id", "left").select(F.explode(records).alias("value"))
    archive.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _parse(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file, in order."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields.setdefault(name.strip().lower().decode(), value.strip().decode("utf-8", "replace"))
        block = file.read(int(fields.get("content-length", 0)))
        is_http = fields.get("content-type", "").startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        yield {
            "record_id": fields.get("warc-record-id"),
            "type": fields.get("warc-type"),
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "payload_digest": fields.get("warc-payload-digest"),
            "http_head": head.decode("utf-8", "replace") if is_http else None,
            "payload": payload,
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files below a folder, gzipped or plain, read a record at a time."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    schema = pa.schema([(name, pa.binary() if name == "payload" else pa.string()) for name in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_buffer()
                file = pa.BufferReader(raw)
                file = gzip.GzipFile(fileobj=file) if raw.slice(0, 2).to_pybytes() == b"\x1f\x8b" else file
                rows, size = [], 0
                for record in _parse(io.BufferedReader(file, 1 << 16)):
                    rows.append(record)
                    size += len(record["payload"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, request, response and metadata.

    Records meet at the response's id, which requests and metadata name as
    concurrent; all three sides come together in one shuffle. A capture without some
    record has null there. Of repeated records of a kind the first by id counts.
    """
    http = F.struct("record_id", "target_uri", "date", "http_head")
    answer = F.struct("record_id", "type", "target_uri", "date", "refers_to", "payload_digest", "http_head", "payload")
    kind = lambda name, value: F.min(F.when(F.col("type").isin(name if isinstance(name, list) else [name]), value))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        kind("request", http).alias("request"),
        kind(["response", "revisit"], answer).alias("response"),
        kind("metadata", F.struct("record_id", F.col("payload").cast("string").alias("fields"))).alias("metadata"),
    )
