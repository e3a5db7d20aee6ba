"""Web archives (WARC 1.1): writing pages as captures, and assembling captures from records.

A capture is up to three records: the request, the response (or a revisit, if an earlier capture has
the same payload) and metadata. Request and metadata name the response in ``WARC-Concurrent-To``;
that is what brings the records of a capture together again, in whatever file and order they are.

Archives are written by Spark's text writer, so they may lie on any file system that Spark reaches,
and a task that runs again leaves no second copy.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.session import checkpoint_root

# Payloads of at least this many bytes are stored once; later captures of them are revisits.
MIN_REVISIT_BYTES = 0
# Bytes in one archive file before compression, so that a task can hold a file; a larger capture is alone.
FILE_BYTES = 500_000_000
# Larger captures get files of their own, or a few of them would make all files short.
LARGE_BYTES = 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"

RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, uri string, date string, "
    "payload_digest string, payload_bytes bigint, fields map<string, string>, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 characters. Each 5 hexadecimal digits are 4 base32 digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(headers: list[tuple[str, str | Column]], block: Column) -> Column:
    """A record's text without the two line ends that close it."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF)) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF + CRLF))
    return F.concat(F.lit("WARC/1.1" + CRLF), *lines, length, block)


def write_captures(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Writes each page as a capture to new archive files in ``path``.

    The payload is the page's text in UTF-8, empty if it is null. Of pages with equal payloads of at
    least ``min_revisit_bytes``, the one with the smallest id is a response and the others revisit
    it. Line ends in addresses are percent-encoded and a null address is empty. A page without an id
    has no record name and is left out; pages with one id have the same record names. No file holds
    more than ``FILE_BYTES`` before compression, unless a single capture does.
    """
    checkpoint_root(pages.sparkSession)
    body = F.coalesce(F.col(html), F.lit(""))
    address = F.coalesce(F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(""))
    own = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).cast("bigint").alias("id"), address.alias("uri"), body.alias("body"), payload_digest(body).alias("digest")
    )
    # Only payloads that repeat are stored for the join, so that it can split a very common one.
    repeated = (
        own.where(F.octet_length("body") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("digest", "first").checkpoint()
    )
    name = lambda kind, number=F.col("id"): F.concat(F.lit("<urn:capture:"), number.cast("string"), F.lit(f":{kind}>"))
    common = [("WARC-Date", date), ("WARC-Target-URI", F.col("uri"))]
    size = F.octet_length("body").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), size, F.lit(CRLF + CRLF))
    answer = [("WARC-Record-ID", name("response")), *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))]
    answer.append(("Content-Type", "application/http; msgtype=response"))
    revisit = [("WARC-Type", "revisit"), ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", name("response", F.col("first")))]
    records = [
        _record(
            [("WARC-Type", "request"), ("WARC-Record-ID", name("request")), ("WARC-Concurrent-To", name("response")), *common,
             ("Content-Type", "application/http; msgtype=request")],
            F.concat(F.lit("GET "), F.col("uri"), F.lit(f" HTTP/1.1{CRLF}{CRLF}")),
        ),
        F.when(F.col("first") < F.col("id"), _record([*revisit, *answer], http)).otherwise(
            _record([("WARC-Type", "response"), *answer], F.concat(http, F.col("body")))
        ),
        _record(
            [("WARC-Type", "metadata"), ("WARC-Record-ID", name("metadata")), ("WARC-Concurrent-To", name("response")), *common,
             ("Content-Type", "application/warc-fields")],
            F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit(CRLF)),
        ),
    ]
    # A capture has its payload once, its address in four places, and about 1,500 bytes of header lines.
    length = F.octet_length("body") + 4 * F.octet_length("uri") + 2000
    large = length > LARGE_BYTES
    longest = own.agg(F.max(F.when(~large, length)), F.max(F.when(large, length))).first()
    captures = own.join(repeated, "digest", "left")
    for mode, of_size, most in [("error", ~large, longest[0] or 1), ("append", large, longest[1])]:
        if most:
            (
                captures.where(of_size).select(F.concat_ws(CRLF + CRLF, *records))
                .write.mode(mode).option("lineSep", CRLF + CRLF).option("compression", "gzip")
                .option("maxRecordsPerFile", max(FILE_BYTES // most, 1)).text(path)
            )


def _fields(lines: bytes) -> dict[str, str]:
    """Names (in lower case) and values of header lines."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_archive(content: bytes, payloads: bool = True) -> Iterator[dict]:
    """The records of an archive file, compressed or not, one at a time."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        head = _fields(b"".join(lines))
        block = stream.read(int(head["content-length"]))
        kind, fields, payload = head.get("warc-type"), {}, block
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(http.partition(b"\r\n")[2])
        elif head.get("content-type") == "application/warc-fields":
            fields, payload = _fields(block), b""
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        if kind == "revisit":
            digest, size = head.get("warc-payload-digest", "").removeprefix("sha1:"), int(fields.get("content-length", 0))
        yield {
            "type": kind, "record_id": head.get("warc-record-id"), "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"), "uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "payload_digest": digest, "payload_bytes": size, "fields": list(fields.items()), "payload": payload if payloads else None,
        }


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; ``payloads=False`` leaves their content out."""
    texts = "type", "record_id", "concurrent_to", "refers_to", "uri", "date", "payload_digest"
    schema = pa.schema(
        [*((x, pa.string()) for x in texts), ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py(), payloads):
                    rows.append(record)
                    size += 1000 + len(record["payload"] or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture`` (the record that the others name), ``request``, ``response``
    (a response or revisit) and ``metadata``, each a struct or null.

    A record that names no other is a capture's own. If several records of a capture have the same
    role, that with the smallest record id counts, so a capture's size stays bounded.
    """
    whole = F.struct("record_id", *[c for c in records.columns if c not in ("record_id", "fields")], F.map_entries("fields").alias("fields"))
    roles = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        *[F.min(F.when(F.col("type").isin(kinds), whole)).alias(role) for role, kinds in roles.items()]
    )


def capture_summary(captures: DataFrame) -> DataFrame:
    """Per page its id, full payload's size and digest, record type and the page that it revisits."""
    fields = F.map_from_entries("metadata.fields")
    return captures.select(
        fields["page-id"].cast("bigint").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"^<urn:capture:(-?\d+):", 1).cast("bigint").alias("refers_to"),
        F.col("response.uri").alias("url"),
    )
