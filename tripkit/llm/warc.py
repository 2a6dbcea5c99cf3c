"""Web archives: write page captures as WARC records and assemble them again.

A capture is a transaction of three records: the request, the response (or a
revisit that points to an earlier response with the same payload) and metadata.
Request and metadata name the response they belong to in WARC-Concurrent-To.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm import words

END = "\r\n\r\n"
# Captures in one archive file, which a reader holds in memory.
FILE_CAPTURES = 2000

RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: each five hexadecimal digits are four base32 digits."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, name: str, headers: list[Column], body: Column) -> Column:
    """One record without the blank lines that end it."""
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), _urn(F.col("page_id"), name),
                    F.lit("\r\nWARC-Target-URI: "), F.col("uri"), *headers, F.lit("\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit(END), body)


def _urn(page: Column, name: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(f":{name}>"))


def write(pages: DataFrame, path: str, smallest_shared: int = 0) -> None:
    """Write every page as a capture into gzip archives under ``path``.

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``. Of pages whose
    payloads are equal and have ``smallest_shared`` bytes or more, the one with
    the smallest id is stored and the others revisit it. NULL html is an empty
    payload and a NULL url an empty address; other columns are ignored.
    """
    body = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20").alias("uri"),
                        body.alias("html"))
    digests = page.select("page_id", base32_sha1(F.encode("html", "UTF-8")).alias("digest"), F.octet_length("html").alias("bytes"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    again = (digests.where(F.col("bytes") >= smallest_shared).join(first, "digest")
             .where("page_id <> first_id").select("page_id", "first_id"))
    page = page.join(again, "page_id", "left").withColumn("digest", base32_sha1(F.encode("html", "UTF-8")))
    revisit = F.col("first_id").isNotNull()
    concurrent = F.concat(F.lit("\r\nWARC-Concurrent-To: "), _urn(F.col("page_id"), "response"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.lit(END))
    refers = F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), _urn(F.col("first_id"), "response"))).otherwise(F.lit(""))
    records = [
        _record(F.lit("request"), "request", [concurrent], F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1"), F.lit(END))),
        _record(F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), "response",
                [F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), refers],
                F.when(revisit, http).otherwise(F.concat(http, F.col("html")))),
        _record(F.lit("metadata"), "metadata", [concurrent], F.concat(
            F.lit("page: "), F.col("page_id").cast("string"), F.lit("\r\npayloadLength: "),
            F.octet_length("html").cast("string"), F.lit("\r\n")))]
    (page.select(F.concat_ws(END, *records).alias("value")).write.option("lineSep", END)
     .option("compression", "gzip").option("maxRecordsPerFile", FILE_CAPTURES).text(path))


def _fields(block: bytes) -> dict[str, str]:
    """``name: value`` lines, names in lower case."""
    pairs = (line.partition(b":") for line in block.split(b"\r\n") if b":" in line)
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def records(content: bytes) -> Iterator[dict]:
    """Records of one archive file, compressed or not, found by their stated lengths.

    The file is unpacked record by record. One that breaks off, or whose packed
    data is damaged, ends with the last whole record before that.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                lines = []
                while (line := stream.readline()).strip():
                    lines.append(line)
                if not line:
                    return
                head = _fields(b"".join(lines))
                length = int(head.get("content-length", 0))
                body = stream.read(length)
                if len(body) < length:
                    return
                yield _row(head, body)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def _row(head: dict[str, str], body: bytes) -> dict:
    kind = head.get("warc-type")
    row = {"record_type": kind, "record_id": head.get("warc-record-id"), "concurrent_to": head.get("warc-concurrent-to"),
           "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
           "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "payload_bytes": None, "payload": None, "fields": []}
    if kind == "response":
        payload = body.partition(b"\r\n\r\n")[2]
        row |= {"payload": payload, "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    elif kind == "metadata":
        row["fields"] = list(_fields(body).items())
    return row


_ARROW = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()),
                    ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch.column(0):
            rows = []
            for row in records(value.as_py()):
                rows.append(row)
                if len(rows) == 600:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


def captures(spark: SparkSession, path: str) -> DataFrame:
    """Read archives and assemble each transaction into one nested row.

    Returns ``record_id``, ``target_uri``, ``record_type`` (response or revisit),
    ``refers_to``, ``response`` (digest, bytes, payload), ``request`` (its record
    id) and ``metadata`` (its fields). A capture without request or metadata has
    NULL there. A revisit has no payload; its digest is the one it states.
    """
    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, RECORD)
    main = found.where("record_type in ('response', 'revisit')").select(
        "record_id", "target_uri", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    of = lambda kind, *columns: (found.where(F.col("record_type") == kind).where("concurrent_to is not null")
                                 .select(F.col("concurrent_to").alias("record_id"), *columns))
    request = of("request", F.struct(F.col("record_id").alias("record_id")).alias("request"))
    metadata = of("metadata", F.col("fields").alias("metadata"))
    return (main.join(request, "record_id", "left").join(metadata, "record_id", "left")
            .select("record_id", "target_uri", "record_type", "refers_to",
                    F.struct("payload_digest", "payload_bytes", "payload").alias("response"), "request", "metadata"))
