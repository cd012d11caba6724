"""Conversion of ARC web archives, versions 1 and 2, to WARC.

An ARC file is a row of records, each a header line, as many bytes as the line declares
and a newline. The first record describes the file and names the version. WARC records
get identifiers, dates, types and digests made from what the ARC records hold.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscope.sources.shared import new_folder, store

# Fields of a record's header line, by the version in the file's first record.
FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD_SCHEMA = "url string, ip string, date string, type string, http string, payload binary, payload_bytes bigint, payload_digest string, source_key bigint"
KEY_FIELD = b"x-source-key:"  # the HTTP header that may carry a crawler's own number for the page


def _unzipped(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of an ARC file after its first, which only describes the file."""
    content, at, fields = _unzipped(content), 0, FIELDS[b"1"]
    while at < len(content):
        end = content.index(b"\n", at)
        line = content[at:end].rstrip(b"\r")
        if not line:  # files differ in how many newlines they put between records
            at = end + 1
            continue
        if line.startswith(b"filedesc:"):
            size = int(line.rsplit(b" ", 1)[1])
            version = content[end + 1:end + 1 + size].split(b" ", 1)[0].strip()
            if version not in FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = FIELDS[version]
        else:
            values = line.rsplit(b" ", len(fields) - 1)  # old URLs may hold spaces
            if len(values) != len(fields):
                raise ValueError(f"ARC header line with {len(values)} of {len(fields)} fields")
            head = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
            size = int(head["length"])
            yield head | {"body": content[end + 1:end + 1 + size]}
        if end + 1 + size > len(content):
            raise ValueError("ARC record shorter than its declared length")
        at = end + 1 + size


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their blank line, and the payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    head, blank, payload = body.partition(b"\r\n\r\n")
    return head + blank, payload


def parse_archives(archives: DataFrame) -> DataFrame:
    """A row per ARC record of files given as Spark's binaryFile source reads them (column content)."""
    schema = pa.schema([("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("type", pa.string()), ("http", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("source_key", pa.int64())])

    def row(record: dict) -> dict:
        http, payload = _split_http(record["body"])
        keys = [x[len(KEY_FIELD):] for x in http.split(b"\r\n") if x.lower().startswith(KEY_FIELD)]
        return {"url": record["url"], "ip": record["ip"], "date": record["date"], "type": record["type"], "http": http.decode("latin-1"),
                "payload": payload, "payload_bytes": len(payload), "source_key": int(keys[0]) if keys else None,
                "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in arc_records(content.as_py() or b""):
                    rows.append(row(record))
                    size += len(record["body"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("content").mapInArrow(run, RECORD_SCHEMA)


def _warc_id(*parts) -> F.Column:
    """A name-based identifier: the same record gets the same one in every run."""
    h = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def write_warc(records: DataFrame, path: str, revisit_from: int = 0, records_per_file: int = 5000) -> None:
    """Write parsed ARC records as gzipped WARC 1.1 files.

    Of the records with one payload of `revisit_from` bytes or more, that with the smallest
    source_key is a response and the others are revisits that refer to it and leave the
    payload out. Each record without a source_key is a response.
    """
    when = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    ident = _warc_id(F.col("url"), F.col("date"), F.col("source_key").cast("string"), F.col("payload_digest"))
    same = records.where(F.col("source_key").isNotNull() & (F.col("payload_bytes") >= revisit_from))
    firsts = store(same.groupBy(F.col("payload_digest").alias("_digest")).agg(
        F.min("source_key").alias("first_key"), F.min_by(ident, "source_key").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "first-payloads")
    full = records.join(firsts, F.col("payload_digest") == F.col("_digest"), "left").withColumn(
        "revisit", F.coalesce((F.col("source_key") > F.col("first_key")) & (F.col("payload_bytes") >= revisit_from), F.lit(False)))
    http = F.encode("http", "iso-8859-1")
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("payload")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(F.col("revisit"), "revisit").when(F.col("http") == "", "resource").otherwise("response")),
        field("WARC-Record-ID", ident), field("WARC-Date", when), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("WARC-Refers-To", F.when(F.col("revisit"), F.col("first_id"))),
        field("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("X-Payload-Length", F.col("payload_bytes")), field("X-Source-Key", F.col("source_key")),
        field("X-Refers-To-Key", F.when(F.col("revisit"), F.col("first_key"))),
        field("Content-Type", F.when(F.col("http") == "", F.col("type")).otherwise("application/http; msgtype=response")),
        field("Content-Length", F.length(block)), F.lit("\r\n"))
    # A record ends with two line breaks, so records are lines of a text file with that separator.
    (full.select(F.concat(F.encode(head, "utf-8"), block).cast("string")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row per WARC record: url, record_type, record_id, refers_to_id, source_key, refers_to_key, payload_bytes, payload_digest[, payload]."""
    names = {"url": "warc-target-uri", "record_type": "warc-type", "record_id": "warc-record-id", "refers_to_id": "warc-refers-to",
             "source_key": "x-source-key", "refers_to_key": "x-refers-to-key", "payload_bytes": "x-payload-length", "payload_digest": "warc-payload-digest"}
    numbers = {"source_key", "refers_to_key", "payload_bytes"}
    schema = pa.schema([(n, pa.int64() if n in numbers else pa.string()) for n in names] + [("payload", pa.binary())] * with_payload)

    def records(content: bytes) -> Iterator[dict]:
        content, at = _unzipped(content), 0
        while at < len(content):
            end = content.index(b"\r\n\r\n", at)
            head = dict(line.split(": ", 1) for line in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])
            head = {k.lower(): v for k, v in head.items()}
            size = int(head["content-length"])
            row = {n: head.get(f) for n, f in names.items()}
            row |= {n: int(row[n]) for n in numbers if row[n] is not None}
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            if with_payload:
                row["payload"] = None if row["record_type"] == "revisit" else _split_http(content[end + 4:end + 4 + size])[1]
            yield row
            at = end + 4 + size + 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(records(content.as_py())), schema=schema)

    columns = ", ".join(f"{n} {'bigint' if n in numbers else 'string'}" for n in names) + ", payload binary" * with_payload
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, columns)


def convert(archives: DataFrame, revisit_from: int = 0) -> DataFrame:
    """Convert ARC files to WARC files in a new shared folder and describe the records as read back."""
    path = new_folder(archives.sparkSession, "warc")
    write_warc(parse_archives(archives), path, revisit_from)
    return read_warc(archives.sparkSession, path, with_payload=False)
