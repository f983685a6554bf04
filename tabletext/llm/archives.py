"""Legacy ARC archives converted to WARC, and WARC archives read back.

An ARC file starts with a version record; its version decides which fields the
header line of every record has.  The last field is the length of the record's
content, which may hold anything.  Conversion keeps the content and adds what
WARC asks for: record ids, ISO timestamps, record types and SHA-1 digests.  Of
records with equal payloads one is a full response and the others revisit it.

Every record is a gzip member of its own, so that tools can read single records
by their offset.  Spark's own text writer joins the members, so a failed task
leaves no half-written file behind.

A NULL field of a record is left out of its WARC header.  Repeated records are
all kept, with the same id and type.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletext.session import checkpoint_root

# Header fields by ARC version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema([
    ("type", pa.string()), ("record_id", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()),
    ("content_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
    ("http_headers", pa.binary()), ("payload", pa.binary()),
])
_SPARK_RECORDS = (
    "type string, record_id string, url string, ip string, date string, content_type string, payload_digest string,"
    " refers_to string, http_headers binary, payload binary"
)


def sha1_digest(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their closing blank line, and the payload after them."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, end, payload = content.partition(b"\r\n\r\n")
    return head + end, payload


def _stream(data: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _arc_date(date: str) -> str:
    """``yyyyMMddHHmmss``, or a beginning of it, as an ISO timestamp."""
    d = (date if date.isdigit() and len(date) >= 4 else "1970")[:14]
    d += "00000101000000"[len(d) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def arc_records(data: bytes) -> Iterator[dict]:
    """The records of one ARC file, plain or gzipped, after its version record.

    Lines that are no header of the current version are skipped.  A record
    whose declared length runs over the end of the file keeps what there is.
    """
    stream, version = _stream(data), 1
    while line := stream.readline():
        at_start = line.startswith(b"filedesc:")
        names = ARC_FIELDS[version]
        fields = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", 4 if at_start else len(names) - 1)
        if not fields[-1].isdigit() or not at_start and len(fields) < len(names):
            continue
        content = stream.read(int(fields[-1]))
        if at_start:
            stated = content.split(b" ", 1)[0].decode("ascii", "replace")
            version = int(stated) if stated.isdigit() and int(stated) in ARC_FIELDS else 1
            continue
        record = dict(zip(names, fields))
        headers, payload = split_http(content)
        digest = sha1_digest(payload)
        name = hashlib.md5("\n".join([*fields, digest]).encode() + headers).hexdigest()
        yield {
            "type": "response" if headers else "resource",
            "record_id": f"<urn:uuid:{name[:8]}-{name[8:12]}-{name[12:16]}-{name[16:20]}-{name[20:]}>",
            "url": record["url"], "ip": record["ip"], "date": _arc_date(record["date"]), "content_type": record["content_type"],
            "payload_digest": digest, "refers_to": None, "http_headers": headers, "payload": payload,
        }


def warc_records(data: bytes) -> Iterator[dict]:
    """The response, resource and revisit records of one WARC file, plain or gzipped."""
    stream = _stream(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        headers, payload = split_http(stream.read(int(fields.get("content-length", 0))))
        if fields.get("warc-type") in ("response", "resource", "revisit"):
            yield {
                "type": fields["warc-type"], "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
                "ip": fields.get("warc-ip-address"), "date": fields.get("warc-date"), "content_type": fields.get("content-type"),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                "refers_to": fields.get("warc-refers-to"), "http_headers": headers, "payload": payload,
            }


def _parsed(records: Callable[[bytes], Iterator[dict]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in records(content.as_py()):
                    rows.append(record)
                    held += len(record["payload"])
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    return run


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files at ``path``, described as WARC describes them."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed(arc_records), _SPARK_RECORDS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files at ``path``; a revisit has headers but no payload."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parsed(warc_records), _SPARK_RECORDS)


def with_revisits(records: DataFrame, prefer: Column, *, least_bytes: int = 0) -> DataFrame:
    """Mark all but one of the responses with equal payloads as revisits of that one.

    The record with the largest ``prefer`` stays a response.  Payloads shorter
    than ``least_bytes`` are left alone, and repeated records stay responses
    together.  A NULL ``prefer`` is the smallest.
    """
    checkpoint_root(records.sparkSession)
    large = (F.col("type") == "response") & (F.octet_length("payload") >= least_bytes)
    marked = records.withColumn("_rank", F.struct(prefer.alias("a"), F.col("record_id").alias("b")))
    first = (
        marked.where(large).groupBy("payload_digest").agg(F.max("_rank").alias("_first"))
        .select(F.col("payload_digest").alias("_digest"), F.col("_first.b").alias("_response"))
        .checkpoint()  # read from files, so that Spark can split a payload that very many records have
    )
    joined = marked.join(first, large & (F.col("payload_digest") == F.col("_digest")), "left")
    revisit = F.coalesce(F.col("_response") != F.col("record_id"), F.lit(False))
    changed = {
        "type": F.when(revisit, "revisit").otherwise(F.col("type")),
        "refers_to": F.when(revisit, F.col("_response")),
        "payload": F.when(revisit, F.lit(b"")).otherwise(F.col("payload")),
    }
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in records.columns])


def _without_last_byte(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as gzip members that lack their last byte, which is always zero.

    A member ends with the length of its content, lowest byte first, so only
    contents of 16 MB and more can end otherwise; an empty member follows those.
    """
    for batch in batches:
        members = []
        for record in batch.column(0):
            member = gzip.compress(record.as_py(), 6, mtime=0)
            members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files, one gzip member a record, into the new folder ``path``."""
    block = F.concat(*[F.coalesce(part, F.lit(b"")) for part in ("http_headers", "payload")])
    is_http = F.octet_length("http_headers") > 0
    fields = {
        "WARC-Type": F.col("type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Profile": F.when(F.col("type") == "revisit", REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        "Content-Type": F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    # a field without a value is left out
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    end = F.lit(RECORD_END).cast("binary")
    record = F.concat(lines.cast("binary"), end, block, end)
    members = records.select(record.alias("value")).mapInArrow(_without_last_byte, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


def convert_arc(spark: SparkSession, arc: str, warc: str, prefer: Column, *, least_bytes: int = 0) -> None:
    """Convert the ARC files at ``arc`` to WARC files in the new folder ``warc``."""
    write_warc(with_revisits(read_arc(spark, arc), prefer, least_bytes=least_bytes), warc)
