"""Convert legacy ARC archives to WARC.

An ARC file is a version block followed by records, each one header line and
as many bytes as the line declares.  The version block says how many fields
the line has: URL, address, date, type and length in version 1; result code,
checksum, location, offset and file name besides in version 2.

WARC records get an identifier derived from the archive and offset, the ISO
form of the 14-digit date, a type and a SHA-1 digest of the payload.  Of
captures with equal payloads one is written whole and the others refer to it.
Archives are written through Spark's text writer: a record's last line feed is
the writer's line end, so the files are plain WARC on any file system.
"""

from __future__ import annotations

import gzip
import hashlib
import logging
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.store import stored

log = logging.getLogger(__name__)

#: Place of the date, type and length in a header line, by version.
ARC_FIELDS = {b"1": (2, 3, 4), b"2": (2, 3, 9)}
#: Payloads below this size are always written whole.
LEAST_SHARED = 1000
#: Bytes of records handed on at a time.
BATCH_BYTES = 4 << 20
RECORDS_PER_FILE = 20_000

_CAPTURE = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("address", pa.string()),
                      ("date", pa.string()), ("type", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])
_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("url", pa.string()), ("date", pa.string()), ("head", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Response headers with their blank line, and the payload; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[:end + 4], block[end + 4:])


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The captures of one ARC file.

    Declared lengths are trusted: payloads may hold anything, header-like lines
    too.  A record cut off by the end of the file keeps what is there.  A line
    that is no header ends the file, since nothing after it can be located; a
    warning then names the file and the place.
    """
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].rstrip(b"\r").split(b" ")
        if line[0].startswith(b"filedesc:"):
            version = content[end + 1:end + 2]
            length = int(line[-1])
            fields = ARC_FIELDS.get(version, ARC_FIELDS[b"1"])
            at = end + 1 + length
            continue
        if end < 0 or len(line) <= fields[2] or not line[-1].isdigit():
            log.warning("%s: no record header at byte %d; the last %d bytes are not read", name, at, len(content) - at)
            return
        length = int(line[-1])
        head, payload = _http_parts(content[end + 1:end + 1 + length])
        digits = re.sub(rb"\D", b"", line[fields[0]]).ljust(14, b"0").decode()
        date = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"
        yield (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>", _text(line[0]), _text(line[1]), date,
               _text(line[fields[1]]), head, payload)
        at = end + 1 + length


def warc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC file; digests of whole payloads are taken anew."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        if end < 0 or not content.startswith(b"WARC/", at):
            return
        named = dict(x.split(": ", 1) for x in _text(content[at:end]).split("\r\n")[1:])
        length = int(named["Content-Length"])
        head, payload = _http_parts(content[end + 4:end + 4 + length])
        kind = named["WARC-Type"]
        digest = (named["WARC-Payload-Digest"].removeprefix("sha1:") if kind == "revisit"
                  else hashlib.sha1(payload).hexdigest())
        yield (named["WARC-Record-ID"], kind, named.get("WARC-Refers-To"), named.get("WARC-Target-URI"),
               named["WARC-Date"], head, None if kind == "revisit" else len(payload), digest)
        at = end + 8 + length


def _parsed(spark: SparkSession, path: str, parse, schema: pa.Schema, fields: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in parse(name.as_py(), _unpacked(content.as_py())):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                         schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                     schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, fields)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture of the ARC files below ``path``, plain or gzipped.

    A file is parsed as a whole; they are some 100 MB by convention.
    """
    return _parsed(spark, path, arc_records, _CAPTURE, "record_id string, url string, address string, date string, "
                   "type string, head binary, payload binary")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files below ``path``.

    ``head`` holds the HTTP response headers.  A revisit has no payload of its
    own: its digest is that of the record it refers to, its size null.
    """
    return _parsed(spark, path, warc_records, _RECORD, "record_id string, record_type string, refers_to string, "
                   "url string, date string, head binary, payload_bytes long, payload_digest string")


def write_warc(captures: DataFrame, path: str, latest: Column, least_shared: int = LEAST_SHARED) -> None:
    """Write the captures of ``read_arc`` as gzipped WARC files.

    Of captures with equal payloads of at least ``least_shared`` bytes the one
    with the greatest ``latest`` (ties: record id) is a response and the others
    are revisits of it.
    """
    captures = captures.withColumn("digest", F.sha1("payload"))
    shared = (captures.filter(F.length("payload") >= least_shared)
              .select("digest", F.struct(latest.alias("latest"), "record_id").alias("capture"))
              .groupBy("digest").agg(F.max("capture").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("digest", F.col("first.record_id").alias("original")))
    captures = captures.join(stored(shared, "warc-originals"), "digest", "left")
    again = F.col("original") != F.col("record_id")
    body = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.length("head") > 0

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "revisit").when(http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("address")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(
            field("WARC-Refers-To", F.col("original")),
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
        .otherwise(""),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("type"))),
        field("Content-Length", F.length(body).cast("string")), F.lit("\r\n"))
    record = F.concat(header.cast("binary"), body, F.lit("\r\n\r").cast("binary"))
    captures.select(record.cast("string").alias("value")).write.options(
        lineSep="\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``original_head`` to the records of ``read_warc``; revisits take the payload size of their original."""
    wholes = records.filter("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("head").alias("original_head"),
        F.col("payload_bytes").alias("original_bytes"))
    named = records.filter("refers_to is not null").select("refers_to").distinct()
    originals = stored(wholes.join(named, "refers_to", "left_semi"), "warc-referred")
    return (records.join(originals, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
