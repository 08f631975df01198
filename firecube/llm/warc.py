"""Web archives (WARC 1.1) without repeated payloads.

Only headers are shuffled by payload digest.  Of all records with the same
payload one stays a response; the others become revisit records that refer to
it and carry no payload.  Archives are written and read through Spark's text
source with the record separator as line separator, so any store that Spark
reaches will do, and readers stream each file with bounded memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firecube.session import new_work_dir

END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def base32_digest(digest: Column) -> Column:
    """A SHA-1 given in hexadecimal digits, in base32 as archives write it."""
    letters = []
    for i in range(8):
        value = F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(value, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive records for ``pages`` (page_id, url, payload): one response per distinct payload.

    The record with the largest page_id is the response; the others revisit
    it.  Payloads under ``min_bytes`` are always responses.  Repeated rows of
    the responding page are all responses; a NULL payload is an empty one.
    """
    full = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    full = full.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_bytes", F.length("payload").cast("bigint"))
    heads = full.drop("payload")
    large = F.col("payload_bytes") >= min_bytes
    first = heads.where(large).groupBy(F.col("payload_digest").alias("_digest")).agg(F.max("page_id").alias("_first"))
    # A digest that only its own response holds needs no revisit.
    revisits = heads.where(large).join(first, F.col("payload_digest") == F.col("_digest")).where(
        ~F.col("page_id").eqNullSafe(F.col("_first")))
    chosen = full.where(large).join(
        first, (F.col("payload_digest") == F.col("_digest")) & F.col("page_id").eqNullSafe(F.col("_first")), "left_semi")
    none = F.lit(None)
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    response = lambda df: df.withColumn("record_type", F.lit("response")).withColumn("refers_to", none.cast("bigint")).select(columns)
    revisit = revisits.withColumn("record_type", F.lit("revisit")).withColumn("refers_to", F.col("_first")).withColumn(
        "payload", none.cast("binary")).select(columns)
    out = response(chosen).unionByName(revisit)
    if min_bytes > 0:
        out = out.unionByName(response(full.where(~large)))
    return out.withColumn("payload_digest", base32_digest(F.col("payload_digest")))


def write_archives(records: DataFrame, path: str, written: datetime | None = None) -> None:
    """Write records of :func:`resolve_revisits` as gzipped archives below ``path``, with fresh headers."""
    stamp = (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.concat(F.encode(http, "utf-8"), F.coalesce("payload", F.lit(b"")))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", urn(F.col("page_id"))),
        F.lit(f"\r\nWARC-Date: {stamp}"), optional("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("record_type") == "revisit", F.concat(
            F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"), line("WARC-Refers-To", urn(F.col("refers_to"))))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        line("Content-Length", F.length(block).cast("string")), F.lit(END))
    record = F.concat(F.encode(header, "utf-8"), block).cast("string")
    records.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple]:
    """Records of one or more archives, given as the byte runs between record separators."""
    end = END.encode()
    buffer = bytearray()
    header: dict[str, str] | None = None
    need = 0
    for chunk in chunks:
        buffer += chunk
        buffer += end
        while True:
            if header is None:
                skip = len(buffer) - len(buffer.lstrip(b"\r\n"))
                del buffer[:skip]
                stop = buffer.find(end)
                if stop < 0:
                    break
                lines = buffer[:stop].decode("utf-8", "replace").split("\r\n")
                header = dict(x.split(": ", 1) for x in lines[1:] if ": " in x)
                need = int(header["Content-Length"])
                del buffer[:stop + len(end)]
            if len(buffer) < need:
                break
            block = bytes(buffer[:need])
            del buffer[:need]
            yield _record(header, block)
            header = None


def _record(header: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(END.encode())
    number = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>", header.get(name, ""))) else None
    revisit = header["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    digest = (header["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    return (number("WARC-Record-ID"), header.get("WARC-Target-URI"), header["WARC-Type"], number("WARC-Refers-To"),
            size, digest, None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``; digests of responses are computed from their payload."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        rows: list[tuple] = []
        size = 0
        for row in parse_records(v.as_py() for b in batches for v in b.column(0)):
            rows.append(row)
            size += row[4]
            if len(rows) >= 2000 or size > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    lines = spark.read.option("lineSep", END).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to deduplicated archives and list what they hold."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = new_work_dir(spark, "archives")
    write_archives(resolve_revisits(pages.select("page_id", "url", F.encode(F.col("html"), "utf-8").alias("payload"))), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
