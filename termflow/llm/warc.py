"""Web archives: writing captures as WARC records and assembling transactions from them.

A capture is written as three records: the request, the response (or, for a
payload that an earlier page already holds, a revisit that refers to it) and
metadata; request and metadata name the response in ``WARC-Concurrent-To``.
Reading parses any WARC file by content lengths and joins the records of a
transaction into one nested row.

Defined results for odd input: a null payload or address is empty; rows that
repeat page id, address and payload are one capture; pages without an id keep
a null id; records without a counterpart leave that part null; an empty table
gives empty archives and an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.session import fresh_path, ship_to_executors
from termflow.sources.tables import read_table

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string,"
    " payload_digest string, payload binary"
)
HEADER_FIELDS = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 << 20


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1: every five hex digits give four base32 digits."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    digits = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, *parts: Column) -> Column:
    key = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *(p.alias(f"p{i}") for i, p in enumerate(parts)))))
    return F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: str, record_id: Column, content_type: str, content: Column, *headers: tuple[str, Column]) -> Column:
    """One record without its last line break, which the writer adds."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: "), record_id]
    for name, value in (("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *headers):
        lines += [F.lit(f"\r\n{name}: "), value]
    lines += [F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "), F.octet_length(content).cast("string")]
    return F.concat(*lines, F.lit("\r\n\r\n"), content, F.lit("\r\n"))


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 0,
) -> None:
    """Write every page as gzip-compressed WARC files into a new folder.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes the
    one with the smallest id holds the payload and the others revisit it.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    captures = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        payload.alias("payload"),
        sha1_base32(payload).alias("digest"),
    )
    first = captures.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.min(F.struct("id", "url")).alias("first")
    )
    first_id = _record_id("response", F.col("first.id"), F.col("first.url"), F.col("digest"))
    own_id = _record_id("response", F.col("id"), F.col("url"), F.col("digest"))
    known = captures.join(first, "digest", "left").withColumn("own", own_id).withColumn(
        "revisits", F.coalesce(first_id != F.col("own"), F.lit(False))
    )
    uri, digest = ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    response = _record(
        "response", F.col("own"), "application/http; msgtype=response", F.concat(head, "payload"), uri, digest
    )
    revisit = _record(
        "revisit", F.col("own"), "application/http; msgtype=response", head, uri, digest,
        ("WARC-Refers-To", first_id), ("WARC-Profile", F.lit(REVISIT_PROFILE)),
    )
    host = F.regexp_extract("url", r"^(?:[a-z]+://)?([^/?#]*)", 1)
    path = F.regexp_extract("url", r"^(?:[a-z]+://)?[^/?#]*([^#]*)", 1)
    asked = F.concat(
        F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n"))
    concurrent = ("WARC-Concurrent-To", F.col("own"))
    request_id, about_id = (_record_id(kind, F.col("own")) for kind in ("request", "metadata"))
    records = F.array(
        F.when(F.col("revisits"), revisit).otherwise(response),
        _record("request", request_id, "application/http; msgtype=request", asked, uri, concurrent),
        _record("metadata", about_id, "application/warc-fields", about, uri, concurrent),
    )
    known.select(F.explode(records)).write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def _inflated(content: memoryview, step: int = 1 << 20) -> Iterator[bytes]:
    """The content in pieces, unpacked if it is gzip with any number of members."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield from (bytes(content[at : at + step]) for at in range(0, len(content), step))
        return
    unpacker = zlib.decompressobj(31)
    for at in range(0, len(content), step):
        data = bytes(content[at : at + step])
        while data:
            yield unpacker.decompress(data)
            data = unpacker.unused_data
            if unpacker.eof:
                unpacker = zlib.decompressobj(31)


def parse_records(content: memoryview) -> Iterator[tuple]:
    """Records of one WARC file as tuples in the order of ``RECORD_SCHEMA``."""
    pieces, held = _inflated(content), bytearray()

    def fill(until: int) -> bool:
        while len(held) < until:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                if held.strip():
                    raise ValueError("the archive ends within a record's header")
                return
        lines = bytes(held[:end]).decode("utf-8", "replace").strip().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(fields["content-length"])
        if not fill(end + 4 + size):
            raise ValueError("the archive ends within a record's content")
        body = bytes(held[end + 4 : end + 4 + size])
        del held[: end + 4 + size]
        while fill(2) and held[:2] == b"\r\n":
            del held[:2]
        if fields.get("content-type", "").startswith("application/http"):
            body = body.partition(b"\r\n\r\n")[2]
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if fields["warc-type"] == "response":
            digest = b32encode(hashlib.sha1(body).digest()).decode()
        yield (*(fields.get(name) for name in HEADER_FIELDS), digest, body)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in a folder, compressed or not.

    The digest of a response is computed from its payload, not taken from the
    header.  Each file is read whole by one task, so files should stay well
    below the memory of a task.
    """
    ship_to_executors(spark)
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri", "payload_digest")] + [("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for files in batches:
            for content in files.column(0):
                rows, size = [], 0
                for record in parse_records(memoryview(content.as_buffer())):
                    rows.append(record)
                    size += len(record[-1]) + 400
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc,txt}").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, the request and the metadata."""

    def told(kind: str) -> DataFrame:
        rows = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        return rows.dropDuplicates(["record_id"]).groupBy("concurrent_to").agg(
            F.collect_list(F.struct("record_id", "target_uri", "payload")).alias(kind)
        )

    main = records.where(F.col("record_type").isin("response", "revisit")).dropDuplicates(["record_id"])
    return (
        main.select(F.col("record_id").alias("concurrent_to"), F.struct(*main.columns).alias("capture"))
        .join(told("request"), "concurrent_to", "left")
        .join(told("metadata"), "concurrent_to", "left")
        .select(F.col("concurrent_to").alias("capture_id"), "capture", "request", "metadata")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and tell how each page was stored."""
    folder = fresh_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    about = F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: (\S+)", 1)
    # Only sizes are asked for, so page payloads stay out of the joins.
    records = (
        read_archives(spark, folder)
        .withColumn("stored_bytes", F.octet_length("payload").cast("long"))
        .withColumn("payload", F.when(F.col("record_type") == "metadata", F.col("payload")))
    )
    captures = assemble_transactions(records).select(
        "capture_id",
        F.when(about != "", about).cast("long").alias("page_id"),
        F.col("capture.record_type").alias("record_type"),
        F.col("capture.refers_to").alias("refers_to_id"),
        F.col("capture.payload_digest").alias("payload_digest"),
        F.col("capture.stored_bytes").alias("stored_bytes"),
    )
    held = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("stored_bytes").alias("held_bytes")
    )
    return captures.join(held, "refers_to_id", "left").select(
        "page_id",
        F.coalesce("held_bytes", "stored_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
