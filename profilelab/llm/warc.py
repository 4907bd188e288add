"""Web captures as WARC archives: writing them, and assembling their records again.

A capture is a transaction of three records: the request, the response (or a
revisit, when an earlier capture had the same payload) and metadata.  Request
and metadata name the response's record id as concurrent to them.  Records of a
capture may lie in different archives, so reading joins them by that id.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.llm.batches import map_batches
from profilelab.session import scratch_path
from profilelab.sources.tables import read_table

LINE = "\r\n"
#: Two line ends close each record.
CLOSE = LINE + LINE
#: Pages in one archive, whose text a task holds while it reads the archive.
ARCHIVE_PAGES = 2_000
DATE = "2016-01-01T00:00:00Z"
RECORDS = "record_id string, type string, concurrent_to string, refers_to string, uri string, digest string, block binary"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32: each 10 hexadecimal digits make 8 of base 32."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A WARC record as text; headers without a value are left out."""
    lines = [F.lit(f"WARC/1.1{LINE}WARC-Type: {kind}{LINE}WARC-Date: {DATE}{LINE}WARC-Record-ID: "), record_id, F.lit(LINE)]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit("")) for name, value in headers.items()]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CLOSE), block)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write three records for each row of ``page_id``, ``url`` and ``html`` to compressed archives under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest page_id is stored whole and the others as revisits of it.
    A null html is an empty payload, and a null url is left out.
    """
    captures = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    captures = captures.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    firsts = captures.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    captures = captures.join(firsts.where("copies > 1").drop("copies"), "digest", "left")
    record_id = lambda kind, page: F.concat(F.lit(f"<urn:capture:{kind}:"), page.cast("string"), F.lit(">"))
    own, length = record_id("response", F.col("page_id")), F.octet_length("html").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), length, F.lit(CLOSE))
    to, uri = {"WARC-Concurrent-To": own}, {"WARC-Target-URI": F.col("url")}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    page = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE))
    records = F.array(
        record("request", record_id("request", F.col("page_id")), to | uri, F.lit(f"GET / HTTP/1.1{CLOSE}")),
        F.when(F.col("first") < F.col("page_id"), record(
            "revisit", own, uri | digest | {"WARC-Refers-To": record_id("response", F.col("first")),
                                            "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}, http),
               ).otherwise(record("response", own, uri | digest, F.concat(http, F.col("html")))),
        record("metadata", record_id("metadata", F.col("page_id")), to | uri, page))
    (captures.select(F.explode(records).alias("value"))
     .write.option("lineSep", CLOSE).option("compression", "gzip").option("maxRecordsPerFile", 3 * ARCHIVE_PAGES).text(path))


def archive_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive, each found by its stated length."""
    data, at = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content, 0
    while (end := data.find(CLOSE.encode(), at)) >= 0:
        headers = {name.lower(): value for name, value in re.findall(r"(?m)^([\w-]+): (.*?)\r?$", data[at:end].decode())}
        start, length = end + len(CLOSE), int(headers["content-length"])
        yield (headers["warc-record-id"], headers["warc-type"], headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
               headers.get("warc-target-uri"), headers.get("warc-payload-digest"), data[start:start + length])
        at = start + length + len(CLOSE)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, compressed or not."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.string()] * 6 + [pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                if rows := list(archive_records(content.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return map_batches(spark.read.format("binaryFile").load(path).select("content"), parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id`` and the structs ``response``, ``request`` and ``metadata``.

    ``response`` may be a revisit.  A capture without a request or metadata
    record has null there.
    """
    fields = F.struct("record_id", "type", "refers_to", "uri", "digest", "block")
    response = records.where(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("capture_id"), fields.alias("response"))
    for kind in ("request", "metadata"):
        part = records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("capture_id"), fields.alias(kind))
        response = response.join(part, "capture_id", "left")
    return response


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each capture holds."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    block = F.col("response.block")
    header_end = F.instr(F.decode(F.substring(block, 1, 1000), "ISO-8859-1"), CLOSE)
    payload = F.substring(block, header_end + len(CLOSE), F.length(block))
    number = lambda text, pattern: F.regexp_extract(text, pattern, 1).cast("bigint")
    whole = F.col("response.type") == "response"
    stated = number(F.decode(F.substring(block, 1, header_end), "ISO-8859-1"), r"Content-Length: (\d+)")
    return captures.select(
        number(F.col("metadata.block").cast("string"), r"page-id: (-?\d+)").alias("page_id"),
        F.when(whole, F.length(payload)).otherwise(stated).cast("bigint").alias("payload_bytes"),
        F.when(whole, base32_sha1(payload)).otherwise(F.regexp_replace("response.digest", "^sha1:", "")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number(F.col("response.refers_to"), r":(-?\d+)>$").alias("refers_to"))
