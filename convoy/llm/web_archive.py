"""Web archives without repeated payloads.

Headers are shuffled by payload digest to find each payload's original; later
records become ``revisit`` records that name it and carry no payload.  Only
digests that occur more than once return to the pages.  Spark sends them to all
tasks if they are small, so payloads are then not shuffled at all.  Spark
writes the archives with its text writer, whose line end is the blank line
that closes a WARC record, so any store that Spark reaches will do.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.session import write_scratch

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a string or binary column; five hex digits at a time make four letters."""
    digits = F.sha1(payload)
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    found = []
    for i in range(8):
        value = F.conv(F.substring(digits, 5 * i + 1, 5), 16, 10).cast("int")
        found += [letters.substr(F.shiftright(value, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*found)


def with_digests(pages: DataFrame) -> DataFrame:
    return pages.withColumns({"payload_digest": base32_sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})


def originals(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The digests of payloads of at least ``least_bytes`` bytes that occur more than once, with their smallest page id."""
    return headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")


def resolved(rows: DataFrame, first: DataFrame) -> DataFrame:
    """``rows`` (page_id, url, payload and digests) with ``record_type`` and ``refers_to``, given their ``originals``.

    Of records with equal payloads, the one with the smallest id is the
    response; the others revisit it.  Repeated rows of that id are responses
    too.  Rows with a null id revisit as well, unless no equal payload has an id.
    """
    again = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest",
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first_id")).alias("refers_to"))


def write_archives(records: DataFrame, path: str, records_per_file: int = 5000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write resolved records as gzipped WARC 1.1 files under ``path``."""
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    def name(c: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))

    revisit = F.col("record_type") == "revisit"
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.concat(F.lit("WARC-Date: "), F.lit(date)),
        F.concat(F.lit("WARC-Target-URI: "), clean), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))))
    records.select(F.concat(lines, F.lit(END), F.when(revisit, F.lit("")).otherwise(F.col("payload")))).write.option(
        "lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(data: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed archive, one at a time."""
    while version := data.readline():
        headers = {}
        while (line := data.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().removesuffix("\r\n").partition(":")
            headers[name] = value.removeprefix(" ")
        block = data.read(int(headers.get("Content-Length", 0)))
        if version != b"WARC/1.1\r\n" or data.read(4) != END.encode():
            raise ValueError(f"not a WARC record: {version[:80]!r} {headers}")
        yield headers, block


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])

    def number(name: str | None) -> int | None:
        found = (name or "").removeprefix("<urn:page:").rstrip(">")
        return int(found) if found.lstrip("-").isdigit() else None

    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for h, block in parse_archive(gzip.open(io.BytesIO(content.as_py()))):
                rows.append({"page_id": number(h["WARC-Record-ID"]), "url": h["WARC-Target-URI"], "record_type": h["WARC-Type"],
                             "payload_digest": h["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": int(h["X-Payload-Length"]),
                             "refers_to": number(h.get("WARC-Refers-To")), "payload": block.decode() if h["WARC-Type"] == "response" else None})
                held += len(block) + 1000
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``.  A file is read by one task, which unzips it piece by piece."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(_read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, payload string")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", file_bytes: int = 1 << 28) -> DataFrame:
    """Write ``pages`` to fresh archives under ``path`` and return the records read back from there.

    A null page is an empty payload, a null address an empty one.  An empty
    table gives no records.  Payloads under ``least_bytes`` are never revisited.
    A file takes as many records as fill ``file_bytes`` at the mean page size,
    5,000 at most.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("payload"))
    rows = with_digests(rows)
    headers, _ = write_scratch(rows.select("page_id", "payload_digest", "payload_bytes"), "page-headers")
    first, _ = write_scratch(originals(headers, least_bytes), "original-pages")  # its measured size decides how it is joined
    mean = headers.agg(F.avg("payload_bytes")).first()[0] or 0
    write_archives(resolved(rows, first), path, int(min(5000, file_bytes // (mean + 1) + 1)))
    return read_archives(pages.sparkSession, path)
