"""Web archives without repeated payloads.

Pages are written as WARC response records. Where several pages have the same payload, the
one with the smallest id keeps it and the others become revisit records that refer to it.
Only digests and ids are shuffled to find them; each payload moves once, to the archive file
that holds it. Spark writes and reads the files, so they can lie in any store it knows.

A record is a header block, its content, and two line breaks. Since those two line breaks
end every record, a table of records is a text file with them as the line separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_run_id, shared_root
from martkit.sources.tables import read_table

from .storage import stored

BREAK = "\r\n"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8_000_000
RECORDS = ("page_id long, record_type string, url string, refers_to long, payload_digest string, "
           "payload binary")


def payload_digest(text: Column) -> Column:
    """Base32 SHA-1 of a string's UTF-8 bytes: five hexadecimal digits make four letters."""
    code = F.sha1(text.cast("binary"))
    letters = []
    for k in range(8):
        value = F.conv(F.substring(code, 5 * k + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(ALPHABET), F.shiftright(value, shift).bitwiseAND(31) + 1, 1)
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record_id(page: Column) -> Column:
    """A UUID that spells the page id; its last digit is 1 for a null id."""
    h = F.lpad(F.hex(F.coalesce(page, F.lit(0))), 16, "0")
    part = lambda at, n: F.substring(h, at, n)
    return F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(13, 3),
                    F.lit("-8"), part(16, 1), F.lit("00-00000000000"),
                    F.when(page.isNull(), "1").otherwise("0"), F.lit(">"))


def _page_of(record_id: str) -> int | None:
    digits = record_id.removeprefix("<urn:uuid:").rstrip(">").replace("-", "")
    value = int(digits[:12] + digits[13:16] + digits[17], 16)
    return None if digits[-1] == "1" else value - (value >> 63 << 64)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return page_id, payload_digest, refers_to for every different pair of the first two.

    ``refers_to`` is the smallest page_id with the same payload, or null where the page itself
    is that one, where its payload is shorter than ``min_bytes``, and where no id is known.
    """
    headers = pages.select("page_id", "payload_digest", "payload_bytes").distinct()
    first = (headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id")))
    return (headers.join(first, "payload_digest", "left")
            .select("page_id", "payload_digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
                    .alias("refers_to")))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0,
                   captured: str = "2024-01-01T00:00:00Z", records_per_file: int = 20_000) -> None:
    """Write page_id, url, html as gzipped WARC files under the new folder ``path``.

    Every row becomes one record: null html is an empty payload, repeated rows are repeated
    records, a null url leaves out the target header. Other columns are not archived.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = (pages.withColumn("payload_digest", payload_digest(F.col("html")))
             .withColumn("payload_bytes", F.octet_length("html").cast("long")))
    decided = resolve_revisits(pages, min_bytes)
    same = (pages["page_id"].eqNullSafe(decided["page_id"])
            & (pages["payload_digest"] == decided["payload_digest"]))
    rows = pages.join(decided, same).select(pages["*"], decided["refers_to"])

    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"
                          "Content-Length: "), F.col("payload_bytes"), F.lit(BREAK * 2))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    head = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}{BREAK}WARC-Refers-To: "),
                               _record_id(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    (rows.select(F.concat(F.concat_ws(BREAK, *head), F.lit(BREAK * 2), block).alias("value"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record under ``path``; a revisit has a null payload.

    The digest of a response is computed from the payload that was read; that of a revisit is
    the one it declares. A damaged record fails the read.
    """
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(_records, RECORDS))


def _records(batches):
    rows, held = [], 0
    for batch in batches:
        for content in batch.column("content"):
            with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                while line := archive.readline():
                    if line != b"WARC/1.1\r\n":
                        raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
                    fields = dict(x.split(": ", 1) for x in _lines(archive))
                    block = archive.read(int(fields["Content-Length"]))
                    if archive.read(4) != b"\r\n\r\n":
                        raise ValueError(f"wrong length of record {fields['WARC-Record-ID']}")
                    refers, payload = fields.get("WARC-Refers-To"), None
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if refers is None:
                        payload = block.partition(b"\r\n\r\n")[2]
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((_page_of(fields["WARC-Record-ID"]), fields["WARC-Type"],
                                 fields.get("WARC-Target-URI"), refers and _page_of(refers), digest,
                                 payload))
                    held += len(block)
                    if held > BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
    yield _batch(rows)


def _lines(archive):
    while (line := archive.readline()) != b"\r\n":
        if not line:
            raise ValueError("a WARC header ends early")
        yield line.decode().removesuffix(BREAK)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "record_type", "url", "refers_to", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind)
                                       for k, kind in enumerate(kinds)], names)


def archived_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the pages table, read it back, and give each revisit the size of its original."""
    path = f"{shared_root(spark)}/archives/{new_run_id()}"
    write_archives(read_table(spark, base_dir, "pages"), path)
    records = stored(read_archives(spark, path).select(
        "page_id", "record_type", "refers_to", "payload_digest",
        F.octet_length("payload").cast("long").alias("own_bytes")))
    originals = (records.where(F.col("record_type") == "response")
                 .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.first("own_bytes").alias("first_bytes")))
    return (records.join(originals, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("own_bytes", "first_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))
