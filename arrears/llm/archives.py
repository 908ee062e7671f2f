"""Web archives with revisit records in place of repeated payloads.

``write_archives`` stores records as WARC files, ``read_headers`` and
``read_records`` read them back, ``resolve_revisits`` decides by payload digest which
records keep their payload, and ``deduplicate`` writes new archives in which every
other record is a revisit that points at its original.

Each archive is one gzip stream of a bounded number of records. Within equal payloads
the record with the smallest page id is the original; ties go to the earlier archive
and place, null ids come last. A null payload counts as empty.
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

from arrears.session import broadcast_if_small, read_table, table_path, write_parquet

RECORDS_PER_ARCHIVE = 2000
LINE, RECORD_END = "\r\n", "\r\n\r\n"
HEADERS = "archive string, place long, page_id long, url string, payload_digest string, payload_bytes long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32."""

    def digest(values: pa.Array) -> pa.Array:
        found = [hashlib.sha1((v or "").encode()).digest() for v in values.to_pylist()]
        return pa.array([base64.b32encode(d).decode() for d in found], pa.string())

    return F.arrow_udf(digest, "string")(payload)


def record_text(date: str, refers_to: Column | None = None) -> Column:
    """A whole WARC record, but for its end mark, from the columns of ``HEADERS`` and ``payload``.

    Where ``refers_to`` is a page id, the record is a revisit of that page's record
    and has no payload of its own.
    """
    original = F.lit(None).cast("long") if refers_to is None else refers_to
    revisit = F.lit(False) if refers_to is None else F.col("is_revisit")
    name = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(original))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.octet_length("payload"))),
    ]
    body = F.when(revisit, "").otherwise(F.col("payload"))
    return F.concat(F.concat_ws(LINE, *lines), F.lit(RECORD_END), body)


def _write(records: DataFrame, path: str) -> None:
    options = {"lineSep": RECORD_END, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_ARCHIVE}
    records.write.mode("errorifexists").options(**options).text(path)


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write a response record for every row of ``pages`` (page_id, url, html) to a new folder."""
    payload = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    _write(rows.withColumn("payload_digest", payload_digest(F.col("payload"))).select(record_text(date)), path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of one archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        while stream.readline():
            fields = {}
            while line := stream.readline().rstrip():
                key, _, value = line.decode().partition(":")
                fields[key] = value.strip()
            yield fields, stream.read(int(fields["Content-Length"]))
            stream.read(len(RECORD_END))


def _read(spark: SparkSession, path: str, with_payload: bool) -> DataFrame:
    names = HEADERS.replace("string", "").replace("long", "").replace(" ", "").split(",")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                rows: list[tuple] = []
                for place, (fields, block) in enumerate(parse_archive(content.as_py())):
                    number = fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    row = (archive.as_py(), place, int(number) if number else None, fields["WARC-Target-URI"], digest, len(block))
                    rows.append((*row, block.decode()) if with_payload else row)
                    if len(rows) == 200:
                        yield to_batch(rows)
                        rows = []
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        text, number = pa.string(), pa.int64()
        kinds = [text, number, number, text, text, number, text]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)]
        return pa.RecordBatch.from_arrays(columns, names + ["payload"] * with_payload)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(parse, HEADERS + ", payload string" * with_payload)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row of header fields for every record of the archives in a folder."""
    return _read(spark, path, False)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_headers``, with the payload."""
    return _read(spark, path, True)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` with ``is_revisit`` and ``refers_to``, the page id of the original.

    Payloads of fewer than ``min_bytes`` bytes are not worth a revisit record.
    """
    place = F.struct(F.col("page_id").isNull(), "page_id", "archive", "place")
    originals = (
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    joined = headers.join(originals, "payload_digest", "left")
    own = joined["original"].isNull() | (joined["payload_bytes"] < min_bytes) | (joined["original"] == place)
    return joined.select(
        *headers.columns, (~own).alias("is_revisit"), F.when(~own, joined["original.page_id"]).alias("refers_to")
    )


def deduplicate(spark: SparkSession, source: str, resolved: DataFrame, path: str, date: str) -> None:
    """Write the records of ``source`` to a new folder, with revisits in place of repeated payloads."""
    revisits = resolved.where("is_revisit").select("archive", "place", "is_revisit", "refers_to")
    joined = read_records(spark, source).join(broadcast_if_small(revisits), ["archive", "place"], "left")
    _write(joined.withColumn("is_revisit", F.coalesce("is_revisit", F.lit(False))).select(record_text(date, F.col("refers_to"))), path)


def revisit_records(spark: SparkSession, base: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, write deduplicated archives, and tell each page's record type."""
    crawl, clean = table_path(spark, "crawl"), table_path(spark, "deduplicated")
    write_archives(read_table(spark, base, "pages"), crawl, date)
    headers = write_parquet(read_headers(spark, crawl), table_path(spark, "headers"))
    resolved = write_parquet(resolve_revisits(headers), table_path(spark, "revisits"))
    deduplicate(spark, crawl, resolved, clean, date)
    kind = F.when(F.col("is_revisit"), "revisit").otherwise("response")
    return resolved.select("page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")
