"""Web archives (WARC 1.1): written from pages, read back, and assembled to captures.

``write_archives`` writes a request, a response (or revisit) and a metadata record per page
into gzipped WARC files. ``read_records`` parses archives to one row per record, by the
lengths that the records declare. ``assemble`` joins the records of one exchange through
their concurrent-to identifiers and gives one nested row per capture.

Defined cases: a null payload is empty, a null URL is an empty target; a request or metadata
record that several responses name goes to each; records that repeat an identifier count once;
rows that repeat or lack a ``page_id`` are written one by one, and of equal payloads the one with
the least ``page_id`` (null last, then the first row) is the response; an empty table gives no
capture.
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

from survey_indicators.llm.common import read_table, stored
from survey_indicators.session import work_dir

CRLF = "\r\n"
DATE = "2024-01-01T00:00:00Z"
#: Pages a file holds at most. A reading task holds one whole file.
PAGES_PER_FILE = 4000
#: Payloads from this size on are stored once; a later page with an equal one revisits it.
LEAST_REVISIT_BYTES = 0

_RECORD = ("record_id string, type string, concurrent_to array<string>, refers_to string, uri string, "
           "date string, content_type string, http_status int, fields map<string,string>, "
           "payload_bytes long, payload_digest string, payload binary")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest, ten hexadecimal digits (eight letters) at a time."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(kind: str, row: Column) -> Column:
    digest = F.md5(F.concat(F.lit(kind), row.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the two line ends that close it."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit(f"WARC-Date: {DATE}")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> str:
    """Write ``pages`` (page_id, url, html) as WARC files to the folder ``path``.

    Records are named by their row, so rows that repeat a ``page_id`` keep records of their own.
    ``pages`` is read twice and should be a written table, whose rows come in the same order again.
    """
    pages = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"),
        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    first = (pages.where(F.octet_length("html") >= least_revisit_bytes)
             .groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row"))["row"].alias("first_row")))
    pages = pages.join(first, "digest", "left")
    response, request, about = (_urn(kind, F.col("row")) for kind in ("response", "request", "metadata"))
    again = F.coalesce(F.col("first_row") != F.col("row"), F.lit(False))
    uri, digest = ("WARC-Target-URI", F.col("uri")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = ("Content-Type", F.lit("application/http; msgtype=response"))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                      F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    profile = ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    refers = ("WARC-Refers-To", _urn("response", F.col("first_row")))
    records = F.array(
        _record("request", request, [uri, ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/http; msgtype=request"))],
                F.concat(F.lit("GET "), F.col("uri"), F.lit(f" HTTP/1.1{CRLF * 2}"))),
        F.when(again, _record("revisit", response, [uri, digest, profile, refers, http], answer))
        .otherwise(_record("response", response, [uri, digest, http], F.concat(answer, F.col("html")))),
        _record("metadata", about, [uri, ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF))))
    # The text writer ends every row, and so every record, with two line ends.
    (pages.select(F.explode(records)).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * PAGES_PER_FILE).text(path))
    return path


def _headers(stream: io.BufferedIOBase) -> list[tuple[str, str]]:
    found = []
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found.append((name.strip().lower(), value.strip()))
    return found


def parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive, gzipped or not."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while (line := stream.readline()):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = _headers(stream)
        one = dict(headers)
        length = int(one["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {one.get('warc-record-id')} is cut short")
        kind, status, payload = one["warc-type"], None, block
        if one.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            if kind != "request":
                status = int(head.split(None, 2)[1])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (one["warc-record-id"], kind, [v for k, v in headers if k == "warc-concurrent-to"],
               one.get("warc-refers-to"), one.get("warc-target-uri"), one.get("warc-date"), one.get("content-type"),
               status, list(dict(_headers(io.BytesIO(block))).items()) if one.get("content-type") == "application/warc-fields" else [],
               len(payload), digest, payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``."""
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.list_(pa.string())),
                        ("refers_to", pa.string()), ("uri", pa.string()), ("date", pa.string()), ("content_type", pa.string()),
                        ("http_status", pa.int32()), ("fields", pa.map_(pa.string(), pa.string())),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for content in (c for batch in batches for c in batch.column("content")):
            for record in parse(content.as_py()):
                rows.append(record)
                size += record[9]
                if size > 8 << 20 or len(rows) == 4096:
                    yield as_batch(rows)
                    rows, size = [], 0
        if rows:
            yield as_batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,gz}").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(run, _RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with all its requests and metadata.

    Either side of an exchange may name the other. ``request`` and ``metadata`` are arrays of
    the different records, by id; ``n_request`` and ``n_metadata`` are their sizes.
    """
    head = F.struct("record_id", "fields", "date")
    heads = records.where(F.col("type").isin("response", "revisit", "resource"))
    parts = records.where(F.col("type").isin("request", "metadata")).select("record_id", "type", "concurrent_to", "fields", "date")
    named = parts.select(F.explode("concurrent_to").alias("capture_id"), "type", head.alias("part"))
    naming = heads.where(F.size("concurrent_to") > 0).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture_id"))
    named = named.unionByName(parts.join(naming, "record_id").select("capture_id", "type", head.alias("part")))

    def by_id(a: Column, b: Column) -> Column:
        return F.when(a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)

    kinds = ("request", "metadata")
    different = (named.withColumn("record_id", F.col("part.record_id")).repartition("capture_id")
                 .dropDuplicates(["capture_id", "type", "record_id"]))
    exchanges = different.groupBy("capture_id").agg(
        *(F.array_sort(F.collect_list(F.when(F.col("type") == kind, F.col("part"))), by_id).alias(kind) for kind in kinds))
    captures = heads.dropDuplicates(["record_id"]).withColumnRenamed("record_id", "capture_id")
    whole = captures.join(exchanges, "capture_id", "left").withColumns({kind: F.coalesce(kind, F.array()) for kind in kinds})
    return whole.withColumns({f"n_{kind}": F.size(kind) for kind in kinds})


def page_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back, and list what each capture holds."""
    path = write_archives(read_table(spark, base_dir, "pages"), work_dir(spark, "warc"))
    records = stored(read_records(spark, path).drop("payload"), "warc-records")
    page_id = F.get("metadata", F.lit(0))["fields"]["page-id"].try_cast("long")
    captures = stored(assemble(records).select("capture_id", "type", "refers_to", page_id.alias("page_id"),
                                               "payload_bytes", "payload_digest"), "captures")
    # A revisit has no payload of its own: size and digest are those of the response it names.
    original = captures.where("type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.struct("page_id", "payload_bytes", "payload_digest").alias("of"))
    return captures.join(original, "refers_to", "left").select(
        "page_id", F.coalesce("of.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("of.payload_digest", "payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("of.page_id").alias("refers_to"))
