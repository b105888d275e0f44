"""Web captures as WARC 1.1 archives: write them, read them, put transactions together.

Each page becomes three records: the request, the response and metadata with
the page's own key.  Request and metadata name the response they belong to in
``WARC-Concurrent-To``.  A payload that another response already holds is not
stored again: its record is a revisit that names that response.

Archives are gzip files of limited size, written and read by Spark, so they
can lie in any store that the cluster reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root

#: A file holds so many captures at most, and fewer where pages are large: about so many bytes of them.
CAPTURES_PER_FILE, BYTES_PER_FILE = 1000, 32 << 20

#: Up to this many shared payloads (about 60 bytes each) are sent to every task.
MOST_BROADCAST = 100_000

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, capture: Column) -> Column:
    """A record's id from its kind and the (key, url, digest, copy) of its capture."""
    name = F.md5(F.concat(F.lit(kind), F.to_json(capture)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """One record as text, without the two line ends that close it; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), block)


def _numbered_copies(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """``pages`` (key, url, payload, digest) with the number of each ``copy`` of a repeated row, from 1 on.

    ``rows`` has the same rows without their payloads.
    """
    row = ["key", "url", "digest"]
    repeated = rows.groupBy(*row).count().filter("count > 1").select(F.struct(*row).alias("repeated")).checkpoint()
    count = repeated.count()
    if not count:
        return pages.withColumn("copy", F.lit(1))
    repeated = F.broadcast(repeated) if count <= MOST_BROADCAST else repeated
    same = F.struct(*row).eqNullSafe(F.col("repeated"))
    # Copies of a row travel as one payload and their number.
    copies = pages.join(repeated, same, "left_semi").groupBy(*row).agg(
        F.first("payload").alias("payload"), F.count(F.lit(1)).cast("int").alias("copies"))
    return pages.join(repeated, same, "left_anti").withColumn("copy", F.lit(1)).unionByName(
        copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies"))


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
               least_revisit_bytes: int = 0, captured_at: datetime | None = None) -> None:
    """Write every page as a capture into archives in a new folder.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one
    with the largest key is the response and the others revisit it.  A null
    payload is an empty one.  White space and control characters in a URL are
    written as ``%20``; a null URL is left out.

    Every row is a capture of its own, also where keys or whole rows repeat: of
    equal payloads under the largest key the one with the largest URL, and of
    equal rows the first copy, is the response.
    """
    checkpoint_root(pages.sparkSession)
    own = pages.select(F.col(key).alias("key"),
                       F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20").alias("url"),
                       F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", sha1_base32(F.col("payload")))
    rows = own.select("key", "url", "digest", F.octet_length("payload").alias("bytes")).checkpoint()
    own = _numbered_copies(own, rows)
    capture = F.struct("key", "url", "digest", "copy")
    shared = rows.filter(F.col("bytes") >= least_revisit_bytes).groupBy("digest").agg(
        F.max(F.struct("key", "url")).alias("last"), F.count(F.lit(1)).alias("pages")) \
        .filter("pages > 1").select("digest", F.struct(
            "last.key", "last.url", "digest", F.lit(1).alias("copy")).alias("first")).checkpoint()
    few = shared.count() <= MOST_BROADCAST
    own = own.join(F.broadcast(shared) if few else shared, "digest", "left")

    revisits = F.col("first").isNotNull() & ~capture.eqNullSafe(F.col("first"))
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    this = _record_id("response", capture)
    about = [("WARC-Target-URI", F.col("url")), ("WARC-Date", date)]
    belongs = [*about, ("WARC-Concurrent-To", this)]
    head = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    records = F.array(
        _record([("WARC-Type", "request"), ("WARC-Record-ID", _record_id("request", capture)), *belongs,
                 ("Content-Type", "application/http;msgtype=request")], request),
        _record([("WARC-Type", F.when(revisits, "revisit").otherwise("response")), ("WARC-Record-ID", this), *about,
                 ("WARC-Profile", F.when(revisits, _REVISIT)),
                 ("WARC-Refers-To", F.when(revisits, _record_id("response", F.col("first")))),
                 ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                 ("Content-Type", "application/http;msgtype=response")],
                F.when(revisits, head).otherwise(F.concat(head, F.col("payload").cast("string")))),
        _record([("WARC-Type", "metadata"), ("WARC-Record-ID", _record_id("metadata", capture)), *belongs,
                 ("Content-Type", "application/warc-fields")],
                F.concat(F.lit("source-key: "), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit("\r\n"))))
    mean = rows.agg(F.avg("bytes")).first()[0] or 0
    per_file = max(1, min(CAPTURES_PER_FILE, int(BYTES_PER_FILE // (mean + 1000))))
    own.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n") \
        .option("compression", "gzip").option("maxRecordsPerFile", 3 * per_file).text(folder)


def _parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or not data.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = data[end + 4:end + 4 + int(headers["content-length"])]
        if len(block) < int(headers["content-length"]):
            raise ValueError(f"the WARC record at byte {at} is cut off")
        yield headers, block
        at = end + 4 + len(block) + 4


_RECORD = ("record_id string, type string, url string, date string, concurrent_to string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, fields map<string, string>")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives in a folder.

    ``payload`` is what follows the HTTP headers of a response, with its own
    digest and length; ``fields`` has the lines of a metadata record.  Without
    ``payloads`` the payload itself is null.
    """
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "type", "url", "date", "concurrent_to", "refers_to",
                                                   "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary()),
                          ("fields", pa.map_(pa.string(), pa.string()))])

    def row(headers: dict[str, str], block: bytes) -> dict:
        kind = headers.get("warc-type")
        out = {"record_id": headers.get("warc-record-id"), "type": kind, "url": headers.get("warc-target-uri"),
               "date": headers.get("warc-date"), "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to")}
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            out |= {"payload_bytes": len(payload), "payload": payload if payloads else None,
                    "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
        elif kind == "revisit":
            out["payload_digest"] = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        elif kind == "metadata":
            lines = (line.partition(": ") for line in block.decode("utf-8", "replace").split("\r\n") if line)
            out["fields"] = list({name: value for name, _, value in lines}.items())
        return out

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for headers, block in _parse(gzip.decompress(content.as_py())):
                    rows.append(row(headers, block))
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content") \
        .mapInArrow(records, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """(request, response, metadata): one nested row per response or revisit record.

    A revisit has the payload, its length and the metadata (``refers_to_metadata``)
    of the response it refers to.  A record without companions has nulls in
    their place; companions without a response are left out.
    """
    companion = records.filter("concurrent_to is not null").groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.first(F.when(F.col("type") == "request", F.struct("record_id", "url", "date")), True).alias("request"),
        F.first(F.when(F.col("type") == "metadata", F.struct("record_id", "fields")), True).alias("metadata"))
    whole = records.filter("type in ('response', 'revisit')").drop("concurrent_to", "fields") \
        .join(companion, "record_id", "left")
    target = whole.filter("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("own_bytes"),
        F.col("payload").alias("own_payload"), F.col("metadata").alias("refers_to_metadata"))
    revisits = whole.filter("type = 'revisit'").drop("payload", "payload_bytes").join(target, "refers_to", "left") \
        .withColumnsRenamed({"own_bytes": "payload_bytes", "own_payload": "payload"})
    responses = whole.filter("type = 'response'").withColumn(
        "refers_to_metadata", F.lit(None).cast(whole.schema["metadata"].dataType))
    return responses.unionByName(revisits).select(
        "request", F.struct("record_id", "type", "url", "date", "refers_to", "payload_digest", "payload_bytes",
                            "payload").alias("response"), "metadata", "refers_to_metadata")
