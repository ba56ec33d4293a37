"""Web archives: writing pages as WARC records, and reading them back whole.

Writing: a page is an HTTP response with chunked transfer framing. Of pages with equal
payloads one is a ``response``, the others ``revisit`` it. A response longer than
``SEGMENT_BYTES`` is split into a first segment and continuation records.

Reading: continuation records are grouped by the identifier of their origin, put in order of
their segment numbers and joined; the total length is verified, and the transfer
framing decoded. Records and segments may stand in any file and order.

Spark's text writer makes the gzip files: a record is a line, and the two empty lines
that end a WARC record are the line separator.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.tables import Workspace, corpus_table, text_bytes
from vitrina.session import ship_package

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
#: Records in a file at most, so that one file fits in a task's memory.
FILE_RECORDS = 2000
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = T.StructType([
    T.StructField("record_type", T.StringType()), T.StructField("record_id", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("target_uri", T.StringType()), T.StructField("payload_digest", T.StringType()), T.StructField("payload", T.BinaryType()),
    T.StructField("origin_id", T.StringType()), T.StructField("segment", T.IntegerType()), T.StructField("total_length", T.LongType()),
    T.StructField("block", T.BinaryType())])


def payload_digest(data: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return b32encode(sha1(data).digest()).decode()


def chunked(data: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [data[i:i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """The content of chunked transfer framing; raises ``ValueError`` where the framing is broken."""
    out, at = [], 0
    while True:
        line = data.index(b"\r\n", at)
        size = int(data[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = line + 2 + size
        if data[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        out.append(data[line + 2:at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, revisits: bool, date: str) -> list[bytes]:
    """The WARC records of one page, without the empty lines that end each."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {"WARC-Type": "revisit" if revisits else "response", "WARC-Record-ID": record_id, "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~-._"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Page-ID": page_id, "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if revisits:
        return [_record(fields | {"WARC-Profile": SAME_PAYLOAD}, head)]
    block = head + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record(fields, block)]
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    out = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                            "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": n,
                            "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part))
    return out


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(END.encode())
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_records(data: bytes) -> Iterator[dict]:
    """The records of one archive; the payload is decoded where a record is whole."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.index(END.encode(), at) + 4
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in data[at:body].decode("utf-8", "replace").split("\r\n")[1:])}
        end = body + int(fields["content-length"])
        if data[end:end + 4] != END.encode():
            raise ValueError(f"record {fields.get('warc-record-id')} does not end where its length says")
        kind, block = fields["warc-type"], data[body:end]
        number = lambda name: int(fields[name]) if name in fields else None
        split = "warc-segment-number" in fields
        yield {"record_type": kind, "record_id": fields["warc-record-id"], "page_id": number("page-id"), "target_uri": fields.get("warc-target-uri"),
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "payload": http_payload(block) if kind == "response" and not split else None,
               "origin_id": fields.get("warc-segment-origin-id", fields["warc-record-id"]) if split else None,
               "segment": number("warc-segment-number"), "total_length": number("warc-segment-total-length"), "block": block if split else None}
        at = end + 4


def write_archives(pages: DataFrame, path: str, date: str = "2024-09-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every page to gzipped WARC files in the new folder ``path``.

    NULL pages have an empty payload. Of equal payloads, the page with the largest id
    is the response (repeated rows of that page are responses too).
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), text_bytes(html_col).alias("payload"))
    rows = rows.withColumn("same", F.unhex(F.sha2("payload", 256)))
    first = rows.groupBy("same").agg(F.max("page_id").alias("first"))
    rows = rows.join(first, "same").withColumn("revisits", ~F.col("page_id").eqNullSafe(F.col("first")))

    @F.pandas_udf(T.ArrayType(T.BinaryType()))
    def records(page_id: pd.Series, url: pd.Series, payload: pd.Series, revisits: pd.Series) -> pd.Series:
        return pd.Series([page_records(None if pd.isna(i) else int(i), u, p, r, date) for i, u, p, r in zip(page_id, url, payload, revisits)])

    # Ids travel as text: pandas would turn a column with NULLs into floating-point numbers.
    lines = rows.select(F.explode(records(F.col("page_id").cast("string"), "url", "payload", "revisits")).alias("record"))
    lines.select(F.col("record").cast("string").alias("value")).write.option("lineSep", END).option("compression", "gzip") \
        .option("maxRecordsPerFile", FILE_RECORDS).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses (with payload) and revisits of all archives in a folder.

    Returns ``record_type, page_id, target_uri, payload_digest, payload``. A segmented record with
    missing segments, a wrong total length or a digest that does not fit fails the job.
    """
    ship_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows = pd.DataFrame(read_records(gzip.decompress(content)), columns=RECORD.names)
                yield rows.astype({"page_id": "Int64", "segment": "Int32", "total_length": "Int64"})

    @F.pandas_udf(T.BinaryType())
    def join(segments: pd.Series, total: pd.Series, digest: pd.Series) -> pd.Series:
        out = []
        for parts, length, wanted in zip(segments, total, digest):
            block = b"".join(p["block"] for p in parts)
            if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != length:
                raise ValueError("a segmented record is not complete")
            out.append(http_payload(block))
            if payload_digest(out[-1]) != wanted:
                raise ValueError("a payload does not fit its digest")
        return pd.Series(out)

    found = spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)
    names = ["record_type", "page_id", "target_uri", "payload_digest", "payload"]
    whole = found.filter("segment IS NULL").select(*names)
    firsts = [F.max(c).alias(c) for c in ("page_id", "target_uri", "payload_digest", "total_length")]
    split = found.filter("segment IS NOT NULL").groupBy("origin_id").agg(*firsts, F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("segments"))
    split = split.select(F.lit("response").alias("record_type"), "page_id", "target_uri", "payload_digest", join("segments", "total_length", "payload_digest").alias("payload"))
    return whole.unionByName(split)


def archive_index(records: DataFrame) -> DataFrame:
    """One row per archived page: payload size and digest, and the page that a revisit refers to."""
    sizes = records.select("record_type", "page_id", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    responses = sizes.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("page_id").alias("response_id"), F.max("payload_bytes").alias("bytes"))
    revisit = F.col("record_type") == "revisit"
    return sizes.join(responses, "payload_digest").select(
        "page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", F.when(revisit, F.col("response_id")).alias("refers_to"))


def run_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all stored pages, then read the archives back and index them."""
    space = Workspace(spark, "archives")
    write_archives(corpus_table(spark, base_dir, "pages"), f"{space.path}/warc")
    index = Workspace(spark, "archive-index").keep(archive_index(read_archives(spark, f"{space.path}/warc")))
    space.close()
    return index
