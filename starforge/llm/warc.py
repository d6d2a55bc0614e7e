"""Web archives (WARC 1.1): writing pages and reassembling them.

A page is a response record with an HTTP message in chunked transfer coding.  Messages over
a segment length continue in further records, which name the first one as their origin and
carry their number; the last also has the total length.  Pages with the payload of another
page are revisit records without a payload.

Reading takes the files apart by their Content-Length headers, groups continuations by
origin, puts them in order, checks the total length and removes the chunk framing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.staging import broadcast_ids, corpus_table, slices, staged
from starforge.session import scratch_folder

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4096
#: Payloads under this many bytes are always stored.
REVISIT_BYTES = 100
#: Records per file: with segments of 16 KiB a file stays below 16 MiB, and is read at once.
FILE_RECORDS = 1000
_BREAK = "\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def _cut(message: bytes, size: int) -> list[bytes]:
    """Parts of at most ``size`` bytes that end between UTF-8 characters."""
    parts, start = [], 0
    while len(message) - start > size:
        end = start + size
        while message[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(message[start:end])
        start = end
    return [*parts, message[start:]]


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Payload in chunked transfer coding."""
    parts = _cut(payload, size) if payload else []
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Payload of a body in chunked transfer coding; raises ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its size")
        parts.append(body[end + 2:at])
        at += 2


def http_payload(message: bytes) -> bytes:
    """Payload of an HTTP message, whatever its transfer coding."""
    head, _, body = message.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(kind: str, record_id: str, block: bytes, **fields: object) -> str:
    """One record without the two line breaks that close it."""
    names = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **{k.replace("_", "-"): v for k, v in fields.items()},
             "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = _BREAK.join(["WARC/1.1", *(f"{k}: {v}" for k, v in names.items() if v is not None)])
    return f"{head}{_BREAK}{_BREAK}{block.decode()}"


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[str]:
    """The record or records of one page."""
    own = f"urn:page:{page_id}:{digest}"
    url = None if url is None else "".join(url.split())
    shared = {"WARC_Target_URI": url, "WARC_Payload_Digest": f"sha256:{digest}"}
    if refers_to is not None:
        yield _record("revisit", own, b"", WARC_Refers_To=f"<urn:page:{refers_to}:{digest}>", **shared)
        return
    message = _HTTP_HEAD + chunked(payload)
    parts = _cut(message, segment_bytes)
    yield _record("response", own, parts[0], WARC_Segment_Number=1 if len(parts) > 1 else None, **shared)
    for number, part in enumerate(parts[1:], 2):
        yield _record("continuation", f"{own}:{number}", part, WARC_Segment_Origin_ID=f"<{own}>",
                      WARC_Segment_Number=number,
                      WARC_Segment_Total_Length=len(message) if number == len(parts) else None)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with the smallest
    page_id is stored and the others refer to it.  A null payload is empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    known = staged(pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest"), "page-digests")
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = staged(known.join(firsts, "digest").where("page_id <> refers_to").distinct(), "page-revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            records = [record for digest, page_id, url, html, refers_to in
                       zip(*(c.to_pylist() for c in batch.columns), strict=True)
                       for record in page_records(page_id, url, html.encode(), digest, refers_to, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    rows = pages.join(broadcast_ids(revisits), ["digest", "page_id"], "left")
    (rows.select("digest", "page_id", "url", "html", "refers_to").mapInArrow(run, "value string")
     .write.option("lineSep", 2 * _BREAK).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split(_BREAK)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4:at]
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder: record_id, type, origin_id (of the first
    segment), segment, total_length, digest, refers_to and block."""
    kinds = {"record_id": pa.string(), "type": pa.string(), "origin_id": pa.string(), "segment": pa.int32(),
             "total_length": pa.int64(), "digest": pa.string(), "refers_to": pa.string(), "block": pa.binary()}

    def row(headers: dict[str, str], block: bytes) -> tuple:
        own = headers["warc-record-id"].strip("<>")
        segment, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
        return (own, headers["warc-type"], headers.get("warc-segment-origin-id", own).strip("<>"),
                segment and int(segment), total and int(total),
                headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                headers.get("warc-refers-to", "").strip("<>") or None, block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            columns = zip(*(row(*record) for record in parse_records(batch.column(0)[0].as_py())), strict=True)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=False)]
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, list(kinds))

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
            .select("content").mapInArrow(run, "record_id string, type string, origin_id string, segment int, "
                                               "total_length long, digest string, refers_to string, block binary"))


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records (record_id, type, digest, refers_to, block) of segmented and plain ones.

    Segments of an origin are joined in order; a missing segment or a length other than the
    stated total fails the job.  A segment that is there twice counts once.
    """
    whole = records.where("segment is null").select("record_id", "type", "digest", "refers_to", "block")
    parts = (records.where("segment is not null").groupBy("origin_id")
             .agg(F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
                  F.max("total_length").alias("total"), F.max("digest").alias("digest")))
    block = F.aggregate("parts", F.lit(b""), lambda held, part: F.concat(held, part["block"]))
    complete = F.length("block").cast("long").eqNullSafe(F.col("total"))
    joined = parts.select("origin_id", "digest", "total", block.alias("block"))
    checked = F.when(complete, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing of "), "origin_id")).cast("binary"))
    return whole.unionByName(joined.select(
        F.col("origin_id").alias("record_id"), F.lit("response").alias("type"), "digest",
        F.lit(None).cast("string").alias("refers_to"), checked.alias("block")))


def payloads(records: DataFrame) -> DataFrame:
    """Replaces the HTTP message of whole ``records`` by its payload; revisits have none."""
    names = [c for c in records.columns if c != "block"]
    kinds = dict(records.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            found = [http_payload(b) if b else None for b in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())], [*names, "payload"])

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names)
    return records.select("block", *names).mapInArrow(run, f"{schema}, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the corpus written to web archives and read back."""
    path = scratch_folder(spark, "archives")
    write_archives(corpus_table(spark, folder, "pages"), path)
    read = payloads(reassemble(read_records(spark, path)))
    pages = staged(read.select(
        "record_id", F.split_part("record_id", F.lit(":"), F.lit(3)).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").alias("origin")), "archived-pages")
    stored = pages.where("record_type = 'response'").groupBy(F.col("record_id").alias("origin")).agg(
        F.max("own_bytes").alias("origin_bytes"))
    return pages.join(stored, "origin", "left").select(
        "page_id", F.coalesce("own_bytes", "origin_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.split_part("origin", F.lit(":"), F.lit(3)).cast("long").alias("refers_to"))
