"""Write pages as WARC 1.1 archives and read such archives back.

Writing. A page becomes a ``response`` record holding an HTTP message in chunked
transfer coding. A payload that other pages repeat is stored once; the others
become ``revisit`` records that refer to it. A long record is cut into segments:
the record itself, then ``continuation`` records. Spark's text writer puts the
record end between rows, so archives can go to any storage that Spark writes to.

Reading. Files are cut into records by their Content-Length. Segments are grouped by
the record they continue, put in order of their number and joined; the total length
is verified, the chunked coding decoded and the payload's digest checked.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialize, text_or_empty

CRLF = "\r\n"
CHUNK_CHARS = 16_384
SEGMENT_CHARS = 65_536
#: A file is read whole by one task. With segments of up to 65,536 characters it holds some 260 MB of plain text at most.
RECORDS_PER_FILE = 4_000
MIN_SHARED_BYTES = 1000
BATCH_BYTES = 16 << 20

_SEGMENTS = ("record_id string, number int, total_length long, record_type string, target_uri string, refers_to string, "
             "payload_digest string, block binary")
_RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "payload_bytes long, payload binary")


def _pieces(text: Column, chars: int) -> Column:
    """``text`` in pieces of up to ``chars`` characters."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))


def _chunked(payload: Column) -> Column:
    chunks = F.transform(_pieces(payload, CHUNK_CHARS),
                         lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(CRLF), c, F.lit(CRLF)))
    return F.concat(F.array_join(chunks, ""), F.lit(f"0{CRLF}{CRLF}"))


def record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest)


def _header(*fields: tuple[str, Column | str]) -> Column:
    parts = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF))
             for name, value in fields]
    # A field whose value is null is left out.
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *[F.coalesce(p, F.lit("")) for p in parts], F.lit(CRLF))


def shared_payloads(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Payloads of at least ``min_bytes`` that several pages have, with the largest page_id among those."""
    html = text_or_empty("html")
    return (pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
            .where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
            .where("n > 1").select(F.col("digest").alias("shared_digest"), "kept"))


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives below ``path``.

    A null html is an empty payload; a null url is left out. Repeated rows give a
    record each. No pages, no records.
    """
    shared = materialize(shared_payloads(pages), "shared-payloads")  # its size then decides how it is joined
    digest = F.sha1(F.col("payload").cast("binary"))
    rows = (pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "").alias("url"), text_or_empty("html").alias("payload"))
            .withColumn("digest", digest).join(shared, F.col("digest") == F.col("shared_digest"), "left"))
    revisit = F.coalesce(~F.col("kept").eqNullSafe(F.col("page_id")) & F.col("kept").isNotNull(), F.lit(False))
    http = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}")
    block = F.when(revisit, F.concat(http, F.lit("Content-Length: "), F.octet_length("payload"), F.lit(CRLF + CRLF))).otherwise(
        F.concat(http, F.lit(f"Transfer-Encoding: chunked{CRLF}{CRLF}"), _chunked(F.col("payload"))))
    segments = rows.select(
        record_id(F.col("page_id"), F.col("digest")).alias("id"), "url", "digest", revisit.alias("revisit"),
        F.when(revisit, record_id(F.col("kept"), F.col("digest"))).alias("refers"), block.alias("block"),
    ).select("*", F.octet_length("block").alias("total"), F.posexplode(_pieces(F.col("block"), SEGMENT_CHARS)).alias("at", "part"),
             F.ceil(F.length("block") / SEGMENT_CHARS).alias("parts"))
    several, size = F.col("parts") > 1, F.octet_length("part").cast("string")
    number = (F.col("at") + 1).cast("string")
    bracketed = lambda c: F.concat(F.lit("<"), c, F.lit(">"))
    first = _header(
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), ("WARC-Record-ID", bracketed(F.col("id"))),
        ("WARC-Date", date), ("WARC-Target-URI", F.col("url")), ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("WARC-Refers-To", bracketed(F.col("refers"))),
        ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Segment-Number", F.when(several, number)), ("Content-Length", size))
    later = _header(
        ("WARC-Type", "continuation"), ("WARC-Record-ID", bracketed(F.concat("id", F.lit(":"), number))), ("WARC-Date", date),
        ("WARC-Segment-Origin-ID", bracketed(F.col("id"))), ("WARC-Segment-Number", number),
        ("WARC-Segment-Total-Length", F.when(F.col("at") + 1 == F.col("parts"), F.col("total").cast("string"))),
        ("Content-Length", size))
    (segments.select(F.concat(F.when(F.col("at") == 0, first).otherwise(later), "part").alias("value"))
     .write.option("lineSep", CRLF + CRLF).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path))


def _unzipped(data: bytes) -> bytes:
    """Content of a file of one or more gzip members, or ``data`` itself if it isn't gzipped."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive."""
    at = 0
    while (at := _skip_blank(data, at)) < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        at = end + 4 + int(fields["content-length"])
        if at > len(data):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, data[end + 4:at]


def _skip_blank(data: bytes, at: int) -> int:
    while data[at:at + 1] in (b"\r", b"\n"):
        at += 1
    return at


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary())
    names = [field.split()[0] for field in _SEGMENTS.split(", ")]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in parse_records(_unzipped(content.as_py())):
                total = fields.get("warc-segment-total-length")
                rows.append((
                    fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>"),
                    int(fields.get("warc-segment-number", 1)), int(total) if total else None, fields["warc-type"],
                    fields.get("warc-target-uri"), (fields.get("warc-refers-to") or "").strip("<>") or None,
                    fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, block))
                size += len(block)
                if size > BATCH_BYTES:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)


def unchunk(body: bytes) -> bytes:
    """Decode chunked transfer coding."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
        if len(out[-1]) != size or body[at - 2:at] != b"\r\n":
            raise ValueError("damaged chunk")


def payload_of(block: bytes) -> tuple[bytes, int]:
    """Payload of an HTTP message, and the length that its header states or else it has."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = unchunk(body)
    return body, int(fields.get(b"content-length", len(body)))


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary())
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    for batch in batches:
        for name, segments in zip(batch.column("record_id").to_pylist(), batch.column("segments")):
            segments = sorted(segments.as_py(), key=lambda s: s["number"])
            by_number = {s["number"]: s for s in segments}
            first, last = segments[0], segments[-1]
            if list(by_number) != list(range(1, len(by_number) + 1)):
                raise ValueError(f"record {name}: segments {list(by_number)} only")
            block = b"".join(s["block"] for s in by_number.values())
            if len(by_number) > 1 and last["total_length"] != len(block):
                raise ValueError(f"record {name}: {len(block)} bytes, {last['total_length']} expected")
            payload, size = payload_of(block)
            digest = hashlib.sha1(payload).hexdigest()
            if first["record_type"] == "revisit":
                payload, digest = None, first["payload_digest"]
            elif first["payload_digest"] not in (None, digest):
                raise ValueError(f"record {name}: payload differs from its digest")
            # Repeated rows were written as equal records; each of them is returned.
            copies = len(segments) // len(by_number)
            row = (name, first["record_type"], first["target_uri"], first["refers_to"], digest, size, payload)
            yield pa.RecordBatch.from_arrays([pa.array([value] * copies, t) for value, t in zip(row, types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, with its whole payload (null for a revisit).

    Each file is held in memory by one task. Damaged archives raise an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInArrow(_parse_files, _SEGMENTS)
    columns = [F.col(c) for c in segments.columns if c != "record_id"]
    return segments.groupBy("record_id").agg(F.collect_list(F.struct(*columns)).alias("segments")).mapInArrow(_assemble, _RECORDS)


def archive_report(records: DataFrame) -> DataFrame:
    """Digest columns per page of archives that :func:`write_archives` wrote."""
    return records.select(
        F.expr("try_cast(split_part(record_id, ':', 3) as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(split_part(refers_to, ':', 3) as long)").alias("refers_to"))
