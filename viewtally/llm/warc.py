"""Web archives of crawled pages, and a two-level index to find captures in them.

Pages are written as WARC records, each its own zstd frame. Of records with equal
payloads of at least ``LEAST_SHARED`` bytes, that of the page with the least id
holds the payload, and the others are revisits that refer to it. Spark's text
writer ends every record with a line feed; a skippable frame of one byte takes
it in, so the files are valid multi-frame zstd. Another skippable frame before
each record gives its compressed length, so that readers step from record to record.

The capture index sorts all records by URL with the host reversed
(``com,example)/path``), so that a site's captures lie together. It is stored in
compressed blocks of lines, beside a sparse directory of one row per block. A
lookup finds the block in the directory, reads only its bytes, searches it by
bisection, and then reads only the record's bytes.

Null html is an empty payload, and a null URL an empty one. Rows without a page
id are left out; rows that repeat one are records of their own.
"""

from __future__ import annotations

import hashlib
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.storage import Workspace, read_range
from viewtally.sources.tables import read_table

LEAST_SHARED = 100
RECORDS_PER_FILE = 2_000
LINES_PER_BLOCK = 2_000
#: A zstd frame that readers skip: its magic number and the length of what it holds.
SKIPPED = struct.Struct("<II")
MAGIC = 0x184D2A50
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_SCHEMA = (
    "url_key string, page_id bigint, record_type string, refers_to bigint, payload_digest string, "
    "payload_bytes bigint, file string, offset bigint, length bigint"
)
FIELDS = [f.split()[0] for f in CAPTURE_SCHEMA.split(", ")]


def framed(content: bytes, press: zstandard.ZstdCompressor) -> bytes:
    """One record or block as it stands in a file, up to the line feed that the writer adds."""
    body = press.compress(content)
    return SKIPPED.pack(MAGIC, 4) + struct.pack("<I", len(body)) + body + SKIPPED.pack(MAGIC, 1)


def frames(data: memoryview) -> Iterator[tuple[int, int]]:
    """Where each frame of a file begins, and its length."""
    at = 0
    while at < len(data):
        begin = at + SKIPPED.size + 4
        (length,) = struct.unpack_from("<I", data, begin - 4)
        yield begin, length
        at = begin + length + SKIPPED.size + 1


def address(url: str) -> str:
    """The URL as a header may hold it: blanks and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def record(page_id: int, url: str, payload: bytes, date: str, digest: str, refers_to: int | None) -> bytes:
    """A response record with its payload, or a revisit record that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address(url)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        header[3:3] = [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*header, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's header fields, its HTTP header fields, and its payload."""
    parts = content.split(b"\r\n\r\n", 2)
    warc, http = (dict(line.split(": ", 1) for line in p.decode().split("\r\n")[1:]) for p in parts[:2])
    start = len(parts[0]) + 4
    return warc, http, content[start + len(parts[1]) + 4 : start + int(warc["Content-Length"])]


def url_key(url: str) -> str:
    """The URL with its host reversed, without scheme and fragment, so that a site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` rows as WARC records, equal payloads once."""

    def responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest")), strict=True)
            content = [framed(record(i, u, h.encode(), date, d, None), press) for i, u, h, d in rows]
            columns = [batch.column(c) for c in ("page_id", "url", "digest", "size")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.binary())], ["page_id", "url", "digest", "size", "record"])

    def revisits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                again = row["first_id"] is not None and row["first_id"] != row["page_id"]
                # Only the length of the payload goes into a revisit.
                out.append(
                    framed(record(row["page_id"], row["url"], bytes(row["size"]), date, row["digest"], row["first_id"]), press)
                    if again else row["record"]
                )
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    html = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
        F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("bigint").alias("size"),
    )
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    shared = shared.where("n > 1").drop("n")
    records = rows.mapInArrow(responses, "page_id bigint, url string, digest string, size bigint, record binary")
    records = records.join(shared, "digest", "left").mapInArrow(revisits, "record binary")
    records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, with where it stands; payloads are digested anew."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data, rows = memoryview(content.as_buffer()), []
                for offset, length in frames(data):
                    warc, http, payload = parse_record(press.decompress(data[offset : offset + length]))
                    page, first = (int(warc[k][10:-1]) if k in warc else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    digest = hashlib.sha256(payload).hexdigest() if first is None else warc["WARC-Payload-Digest"][7:]
                    size = len(payload) if first is None else int(http["Content-Length"])
                    rows.append((url_key(warc["WARC-Target-URI"]), page, warc["WARC-Type"], first, digest, size, file, offset, length))
                yield _captures(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(captures, CAPTURE_SCHEMA)


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    columns = list(zip(*rows, strict=True)) or [()] * len(FIELDS)
    types = [kinds[f.split()[1]] for f in CAPTURE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], FIELDS)


def _line(row: dict) -> str:
    return "\t".join("" if row[f] is None else str(row[f]) for f in FIELDS)


def _parsed(line: str) -> tuple:
    kinds = [str if f.endswith("string") else int for f in CAPTURE_SCHEMA.split(", ")]
    return tuple(k(v) if v or k is str else None for k, v in zip(kinds, line.split("\t"), strict=True))


def write_index(captures: DataFrame, path: str) -> None:
    """Write the captures in order of URL as compressed blocks under ``path/blocks``, and their directory beside them."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, lines = zstandard.ZstdCompressor(level=3), []
        for batch in batches:
            for row in batch.to_pylist():
                lines.append(_line(row))
                if len(lines) == LINES_PER_BLOCK:
                    yield pa.RecordBatch.from_arrays([pa.array([framed("\n".join(lines).encode(), press)], pa.binary())], ["block"])
                    lines = []
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array([framed("\n".join(lines).encode(), press)], pa.binary())], ["block"])

    ordered = captures.orderBy("url_key", "page_id").mapInArrow(blocks, "block binary")
    ordered.select(F.col("block").cast("string")).write.text(f"{path}/blocks")

    def directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, offset, length, lines in _blocks(batches):
            first, last = (line.split("\t", 1)[0] for line in (lines[0], lines[-1]))
            yield pa.RecordBatch.from_pydict({"first_key": [first], "last_key": [last], "file": [file], "offset": [offset], "length": [length]})

    stored = captures.sparkSession.read.format("binaryFile").load(f"{path}/blocks").select("path", "content")
    stored.mapInArrow(directory, "first_key string, last_key string, file string, offset bigint, length bigint").orderBy(
        "first_key"
    ).write.parquet(f"{path}/directory")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[str]]]:
    press = zstandard.ZstdDecompressor()
    for batch in batches:
        for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            data = memoryview(content.as_buffer())
            for offset, length in frames(data):
                yield file, offset, length, press.decompress(data[offset : offset + length]).decode().split("\n")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, lines in _blocks(batches):
            yield _captures([_parsed(line) for line in lines])

    stored = spark.read.format("binaryFile").load(f"{path}/blocks").select("path", "content")
    return stored.mapInArrow(captures, CAPTURE_SCHEMA)


def look_up(spark: SparkSession, path: str, url: str) -> list[tuple[dict, bytes]]:
    """The captures of one URL with their payloads (a revisit's is empty), reading only the blocks and records needed."""
    key, found, press = url_key(address(url)), [], zstandard.ZstdDecompressor()
    blocks = spark.read.parquet(f"{path}/directory").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    for block in blocks.orderBy("first_key").toLocalIterator():
        lines = press.decompress(read_range(spark, block.file, block.offset, block.length)).decode().split("\n")
        at = bisect_left(lines, key + "\t")
        while at < len(lines) and lines[at].startswith(key + "\t"):
            capture = dict(zip(FIELDS, _parsed(lines[at]), strict=True))
            content = press.decompress(read_range(spark, capture["file"], capture["offset"], capture["length"]))
            found.append((capture, parse_record(content)[2]))
            at += 1
    return found


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, index the archives, and return what the index says of each."""
    with Workspace(spark, "archive") as work:
        write_archive(read_table(spark, tables_dir, "pages"), f"{work.path}/records")
        write_index(read_archive(spark, f"{work.path}/records"), f"{work.path}/index")
        found = read_index(spark, f"{work.path}/index")
        return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").checkpoint()
