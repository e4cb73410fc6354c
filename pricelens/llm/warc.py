"""WARC archives of pages, written by Spark tasks and read back as a table of chunks.

Equal payloads are stored once: the page with the largest id becomes the
``response`` record, the others ``revisit`` records that refer to it.  Reading
yields rows of record identifier and chunk number with the digest of the payload
so far, so that no payload is ever held as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.tables import saved
from pricelens.sources.tables import new_output_dir, read_table

CHUNK_BYTES = 1 << 20
# Rows are handed to Spark once their chunks reach this size.
BATCH_BYTES = 4 << 20
# Written for every record, since pages carry no capture time.
RECORD_DATE = "1970-01-01T00:00:00Z"

CHUNKS = (
    "record_id string, uri string, record_type string, refers_to string, chunk_no bigint,"
    " is_last boolean, end_offset bigint, data binary, digest string"
)
_CHUNK_TYPES = [
    *[pa.string()] * 4,
    pa.int64(),
    pa.bool_(),
    pa.int64(),
    pa.binary(),
    pa.string(),
]
_CHUNK_NAMES = [part.split()[0] for part in CHUNKS.split(",")]


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _header(lines: list[tuple[str, str]]) -> bytes:
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n"


def _records(page_id: int | None, url: str | None, refers_to: int | None, payload: memoryview) -> Iterator[bytes]:
    """One record in pieces; a revisit keeps the HTTP header but no payload."""
    digest = hashlib.sha1()
    for at in range(0, len(payload), CHUNK_BYTES):
        digest.update(payload[at : at + CHUNK_BYTES])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = payload if refers_to is None else payload[:0]
    lines = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", RECORD_DATE),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c.group()):02X}", url or "")),
        ("WARC-Payload-Digest", f"sha1:{_digest(digest)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(http) + len(body))),
    ]
    if refers_to is not None:
        lines += [
            ("WARC-Refers-To", record_id(refers_to)),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    yield _header(lines) + http
    for at in range(0, len(body), CHUNK_BYTES):
        yield body[at : at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of (``page_id``, ``url``, ``payload``, ``refers_to``); returns the archives' paths.

    Each task writes one gzip-compressed archive, a member per record, under a
    name of its own attempt.  Only archives of finished tasks are listed, so a
    repeated task leaves no record twice.
    """
    file_system, root = _file_system(folder)
    file_system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, root = _file_system(folder)
        path, count = f"{root}/pages-{TaskContext.get().taskAttemptId():08d}.warc.gz", 0
        with where.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*batch.columns):
                    packer = zlib.compressobj(level=6, wbits=31)
                    data = memoryview(payload.as_buffer() or b"")
                    for piece in _records(page_id.as_py(), url.as_py(), refers_to.as_py(), data):
                        out.write(packer.compress(piece))
                    out.write(packer.flush())
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    ordered = records.select("page_id", "url", "payload", "refers_to")
    return saved(ordered.mapInArrow(write, "path string, records bigint")).where("records > 0")


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; nothing at the end of an archive."""
    found: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _chunks(stream: io.BufferedIOBase) -> Iterator[tuple]:
    while head := _headers(stream):
        http = _headers(stream)
        size = int(http["content-length"])
        named = [head["warc-record-id"], head["warc-target-uri"], head["warc-type"], head.get("warc-refers-to")]
        if head["warc-type"] == "revisit":
            yield *named, 0, True, size, b"", head["warc-payload-digest"].removeprefix("sha1:")
        else:
            digest, end, number = hashlib.sha1(), 0, 0
            while end < size or not number:
                data = stream.read(min(CHUNK_BYTES, size - end))
                if len(data) < min(CHUNK_BYTES, size - end):
                    raise ValueError(f"the archive ends within record {named[0]}")
                digest.update(data)
                end += len(data)
                yield *named, number, end == size, end, data, _digest(digest)
                number += 1
        stream.read(4)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives as chunk rows, in the columns of ``CHUNKS``.

    ``end_offset`` and ``digest`` cover the payload up to and including the
    chunk; the last chunk's are those of the whole payload.  A revisit is a
    single row without data that tells the size and digest of what it refers to.
    """

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), _CHUNK_TYPES)]
        return pa.RecordBatch.from_arrays(columns, _CHUNK_NAMES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, _ = _file_system(folder)
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with where.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, held = [], 0
                for row in _chunks(stream):
                    rows.append(row)
                    held += len(row[7]) + 200
                    if held >= BATCH_BYTES:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    return archives.select("path").mapInArrow(read, CHUNKS)


def with_references(pages: DataFrame) -> DataFrame:
    """``pages`` as records: ``refers_to`` is the largest page id with the same payload, null on that page.

    Null html is an empty payload.  Rows that repeat the largest id are all
    responses; rows without an id never serve as a reference while others exist.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    digests = records.select("page_id", "sha1")
    shared = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = digests.join(shared.where("copies > 1"), "sha1").where("page_id <> refers_to").distinct()
    return records.join(revisits.drop("copies").hint("shuffle_hash"), ["page_id", "sha1"], "left").drop("sha1")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and report what reading them back gives."""
    folder = new_output_dir(spark, "warc")
    archives = write_archives(with_references(read_table(spark, data_dir, "pages")), folder)
    page = r"^<urn:page:(-?\d+)>$"
    return (
        read_archives(archives.repartition(max(1, archives.count())), folder)
        .where("is_last")
        .select(
            F.regexp_extract("record_id", page, 1).try_cast("bigint").alias("page_id"),
            F.col("end_offset").alias("payload_bytes"),
            F.col("digest").alias("payload_digest"),
            "record_type",
            F.regexp_extract("refers_to", page, 1).try_cast("bigint").alias("refers_to"),
        )
    )
