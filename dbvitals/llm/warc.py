"""Web archives in seekable Zstandard files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.llm.common import stored
from dbvitals.llm.files import NewFile, read_range

FRAME_BYTES, FILE_BYTES = 1 << 20, 256 << 20
# The seekable format: a skippable frame with both sizes of every frame, then this footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
INDEX = "page_id long, uri string, frame int, at long, size int"


def record(page_id: int, url: str | None, html: bytes, digest: str, refers_to: int | None, moment: str) -> bytes:
    """One WARC record; a revisit has no body of its own, only the length and digest of what it repeats."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {moment}",
             f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
             f"X-Payload-Length: {len(html)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        html = b""
    return "\r\n".join([*lines, f"Content-Length: {len(html)}", "", ""]).encode() + html + b"\r\n\r\n"


def records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, body) of each record of an uncompressed frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        body = end + 4
        at = body + int(headers["Content-Length"]) + 4
        yield headers, frame[body:at - 4]


def _seek_table(sizes: list[tuple[int, int]]) -> bytes:
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    return struct.pack("<II", SKIPPABLE, len(entries) + FOOTER.size) + entries + FOOTER.pack(len(sizes), 0, SEEKABLE)


def frames(uri: str) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the seek table at the file's end."""
    n, _, magic = FOOTER.unpack(read_range(uri, -FOOTER.size, FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError(f"{uri} has no seek table")
    table = read_range(uri, -FOOTER.size - 8 * n, 8 * n)
    out, start = [], 0
    for size, _ in struct.iter_unpack("<II", table):
        out.append((start, size))
        start += size
    return out


def read_frame(uri: str, start: int, size: int) -> bytes:
    return zstandard.ZstdDecompressor().decompressobj().decompress(read_range(uri, start, size))


def read_record(uri: str, frame: int, at: int, size: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; only its frame is read."""
    return next(records(read_frame(uri, *frames(uri)[frame])[at:at + size]))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for each row of (page_id, url, html) under ``folder``; return the records' index.

    Of pages with equal bodies of at least ``min_revisit_bytes``, that with the
    largest id is kept as a response and the others refer to it; rows that repeat
    that id are responses too. A NULL body is empty; rows without an id are named
    None. The index gives each record's file, frame, and start and size in the frame.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    long_pages = (pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("n"))
                  .where(F.col("n") >= min_revisit_bytes).drop("n"))
    originals = (long_pages.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
                 .where("pages > 1").drop("pages"))
    # Copies meet on their digest without their bodies. The bodies are joined by page, so
    # a page that thousands of sites share is spread over all tasks.
    revisits = (long_pages.join(originals, "digest").where(~F.col("page_id").eqNullSafe(F.col("original")))
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), F.col("original").alias("refers_to")).distinct())
    linked = digested.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left").select(
        "page_id", "url", "html", "digest", "refers_to")
    moment = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, coder = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=3)
        files, file = 0, None
        sizes, index, held, at = [], [], [], 0

        def close_frame() -> None:
            nonlocal at, file
            file = file or NewFile(folder, f"pages-{part:08d}-{files:04d}.warc.zst")
            frame = coder.compress(b"".join(held))
            file.write(frame)
            sizes.append((len(frame), at))
            held.clear()
            at = 0

        def close_file() -> pa.RecordBatch:
            nonlocal files, file
            file.write(_seek_table(sizes))
            uri, file = file.close(), None
            columns = list(zip(*index))
            out = pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array([uri] * len(index)), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int32())],
                ["page_id", "uri", "frame", "at", "size"])
            files += 1
            sizes.clear(), index.clear()
            return out

        for batch in batches:
            for page, url, body, digest, original in zip(*(batch.column(k) for k in range(5))):
                held.append(record(page.as_py(), url.as_py(), body.as_py(), digest.as_py(), original.as_py(), moment))
                index.append((page.as_py(), len(sizes), at, len(held[-1])))
                at += len(held[-1])
                if at >= FRAME_BYTES:
                    close_frame()
                    if sum(s for s, _ in sizes) >= FILE_BYTES:
                        yield close_file()
        if held:
            close_frame()
        if index:
            yield close_file()

    return stored(linked.mapInArrow(run, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, html) of every record in the index's files.

    ``html`` is NULL for revisits; the record that they refer to has it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda name: None if name in (None, "<urn:page:None>") else int(name[10:-1])
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                for start, size in frames(uri):
                    rows = [(page(h["WARC-Record-ID"]), h["WARC-Target-URI"], int(h["X-Payload-Length"]),
                             h["WARC-Payload-Digest"][5:], h["WARC-Type"], page(h.get("WARC-Refers-To")),
                             body if h["WARC-Type"] == "response" else None)
                            for h, body in records(read_frame(uri, start, size))]
                    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    return index.select("uri").distinct().mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html binary")
