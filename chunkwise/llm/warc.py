"""Web archives compressed with Zstandard: one frame per record, one dictionary per archive.

An archive starts with a skippable frame that holds the dictionary; then each
record is a frame of its own. Archives are written by Spark's text writer,
which puts each row's bytes into the file as they are: its separator is an
empty skippable frame, which every Zstandard reader passes over. So archives
go to any file system that Spark can write to, and a retried task leaves no
second copy.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table
from chunkwise.workspace import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable frame of no bytes
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_PAGES = 500
DICTIONARY_PAGE_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 0
# An archive is written as so many pieces of frames, each closed at a size; then the next one begins.
ARCHIVE_PIECES = 16
PIECE_BYTES = 16 * 1024 * 1024
_FEED = 1 << 16
_HTTP_TYPE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(ident: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    uri = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in uri)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{ident}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri or f"urn:page:{ident}",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": _HTTP_TYPE,
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The record's type, ids and payload; raises ValueError if headers or lengths are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    needed = {"warc-type", "warc-record-id", "warc-date", "content-length"}
    if not gap or version not in ("WARC/1.0", "WARC/1.1") or needed - fields.keys():
        raise ValueError(f"not a valid archive record: {head[:200]!r}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes, its header says {length}")
    record = {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
              "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
              "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
              "payload_bytes": length, "payload": rest[:length]}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        record |= {"payload": payload, "payload_bytes": sizes[0] if sizes else len(payload)}
        if record["record_type"] == "revisit":
            record["payload"] = None
        elif len(payload) != record["payload_bytes"]:
            raise ValueError(f"{record['record_id']}: the payload has {len(payload)} bytes, not {sizes[0]}")
        elif record["payload_digest"] and payload_digest(payload) != record["payload_digest"]:
            raise ValueError(f"{record['record_id']}: the payload does not match its digest")
    return record


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each decoded from its own frame."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic in SKIPPABLE_MAGICS:
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(view[8 : 8 + size])
                if content.startswith(zstandard.FRAME_HEADER):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + _FEED]))
            at += min(_FEED, len(view) - at)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(payloads: list[bytes]) -> bytes | None:
    """A dictionary of what the payloads share; None if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except zstandard.ZstdError:
        return None


def _archive_pieces(dictionary: bytes | None, date: str, piece_bytes: int):
    """Rows of joined frames; every :data:`ARCHIVE_PIECES` rows, one starts an archive with the dictionary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        frames, size, pieces = [], 0, 0

        def piece() -> pa.RecordBatch:
            nonlocal size, pieces
            content = (lead if pieces % ARCHIVE_PIECES == 0 else b"") + b"".join(frames)
            frames.clear()
            size, pieces = 0, pieces + 1
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["frames"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for ident, uri, payload, first in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    frames.append(compressor.compress(record_bytes(ident, uri, payload.encode(), first, date)))
                    size += len(frames[-1])
                    if size >= piece_bytes:
                        yield piece()
        if frames:
            yield piece()

    return run


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES, piece_bytes: int = PIECE_BYTES,
) -> None:
    """Write one record per row into new archives under ``path``.

    A partition fills one archive after the other, each of about 16 times
    ``piece_bytes`` (compressed) and whole in itself.

    Of equal payloads of at least ``min_revisit_bytes``, the smallest id is the
    response and the others revisit it. Null payloads and addresses count as
    empty, a null id is written as ``null`` and never revisited. Rows that
    repeat the smallest id are all responses. The dictionary is trained on
    ``DICTIONARY_PAGES`` pages of at most ``DICTIONARY_PAGE_BYTES``, chosen by
    the hash of their id.
    """
    payload = F.coalesce(names.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(names.col(id_col).alias("id"), F.coalesce(names.col(url_col), F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    short = rows.where(F.octet_length("payload").between(1, DICTIONARY_PAGE_BYTES))
    chosen = [r["id"] for r in short.orderBy(F.xxhash64("id"), "id").select("id").limit(DICTIONARY_PAGES).collect()]
    sample = short.where(F.col("id").isin(chosen)).select("payload").limit(DICTIONARY_PAGES).collect()
    dictionary = train_dictionary([r["payload"].encode() for r in sample])
    shared = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    shared = shared.agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = F.when(F.col("id") != F.col("first"), F.col("first").cast("string"))
    records = rows.join(shared, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("null")).alias("id"), "url", "payload", revisits.alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pieces = records.mapInArrow(_archive_pieces(dictionary, date, piece_bytes), "frames binary")
    # Spark starts a new file after so many rows, whatever the session says: just where the next dictionary is.
    writer = pieces.select(F.col("frames").cast("string").alias("value")).write
    writer.option("maxRecordsPerFile", ARCHIVE_PIECES).option("lineSep", EMPTY_FRAME).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "refers_to", "target_uri",
                                                   "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for archive in batch.column(0):
            records, size = [], 0
            for frame in read_frames(archive.as_buffer()):
                records.append(parse_record(frame))
                size += len(frame)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, size = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path`` (each below 2 GiB, as Spark hands over whole files).

    Headers, lengths and digests are checked; a damaged archive fails the job.
    A revisit has no payload, but the length and digest of the full one.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse, "record_id string, record_type string, refers_to string, target_uri string, "
                                    "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read them back, and report each record."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1)
    return read_archives(spark, path).select(
        number("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").try_cast("long").alias("refers_to"))
