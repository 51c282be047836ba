"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with whole records.
A skippable frame maps record ids to frames and offsets inside them, and the
last one is the seek table of the seekable format.  So any tool reads a bundle as one
stream, and ``read_record`` unpacks a single frame to get one record.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.llm.storage import settle

#: Frame magic numbers and the closing one of a seek table, as the formats define them.
INDEX_FRAME, SEEK_TABLE_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def write_record(record: Record, date: str) -> bytes:
    """A WARC record whose block is an HTTP response; a revisit has the response's head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n".encode()
    block = http + (record.payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {record.record_type}", f"WARC-Record-ID: {_name(record.page_id)}", f"WARC-Date: {date}"]
    if record.url is not None:
        head.append("WARC-Target-URI: " + "".join(f"%{b:02X}" if b <= 32 or b >= 127 else chr(b) for b in record.url.encode()))
    head += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{record.payload_digest}"]
    if record.record_type == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(record.refers_to)}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_records(data: bytes) -> Iterator[Record]:
    """Records of unpacked frames.  Lengths and digests of responses are taken from their payloads."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:end])
        block = data[end + 4 : end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(block) + 4
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and (size, digest) != (len(payload), hashlib.sha1(payload).hexdigest()):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield Record(_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], None if revisit else payload, size, digest, _number(fields.get("WARC-Refers-To")))


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class Bundle:
    """Collects records; ``close`` gives the file's bytes without the closing magic number."""

    def __init__(self, level: int):
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[bytes] = []
        self.open, self.filled, self.size = [], 0, 0

    def add(self, page_id: int | None, record: bytes) -> None:
        if self.filled and self.filled + len(record) > FRAME_BYTES:
            self._end_frame()
        self.index.append(struct.pack("<?qIII", page_id is not None, page_id or 0, len(self.frames), self.filled, len(record)))
        self.open.append(record)
        self.filled += len(record)

    def _end_frame(self) -> None:
        self._append(self.packer.compress(b"".join(self.open)), self.filled)
        self.open, self.filled = [], 0

    def _append(self, frame: bytes, unpacked: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), unpacked))
        self.size += len(frame)

    def close(self) -> bytes:
        if self.open:
            self._end_frame()
        self._append(_skippable(INDEX_FRAME, b"".join(self.index)), 0)
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return b"".join(self.frames) + _skippable(SEEK_TABLE_FRAME, table)[:-4]


def _seek_table(file: BinaryIO) -> list[tuple[int, int, int]]:
    """Place, packed and unpacked size of each frame."""
    file.seek(-9, 2)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    file.seek(-9 - 8 * count, 2)
    sizes, at, frames = struct.unpack(f"<{2 * count}I", file.read(8 * count)), 0, []
    for packed, unpacked in zip(sizes[::2], sizes[1::2]):
        frames.append((at, packed, unpacked))
        at += packed
    return frames


def _unpack(file: BinaryIO, frame: tuple[int, int, int]) -> bytes:
    file.seek(frame[0])
    return zstandard.ZstdDecompressor().decompress(file.read(frame[1]))


def read_index(file: BinaryIO) -> dict[int | None, tuple[int, int, int]]:
    """Frame, offset in the unpacked frame and length of each record of a bundle, by page id."""
    at, size, _ = _seek_table(file)[-1]
    file.seek(at + 8)
    return {page_id if known else None: place for known, page_id, *place in struct.iter_unpack("<?qIII", file.read(size - 8))}


def read_record(file: BinaryIO, page_id: int | None) -> Record:
    """One record of a bundle, from its frame alone."""
    frame, offset, length = read_index(file)[page_id]
    return next(parse_records(_unpack(file, _seek_table(file)[frame])[offset : offset + length]))


def _find_revisits(pages: DataFrame, least: int) -> DataFrame:
    """Pages (``id``, ``digest``) whose payload is stored with another page (``refers_to``), the one with the largest id."""
    sized = settle(pages.where(F.octet_length("payload") >= least).select("id", "digest").where("id is not null"))
    stored = settle(sized.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return sized.join(stored, "digest").where("id != refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z", least_revisit: int = 1000, level: int = 3) -> None:
    """Write every row of ``pages`` as a record, into a new folder of bundles at ``path``.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one with
    the largest id is stored in full as ``response``; the others are ``revisit``
    records that refer to it.  A null page is an empty payload.  Pages without an id are
    always stored in full.  An id may occur with several payloads; each of them is
    stored, and a revisit's digest tells which one it means.  ``date`` is the capture time that the records name.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    revisits = _find_revisits(pages, least_revisit)
    payload = F.when(F.col("refers_to").isNull(), F.col("payload"))
    records = pages.join(revisits, ["id", "digest"], "left").select("id", "url", "refers_to", payload.alias("payload"), F.octet_length("payload").cast("long").alias("size"), "digest")

    def bundle(batches):
        open_ = Bundle(level)
        for batch in batches:
            for r in batch.to_pylist():
                kind = "response" if r["refers_to"] is None else "revisit"
                open_.add(r["id"], write_record(Record(r["id"], r["url"], kind, r["payload"], r["size"], r["digest"], r["refers_to"]), date))
                if open_.size >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([open_.close()])], ["bundle"])
                    open_ = Bundle(level)
        if open_.index:
            yield pa.RecordBatch.from_arrays([pa.array([open_.close()])], ["bundle"])

    # Spark's text writer puts any bytes into any file system it knows.  Each file
    # is one row, and the row separator is the magic number that closes a bundle.
    closing = struct.pack("<I", SEEKABLE).decode("latin-1")
    files = records.mapInArrow(bundle, "bundle binary").select(F.col("bundle").cast("string"))
    files.write.options(maxRecordsPerFile=1, encoding="ISO-8859-1", lineSep=closing).text(path)


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Return the records of all bundles at ``path``; ``payloads=False`` checks payloads but leaves them out."""
    names = [*Record._fields, "file", "frame"]

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with pa.BufferReader(content.as_buffer()) as file:
                    for k, frame in enumerate(_seek_table(file)):
                        if frame[2]:
                            rows = [{**r._asdict(), "payload": r.payload if payloads else None, "file": name, "frame": k} for r in parse_records(_unpack(file, frame))]
                            yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32()]
    schema = pa.schema(list(zip(names, kinds)))
    columns = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long, file string, frame int"
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, columns)
