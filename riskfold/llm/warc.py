"""WARC archives in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each holding a group of
WARC records, followed by a seek table in a skippable frame, so any reader of
plain ``.warc.zst`` can read it from start to end.  An index table maps every
record identifier to its bundle, frame and offset inside the frame: one record
costs one ranged read and one frame to decompress.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.hashing import small_batches
from riskfold.session import fresh_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and footer
_END = b"\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit that keeps the HTTP headers and names the record it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in uri), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items())
    return b"WARC/1.1\r\n" + head + _END + block + _END + _END


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """(WARC fields, HTTP headers, payload, where the next record starts) of the record at ``at``."""
    fields, at = _headers(data, at)
    end = at + int(fields["Content-Length"])
    http, body = _headers(data, at)
    return fields, http, data[body:end], end + 4


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


class BundleWriter:
    """Writes records to one bundle; a frame closes once it holds ``frame_bytes``."""

    def __init__(self, path: str, frame_bytes: int):
        system, name = fs.FileSystem.from_uri(path)
        self.path, self.out, self.frame_bytes = path, system.open_output_stream(name, compression=None), frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.held, self.size, self.frames, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """(frame, offset in the decompressed frame) of the record."""
        place = len(self.frames), self.size
        self.held.append(record)
        self.size += len(record)
        if self.size >= self.frame_bytes:
            self._close_frame()
        return place

    def _close_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.held))
        self.out.write(frame)
        self.frames.append((len(frame), self.size))
        self.held, self.size, self.written = [], 0, self.written + len(frame)

    def close(self) -> None:
        if self.held:
            self._close_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Random access to the frames of a bundle through its seek table."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)))
        self.frames, at = [], 0
        for packed, _ in sizes:
            self.frames.append((at, packed))
            at += packed

    def frame(self, n: int) -> bytes:
        at, size = self.frames[n]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, at))

    def close(self) -> None:
        self.file.close()


def write_archives(pages: DataFrame, folder: str | None = None, revisit_from: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 256 << 20,
                   date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row and return the stored index: ``id``, ``bundle``, ``frame``, ``offset``.

    Among rows with equal payloads of at least ``revisit_from`` bytes, those
    with the smallest id are responses and the others revisits of it.  A null
    payload is empty, a null URI is the record's own identifier, and a row
    without an id is always a response.  Bundles go below ``folder``, by
    default a new folder in the shared work folder; each attempt of a task
    writes files of its own, and the index names those of the attempts that
    counted.
    """
    folder = folder or fresh_dir(pages.sparkSession, "warc")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).alias("uri"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    marked = rows.join(first, "digest", "left").select("id", "uri", "payload", F.when(F.col("id") > F.col("first"), F.col("first")).alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, index = None, []
        for batch in small_batches(batches, "payload"):
            for row in batch.to_pylist():
                bundle = bundle or BundleWriter(f"{folder}/bundles/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                name = record_name(row["id"])
                refers = None if row["refers_to"] is None else record_name(row["refers_to"])
                index.append((row["id"], bundle.path, *bundle.add(warc_record(name, row["uri"] or name, row["payload"], refers, date))))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    yield index_rows(index)
                    bundle, index = None, []
        if bundle:
            bundle.close()
            yield index_rows(index)

    def index_rows(index: list[tuple]) -> pa.RecordBatch:
        kinds = {"id": pa.int64(), "bundle": pa.string(), "frame": pa.int32(), "offset": pa.int64()}
        return pa.record_batch({k: pa.array(v, t) for (k, t), v in zip(kinds.items(), zip(*index))})

    _make_folder(f"{folder}/bundles")
    marked.mapInArrow(written, "id long, bundle string, frame int, offset long").write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _make_folder(path: str) -> None:
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name, recursive=True)


def record_name(row_id: int | None) -> str:
    return f"urn:record:{'' if row_id is None else row_id}"


def read_archives(index: DataFrame) -> DataFrame:
    """Every indexed record read back: ``id``, ``uri``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``payload``.

    ``payload`` is null for revisits, whose size and digest are those of the
    payload they repeat.  A response whose payload does not have the stated
    digest raises an error.
    """
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in sorted(batch.to_pylist(), key=lambda r: (r["bundle"], r["frame"])):
                bundle = BundleReader(row["bundle"])
                data = bundle.frame(row["frame"])
                bundle.close()
                yield pa.RecordBatch.from_pylist([record(data, at) for at in row["offsets"]], schema)

    def record(data: bytes, at: int) -> dict:
        fields, http, payload, _ = parse_record(data, at)
        response, digest = fields["WARC-Type"] == "response", fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if response and payload_digest(payload) != digest:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
        return {"id": row_id(fields["WARC-Record-ID"]), "uri": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                "refers_to": row_id(fields.get("WARC-Refers-To", "")), "payload_bytes": int(http["Content-Length"]),
                "payload_digest": digest, "payload": payload if response else None}

    def row_id(name: str) -> int | None:
        number = name.strip("<>").rpartition(":")[2]
        return int(number) if number else None

    schema = pa.schema({"id": pa.int64(), "uri": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})
    return frames.mapInArrow(read, "id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
