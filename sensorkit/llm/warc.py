"""WARC archives in seekable Zstandard files.

Records are grouped into frames that decompress on their own. A seek table at the end of each
file (a skippable frame, so plain decompressors ignore it) lists the frames' sizes, and an
index table maps each record to its file, frame and place within the frame. One record is
thus read without touching the rest of the file.

Every task writes a file of its own, named after the task attempt. The index holds only the
files of attempts that succeeded, so repeated or lost attempts leave nothing that is read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.tables import stored, work_path
from sensorkit.llm.words import steps
from sensorkit.session import expose_package

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, file string, frame long, offset long, length long"


def record_bytes(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One WARC record: a response, or without its payload a revisit of ``refers_to``.

    The HTTP header of either states the full payload's length.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Header fields, length of the full payload, and the payload (empty for revisits)."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        http = dict(line.split(": ", 1) for line in data[body:start - 4].decode().split("\r\n")[1:])
        yield fields, int(http["Content-Length"]), data[start:end]
        at = end + 4


@dataclass
class SeekableWriter:
    """Writes frames of about ``frame_bytes`` and ends the file with their seek table."""

    out: object
    frame_bytes: int = 1 << 20
    level: int = 6
    sizes: list[tuple[int, int]] = field(default_factory=list)
    waiting: bytearray = field(default_factory=bytearray)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset within the decompressed frame."""
        if self.waiting and len(self.waiting) + len(record) > self.frame_bytes:
            self._frame()
        place = len(self.sizes), len(self.waiting)
        self.waiting += record
        return place

    def _frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=self.level, write_checksum=True).compress(bytes(self.waiting))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.waiting)))
        self.waiting = bytearray()

    def finish(self) -> None:
        if self.waiting:
            self._frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE))


class SeekableReader:
    """Reads single frames of a file by its seek table."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        file.seek(size - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", file.read(8 * count)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        self.file.seek(self.starts[number])
        packed, size = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)


def open_archive(path: str) -> SeekableReader:
    files, name = pafs.FileSystem.from_uri(path)
    return SeekableReader(files.open_input_file(name))


def read_record(file: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], int, bytes]:
    """One record by its row of the index, reading a single frame."""
    return next(parse_records(open_archive(file).frame(frame)[offset:offset + length]))


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z",
                   least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the index.

    ``folder`` is a path or URI that all executors reach, by default a new one in the shared
    working folder. Of records with equal payloads of at least ``least_revisit_bytes``, the
    one with the smallest page_id holds the payload and the others refer to it. A null html
    is an empty payload and a null url is left out. Rows that repeat the smallest page_id, or
    have none, hold their payload themselves. An empty table writes nothing.
    """
    spark = pages.sparkSession
    expose_package(spark)
    folder = folder or work_path(spark, "warc")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text")).withColumn(
        "digest", F.sha1(F.encode("text", "UTF-8")))
    first = (rows.where(F.octet_length("text") >= least_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    refers = F.when(F.col("page_id") != F.col("first"), F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    records = rows.join(first, "digest", "left").select(name.alias("record_id"), "url", "text", refers.alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, writer = TaskContext.get(), None
        path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        for step in steps(frames, "text"):
            if writer is None:
                files, local = pafs.FileSystem.from_uri(path)
                files.create_dir(local.rpartition("/")[0], recursive=True)
                writer = SeekableWriter(files.open_output_stream(local, compression=None))
            index = []
            for own, url, text, refers_to in step.itertuples(index=False):
                record = record_bytes(own, url, text.encode("utf-8", "replace"), date, refers_to)
                index.append((own, path, *writer.add(record), len(record)))
            yield pd.DataFrame(index, columns=["record_id", "file", "frame", "offset", "length"])
        if writer is not None:
            writer.finish()
            writer.out.close()

    return stored(records.mapInPandas(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the files in ``index``, read frame by frame, one file per task.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (SHA-1 in base32) and ``payload`` (null for revisits). The digest of a
    response is computed from the payload that was read.
    """
    expose_package(index.sparkSession)
    files = index.select("file").distinct()
    names = ["record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["file"]:
                archive = open_archive(path)
                for number in range(len(archive.sizes)):
                    yield pd.DataFrame([_read(*r) for r in parse_records(archive.frame(number))], columns=names)

    return files.repartition(max(1, files.count())).mapInPandas(
        read, "record_id string, url string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")


def _read(fields: dict[str, str], size: int, payload: bytes) -> tuple:
    revisit = fields["WARC-Type"] == "revisit"
    digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    return (fields["WARC-Record-ID"].strip("<>"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            fields["WARC-Refers-To"].strip("<>") if revisit else None, size if revisit else len(payload),
            digest, None if revisit else payload)
