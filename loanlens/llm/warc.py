"""Web pages in WARC files made of independently compressed Zstandard frames.

Records are grouped into frames, each readable on its own. A table at the end of
the file, itself a frame that plain decoders skip, gives the size of every
frame. An index maps each record to its file, its frame and its place in the
unpacked frame, so one record costs one frame to read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import open_file, saved, write_file
from loanlens.session import scratch_path

FRAME_BYTES = 1_000_000
FILE_BYTES = 128_000_000
RECORD_DATE = "1970-01-01T00:00:00Z"

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id bigint, file string, frame bigint, offset bigint, length bigint"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
_RECORDS_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; without a ``payload`` it is a revisit and holds only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}"]
    lines += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if payload is None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http;msgtype=response"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URL_SAFE = "%/:?#[]@!$&'()*+,;=-._~"


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> dict:
    """The fields of :data:`RECORDS` of one record; digest and size of a response are those of what it holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    response = warc["WARC-Type"] == "response"
    return {
        "page_id": _page(warc["WARC-Record-ID"]),
        "url": warc.get("WARC-Target-URI"),
        "record_type": warc["WARC-Type"],
        "refers_to": _page(warc.get("WARC-Refers-To")),
        "payload_bytes": len(payload) if response else int(_headers(http)["Content-Length"]),
        "payload_digest": digest(payload) if response else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if response else None,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: packed and unpacked size of each frame, their number, and the mark of the format."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


class Bundle:
    """A seekable file, open for reading."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        source.seek(end - 9 - 8 * count)
        sizes = [packed for packed, _ in struct.iter_unpack("<II", source.read(8 * count))]
        self.starts = [0]
        for size in sizes:
            self.starts.append(self.starts[-1] + size)

    def frame(self, number: int) -> bytes:
        self.source.seek(self.starts[number])
        return zstandard.decompress(self.source.read(self.starts[number + 1] - self.starts[number]))


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_shared_bytes: int = 0,
    date: str = RECORD_DATE,
) -> tuple[str, DataFrame]:
    """Writes a record per page and returns the folder and the index (:data:`INDEX`).

    Of pages with equal payloads of ``least_shared_bytes`` or more, the one with
    the smallest id is written in full; the others are revisits of it. Null html
    is an empty payload; a null url leaves out its header. Pages without an id
    are revisits only if a page with one has their payload, and rows that repeat
    the smallest id are all written in full. An empty table gives an empty index.
    """
    folder = folder or scratch_path(spark, "warc")
    payloads = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")
    ).withColumn("sha1", F.sha1("html"))
    firsts = payloads.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    revisit = (F.octet_length("html") >= least_shared_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull()
    records = payloads.join(firsts, "sha1").select(
        "page_id",
        "url",
        F.when(~revisit, F.col("html")).alias("html"),
        F.octet_length("html").alias("size"),
        "sha1",
        F.when(revisit, F.col("first_id")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        frame, packed, frames, index = [], [], [], []
        frame_size = 0

        def close_frame() -> None:
            nonlocal frame, frame_size
            packed.append(packer.compress(b"".join(frame)))
            frames.append((len(packed[-1]), frame_size))
            frame, frame_size = [], 0

        def close_file() -> pa.RecordBatch:
            nonlocal packed, frames, index
            if frame:
                close_frame()
            name = write_file(folder, ".warc.zst", b"".join([*packed, seek_table(frames)]))
            ids, numbers, offsets, lengths = zip(*index)
            columns = [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), *map(pa.array, (numbers, offsets, lengths))]
            packed, frames, index = [], [], []
            return pa.RecordBatch.from_arrays(columns, ["page_id", "file", "frame", "offset", "length"])

        for batch in batches:
            for row in zip(*batch.columns):
                number, address, text, size, sha1, refers_to = (value.as_py() for value in row)
                payload = None if text is None else text.encode()
                sha1 = base64.b32encode(bytes.fromhex(sha1)).decode()
                record = record_bytes(number, address, payload, size, sha1, refers_to, date)
                index.append((number, len(frames), frame_size, len(record)))
                frame.append(record)
                frame_size += len(record)
                if frame_size >= FRAME_BYTES:
                    close_frame()
                    if sum(size for size, _ in frames) >= FILE_BYTES:
                        yield close_file()
        if index:
            yield close_file()

    return folder, saved(spark, records.mapInArrow(write, INDEX), "warc-index")


def read_archives(folder: str, index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, as :data:`RECORDS`; each frame is unpacked once per task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, bundle, current, frame = None, None, (None, None), b""
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["file"] != current[0]:
                    if source:
                        source.close()
                    source = open_file(folder, entry["file"])
                    bundle = Bundle(source)
                if (entry["file"], entry["frame"]) != current:
                    current = (entry["file"], entry["frame"])
                    frame = bundle.frame(entry["frame"])
                rows.append(parse_record(frame[entry["offset"] : entry["offset"] + entry["length"]]))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_ARROW)
        if source:
            source.close()

    # The index is small beside the archives, so these tell how many tasks there should be.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // FILE_BYTES + 1
    by_frame = index.repartition(tasks, "file", "frame").sortWithinPartitions("file", "frame", "offset")
    return by_frame.mapInArrow(read, RECORDS)
