"""Token ids of a corpus in binary files, with the document boundaries in near-minimal space.

A file holds the ids of its documents in one array. Where documents end, and
their ids, are rising numbers and are kept as Elias-Fano sequences: of each
number the low bits are stored as they are, the high bits as gaps between set
bits. A sample of the set bits' places leads to any boundary without reading
those before it.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanlens.llm.storage import open_file, saved, write_file
from loanlens.llm.tokenization import encoder
from loanlens.session import scratch_path

MAGIC = b"TOKSTOR1"
END_ID = 0
FILE_TOKENS = 16_000_000
SAMPLED = 256


class EliasFano:
    """Rising numbers from 0, each readable on its own."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        top = int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        places = (values >> low_bits) + np.arange(len(values))
        bits = np.zeros(int(places[-1]) + 1 if len(values) else 0, dtype=np.uint8)
        bits[places] = 1
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        return cls(len(values), low_bits, np.packbits(low), np.packbits(bits), places[::SAMPLED].astype("<i8"))

    def __getitem__(self, index: int) -> int:
        """The number at ``index``: goes on from the last sampled set bit before it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place = int(self.samples[index // SAMPLED])
        missing = index % SAMPLED
        byte = place // 8
        ones = int(self.high[byte]) & (0xFF >> place % 8)
        while ones.bit_count() <= missing:
            missing -= ones.bit_count()
            byte += 1
            ones = int(self.high[byte])
        place = 8 * byte + int(np.flatnonzero(np.unpackbits(np.uint8([ones])))[missing])
        at = index * self.low_bits
        window = np.unpackbits(self.low[at // 8 : (at + self.low_bits + 7) // 8])[at % 8 :][: self.low_bits]
        return (place - index << self.low_bits) + sum(int(bit) << i for i, bit in enumerate(window))

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[: self.count] - np.arange(self.count)
        low = np.unpackbits(self.low)[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits))

    def write(self, out: io.BytesIO) -> None:
        out.write(struct.pack("<5q", self.count, self.low_bits, len(self.low), len(self.high), len(self.samples)))
        for part in (self.low, self.high, self.samples):
            out.write(part.tobytes())

    @classmethod
    def read(cls, source) -> EliasFano:
        count, low_bits, low, high, samples = struct.unpack("<5q", source.read(40))
        return cls(
            count,
            low_bits,
            np.frombuffer(source.read(low), np.uint8),
            np.frombuffer(source.read(high), np.uint8),
            np.frombuffer(source.read(8 * samples), "<i8"),
        )


def file_bytes(doc_ids: list[int | None], tokens: list[bytes]) -> bytes:
    """One file of documents in rising order of id, those without an id first.

    ``tokens`` are 32-bit ids; they take 16 bits in the file if all of them fit.
    """
    known = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
    first = int(known[0]) if len(known) else 0
    ids = np.frombuffer(b"".join(tokens), dtype="<u4")
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    out = io.BytesIO()
    out.write(MAGIC + struct.pack("<3q", width, len(doc_ids) - len(known), first))
    EliasFano.encode(known - first).write(out)
    EliasFano.encode(np.cumsum([len(t) // 4 for t in tokens])).write(out)
    out.write(ids.astype(f"<u{width}").tobytes())
    return out.getvalue()


class TokenFile:
    """A file of :func:`file_bytes`, open for reading one document or all."""

    def __init__(self, source):
        if source.read(8) != MAGIC:
            raise ValueError("not a token file")
        self.source = source
        self.width, self.nameless, self.first = struct.unpack("<3q", source.read(24))
        self.ids = EliasFano.read(source)
        self.ends = EliasFano.read(source)
        self.data = source.tell()

    def document(self, index: int) -> np.ndarray:
        """The token ids of the document at ``index``."""
        start, end = self.ends[index - 1] if index else 0, self.ends[index]
        self.source.seek(self.data + self.width * start)
        return np.frombuffer(self.source.read(self.width * (end - start)), dtype=f"<u{self.width}")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(doc_id, start, token ids)`` of every document, in file order."""
        self.source.seek(self.data)
        tokens = np.frombuffer(self.source.read(), dtype=f"<u{self.width}")
        ids = [None] * self.nameless + (self.ids.all() + self.first).tolist()
        start = 0
        for doc_id, end in zip(ids, self.ends.all().tolist()):
            yield doc_id, start, tokens[start:end]
            start = end


def write_token_files(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    file_tokens: int = FILE_TOKENS,
) -> tuple[str, DataFrame]:
    """Writes the ids of all documents, in rising order of ``doc_id``, and returns the folder and its list of files.

    Every document ends with ``end_id``; null and empty texts have only that.
    Rows without an id come first. The list has a row per file: ``name``,
    ``first_token`` (ids in the files before it), ``n_docs`` and ``n_tokens``.
    An empty table gives an empty list.
    """
    folder = folder or scratch_path(spark, "token-files")
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part, files = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        tokens: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            name = write_file(folder, ".tokens", file_bytes(ids, tokens))
            row = {"part": part, "file": files, "name": name, "n_docs": len(ids), "n_tokens": size}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for number, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(number)
                tokens.append(encode(value.as_py() or "") + end)
                size += len(tokens[-1]) // 4
                if size >= file_tokens:
                    yield close()
                    ids, tokens, size, files = [], [], 0, files + 1
        if ids:
            yield close()

    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = saved(
        spark,
        ordered.mapInArrow(write, "part bigint, file bigint, name string, n_docs bigint, n_tokens bigint"),
        "token-file-list",
    )
    before = F.sum("n_tokens").over(W.orderBy("part", "file")) - F.col("n_tokens")
    return folder, files.select("name", before.alias("first_token"), "n_docs", "n_tokens")


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` in the whole corpus, ``n_tokens`` and 32-bit ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(folder, row["name"]) as source:
                    rows = []
                    for doc_id, start, ids in TokenFile(source).documents():
                        data = ids.astype("<u4").tobytes()
                        rows.append({"doc_id": doc_id, "start": row["first_token"] + start, "n_tokens": len(ids), "ids": data})
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
