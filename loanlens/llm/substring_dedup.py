"""Removing passages that occur more than once in a corpus.

A passage is a window of consecutive words. Hashing every window and sending
the hashes round would move more data than the texts. Instead, only shorter
anchors that start at some positions are sent: positions whose remainder by a
period lies in a difference cover, a set in which any two remainders are the
same distance away from a pair of members. Two equal windows, wherever they
start, then hold an equal anchor at the same place. Only windows around anchors
that occur again are extended to their full length and compared.

Hashes travel packed by the chunk of documents they come from, each once per
chunk, and the answers travel back as one bit per hash. A passage that every
document shares therefore costs one hash per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.words import covered, split_words, word_hashes

WINDOW_WORDS = 35
CHUNK_BYTES = 8_000_000

# Period and remainders: every remainder by the period is a difference of two of them.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
}
SHORTEST_ANCHOR = 8

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_ANSWERS = "chunk bigint, stage int, bucket bigint, bits binary"
_HASHES = "chunk bigint, bucket bigint, hashes binary"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of a useful length in windows of ``window`` words."""
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= SHORTEST_ANCHOR)
    return period, DIFFERENCE_COVERS[period]


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive numbers."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, dtype=np.uint64)
    up = np.cumprod(np.append(np.uint64(1), np.full(n - 1, _BASE, dtype=np.uint64)))
    down = np.cumprod(np.append(np.uint64(1), np.full(n - width, _BASE_INVERSE, dtype=np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * up))
    runs = (sums[width:] - sums[:-width]) * down
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(30))


class Chunk:
    """Documents whose windows are compared with those of all other chunks."""

    def __init__(self, texts: pa.Array, window: int, buckets: int):
        self.words, self.bounds = split_words(texts)
        self.window = window
        self.period, self.cover = cover_for(window)
        self.edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
        self.hashes = word_hashes(self.words) if len(self.words) else np.zeros(0, dtype=np.uint64)
        lengths = np.diff(self.bounds)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.bounds[:-1], lengths)
        self.after = np.repeat(lengths, lengths) - self.place

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        width = self.window - self.period + 1
        starts = np.flatnonzero(np.isin(self.place % self.period, self.cover) & (self.after >= width))
        return starts, run_hashes(self.hashes, width)[starts]

    def windows(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the full windows that hold one of ``anchors``."""
        first = anchors - np.minimum(self.place[anchors], self.period - 1)
        reach = np.zeros(len(self.hashes), dtype=np.int64)
        np.maximum.at(reach, first, anchors - first + 1)
        starts = np.flatnonzero(covered(reach) & (self.after >= self.window))
        return starts, run_hashes(self.hashes, self.window)[starts]

    def packed(self, chunk: int, hashes: np.ndarray) -> pa.Table:
        """Each different hash once, in rising order, cut into buckets."""
        values = np.unique(hashes)
        parts = np.split(values, np.searchsorted(values, self.edges))
        rows = [(b, part.tobytes()) for b, part in enumerate(parts) if len(part)]
        columns = [[chunk] * len(rows), [b for b, _ in rows], [data for _, data in rows]]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["chunk", "bucket", "hashes"])

    def repeated(self, hashes: np.ndarray, answers: dict[int, bytes]) -> np.ndarray:
        """Which of ``hashes`` occur again, here or, by the ``answers`` to :meth:`packed`, in another chunk."""
        values, places, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = counts > 1
        ends = [*np.searchsorted(values, self.edges).tolist(), len(values)]
        start = 0
        for bucket, end in enumerate(ends):
            if end > start:
                bits = np.frombuffer(answers[bucket], dtype=np.uint8)
                again[start:end] |= np.unpackbits(bits, count=end - start).astype(bool)
            start = end
        return again[places]


def _answers(hashes: DataFrame, stage: int) -> DataFrame:
    """For each chunk and bucket, a bit per hash: whether another chunk sent it too."""

    def compare(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(data.as_buffer(), dtype=np.uint64) for data in rows["hashes"]]
        values = np.sort(np.concatenate(sent))
        shared = np.unique(values[1:][values[1:] == values[:-1]])
        bits = []
        for own in sent:
            at = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
            bits.append(np.packbits(shared[at] == own if len(shared) else np.zeros(len(own), bool)).tobytes())
        stages = pa.array([stage] * len(bits), pa.int32())
        return pa.table([rows["chunk"], stages, rows["bucket"], pa.array(bits, pa.binary())], ["chunk", "stage", "bucket", "bits"])

    return hashes.groupBy("bucket").applyInArrow(compare, _ANSWERS)


def remove_repeats(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    Every word goes that lies in a window of ``window`` words whose sequence of
    words also starts anywhere else, in the same document or another. All
    occurrences go, the first too, and windows are judged on the input. The
    words kept are joined by one space. Null and empty texts have no words and
    keep an empty text; texts shorter than a window keep all their words.

    Equal sequences are told by 64-bit hashes of the anchor and the window.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    dealt = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), "doc_id", "text")

    def load(rows: pa.Table) -> Chunk:
        return Chunk(rows["text"].combine_chunks(), window, chunks)

    def replies(rows: pa.Table, stage: int) -> dict[int, bytes]:
        return {r["bucket"]: r["bits"] for r in rows.to_pylist() if r["stage"] == stage}

    def send_anchors(rows: pa.Table) -> pa.Table:
        chunk = load(rows)
        return chunk.packed(rows["chunk"][0].as_py(), chunk.anchors()[1])

    def repeated_anchors(chunk: Chunk, answers: pa.Table) -> np.ndarray:
        starts, hashes = chunk.anchors()
        return starts[chunk.repeated(hashes, replies(answers, 0))]

    def send_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = load(rows)
        return chunk.packed(rows["chunk"][0].as_py(), chunk.windows(repeated_anchors(chunk, answers))[1])

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = load(rows)
        starts, hashes = chunk.windows(repeated_anchors(chunk, answers))
        reach = np.zeros(len(chunk.words), dtype=np.int64)
        reach[starts[chunk.repeated(hashes, replies(answers, 1))]] = window
        kept = ~covered(reach)
        before = np.append(0, np.cumsum(kept))[chunk.bounds]
        words = chunk.words.filter(pa.array(kept)).to_pylist()
        n_words = np.diff(chunk.bounds)
        texts = [" ".join(words[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
        columns = [rows["doc_id"], pa.array(n_words), pa.array(n_words - np.diff(before)), pa.array(texts, pa.string())]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    by_chunk = dealt.groupBy("chunk")
    anchors = _answers(by_chunk.applyInArrow(send_anchors, _HASHES), 0)
    windows = _answers(by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(send_windows, _HASHES), 1)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return by_chunk.cogroup(anchors.union(windows).groupBy("chunk")).applyInArrow(
        remove, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_text string"
    )
