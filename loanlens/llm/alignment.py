"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. A sparse matrix says which bytes each token of
the first one covers, another one the same for the second; the product of the first
with the transpose of the second links every two tokens that share a byte. Where
both have a token end, the text falls into groups, and the product of the matrices
of tokens and groups links all tokens of a group.

Links are counted over the corpus by the ids of their two tokens, as documents that
hold them. Each chunk of documents sends a pair of ids once, with its number of
documents, and gets the count of the whole corpus back.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanlens.llm.storage import saved
from loanlens.llm.tokenization import encoder
from loanlens.llm.words import slices_by_size

CHUNK_BYTES = 4_000_000
ROWS_PER_BLOCK = 1 << 18

_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
_ALIGNED = (
    "chunk bigint, doc_id {id_type}, "
    + ", ".join(f"{name} bigint" for name in _MEASURES)
    + ", groups_sha256 string, links binary, pairs array<bigint>, pair_documents array<bigint>"
)


class Csr(NamedTuple):
    """A sparse matrix by rows: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``, in rising order."""

    starts: np.ndarray
    columns: np.ndarray


def bytes_of_tokens(sizes: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens of ``sizes`` bytes in a row."""
    starts = np.append(0, np.cumsum(sizes))
    return Csr(starts, np.arange(starts[-1]))


def tokens_of_bytes(sizes: np.ndarray) -> Csr:
    """The transpose of :func:`bytes_of_tokens`."""
    return Csr(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


def groups_of_tokens(groups: np.ndarray) -> Csr:
    """Tokens by groups, where ``groups`` has the group of each token."""
    return Csr(np.arange(len(groups) + 1), groups)


def tokens_of_groups(groups: np.ndarray) -> Csr:
    """The transpose of :func:`groups_of_tokens`, for groups in rising order."""
    counts = np.bincount(groups)
    return Csr(np.append(0, np.cumsum(counts)), np.arange(len(groups)))


def row_products(left: Csr, right: Csr) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries of ``left`` times ``right``, as rows, columns and values, some rows of ``left`` at a time.

    Each row of the product is the sum of the rows of ``right`` that the row of
    ``left`` names. These must follow each other in order of their columns, so
    that equal entries stand together.
    """
    for first in range(0, len(left.starts) - 1, ROWS_PER_BLOCK):
        starts = left.starts[first : first + ROWS_PER_BLOCK + 1]
        named = left.columns[starts[0] : starts[-1]]
        sizes = right.starts[named + 1] - right.starts[named]
        rows = np.repeat(np.repeat(np.arange(first, first + len(starts) - 1), np.diff(starts)), sizes)
        skipped = right.starts[named] - (np.cumsum(sizes) - sizes)
        columns = right.columns[np.arange(len(rows)) + np.repeat(skipped, sizes)]
        new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))[: len(rows)])
        yield rows[new], columns[new], np.diff(np.append(new, len(rows)))


def product_sizes(left: Csr, right: Csr) -> np.ndarray:
    """Entries in each row of the product where rows of ``left`` have a single one; nothing is multiplied."""
    return right.starts[left.columns + 1] - right.starts[left.columns]


class Vocabulary:
    """The bytes of each token, and its id in decimal digits before a comma, a bar or a semicolon."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(token) for token in tokens])
        self.digits = np.array([f"{i}{mark}" for mark in ",|;" for i in range(len(tokens))], dtype="S10")

    def writes(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text


class Tokenizers:
    """A byte-level tokenizer file and a sentencepiece model; both see each text with a space before it."""

    def __init__(self, byte_level: str, pieces: str):
        self.encoder = encoder(byte_level)
        with open(byte_level, encoding="utf-8") as file:
            rules = json.load(file)
        if rules["normalizer"] or rules["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{byte_level} is no byte-level tokenizer that keeps texts as they are")
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        bytes_of = {(byte if byte in printable else next(others)): byte for byte in range(256)}
        tokens = {i: bytes(bytes_of[ord(char)] for char in token) for token, i in rules["model"]["vocab"].items()}
        self.a = Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.b = Vocabulary([self._piece(i) for i in range(self.model.vocab_size())])
        # Where spaces stand only at the start of pieces, no piece runs on from a word to the next.
        self.by_word = not any(b" " in token.lstrip(b" ") for token in self.b.tokens)

    def _piece(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def _pieces(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of ``texts`` by the sentencepiece model, which sees each word once where spaces allow it."""
        cut = [words if self.by_word and "" not in (words := text.split(" ")) else [text] for text in texts]
        words = list(set(chain.from_iterable(cut)))
        known = {word: array("i", ids).tobytes() for word, ids in zip(words, self.model.encode(words, num_threads=1))}
        ids = [b"".join(map(known.__getitem__, words)) for words in cut]
        return [np.frombuffer(data, dtype=np.int32).astype(np.int64) for data in ids]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text by both; none where the second changes the text."""
        # No token runs on from a letter to the space behind it, so the letter goes as one token.
        first = [np.frombuffer(self.encoder.encode("x " + text), dtype="<u4")[1:] if text else [] for text in texts]
        second = self._pieces(texts)
        none = np.zeros(0, dtype=np.int64)
        # Byte-level tokens always write the text itself.
        pairs = [
            (a.astype(np.int64), b) if text and self.b.writes(b, b" " + text.encode()) else (none, none)
            for text, a, b in zip(texts, first, second)
        ]
        return [a for a, _ in pairs], [b for _, b in pairs]


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """One pair per Python worker; it lives on from task to task."""
    return Tokenizers(byte_level, pieces)


class Alignment:
    """The tokens of some texts, one text after the other, and how they belong together."""

    def __init__(self, both: Tokenizers, texts: list[str]):
        a, b = both.encode(texts)
        self.both = both
        self.a_starts = np.append(0, np.cumsum([len(ids) for ids in a]))
        self.b_starts = np.append(0, np.cumsum([len(ids) for ids in b]))
        self.a, self.b = np.concatenate(a), np.concatenate(b)
        self.a_sizes, self.b_sizes = both.a.sizes[self.a], both.b.sizes[self.b]
        a_ends, b_ends = np.cumsum(self.a_sizes), np.cumsum(self.b_sizes)
        # The last token of each group, and the group of each token.
        self.a_last, self.b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        self.a_groups, self.b_groups = (np.cumsum(last) - last for last in (self.a_last, self.b_last))

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of all two tokens that share a byte."""
        found = list(row_products(bytes_of_tokens(self.a_sizes), tokens_of_bytes(self.b_sizes)))
        none = [np.zeros(0, dtype=np.int64)]
        return np.concatenate([rows for rows, _, _ in found] or none), np.concatenate([columns for _, columns, _ in found] or none)

    def shared_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The places of all two tokens of the same group, a block at a time."""
        for rows, columns, _ in row_products(groups_of_tokens(self.a_groups), tokens_of_groups(self.b_groups)):
            yield rows, columns

    def shared_group_counts(self) -> np.ndarray:
        """For each token of the first tokenizer, the tokens of the second in its group."""
        if not len(self.a):
            return np.zeros(0, dtype=np.int64)
        return product_sizes(groups_of_tokens(self.a_groups), tokens_of_groups(self.b_groups))

    def groups_written(self) -> list[bytes]:
        """The ids of each text by group, such as ``a1,a2|b1;a3|b2,b3``."""
        # Each group has its tokens of the first tokenizer, then those of the second.
        a_until = np.flatnonzero(self.a_last) + 1
        b_before = np.append(0, np.flatnonzero(self.b_last) + 1)
        written = np.empty(len(self.a) + len(self.b), dtype="S10")
        a_digits, b_digits = self.both.a.digits, self.both.b.digits
        written[np.arange(len(self.a)) + b_before[self.a_groups]] = a_digits[self.a + self.a_last * len(self.both.a.sizes)]
        written[np.arange(len(self.b)) + a_until[self.b_groups]] = b_digits[self.b + 2 * self.b_last * len(self.both.b.sizes)]
        starts = (self.a_starts + self.b_starts).tolist()
        return [written[start:end].tobytes().replace(b"\0", b"")[:-1] for start, end in zip(starts, starts[1:])]


def _between(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sums of ``values`` from each start to the next."""
    return np.diff(np.append(0, np.cumsum(values))[starts])


def _chunk(both: Tokenizers, chunk: int, doc_ids: pa.Array, texts: pa.Array, schema: pa.Schema) -> pa.RecordBatch:
    """A row per text; the first also has the chunk's pairs of ids, and ``links`` their places among these."""
    aligned = Alignment(both, [text or "" for text in texts.to_pylist()])
    a, b = aligned.overlaps()
    owner = np.searchsorted(aligned.a_starts, a, side="right") - 1
    pairs, places = np.unique(aligned.a[a] << 32 | aligned.b[b], return_inverse=True)
    held = np.unique(places * len(texts) + owner) // max(len(texts), 1)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    links = places.astype(np.min_scalar_type(len(pairs)))
    rest = [None] * (len(texts) - 1)
    measures = [
        np.diff(aligned.a_starts),
        np.diff(aligned.b_starts),
        _between(aligned.a_last, aligned.a_starts),
        np.diff(starts),
        _between(aligned.shared_group_counts(), aligned.a_starts),
    ]
    digests = [hashlib.sha256(text).hexdigest() if text else "" for text in aligned.groups_written()]
    columns = [
        [chunk] * len(texts),
        doc_ids,
        *measures,
        digests,
        [links[start:end].tobytes() for start, end in zip(starts, starts[1:])],
        [pairs, *rest],
        [np.bincount(held, minlength=len(pairs)), *rest],
    ]
    return pa.record_batch([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, schema)], schema=schema)


def align_tokenizers(
    spark: SparkSession,
    documents: DataFrame,
    byte_level: str,
    pieces: str,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers belong together, per document and over the corpus.

    ``byte_level`` is the path of a byte-level tokenizer file (A) and ``pieces``
    that of a sentencepiece model (B). Both get each text with a space before it,
    and strings of special tokens are ordinary text.

    The first table has a row per document: its id, tokens by A and B, groups,
    links between tokens that share a byte, links within groups
    (``n_group_links``), ``n_best`` links to a token of B that is the most
    frequent one for its token of A, ``count_sum`` and ``groups_sha256``, a digest
    of the ids by group. The second table has the counts: ``a_id``, ``b_id``, the
    ``documents`` that hold the two linked, and whether that is the highest count
    of ``a_id``, ties included. Null and empty texts, and texts that a tokenizer
    changes, have no tokens: zeros and an empty digest. Repeated rows count each.
    """
    named = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = _ALIGNED.format(id_type=named.schema["doc_id"].dataType.simpleString())
    arrow = {"chunk": pa.int64(), **dict.fromkeys(_MEASURES, pa.int64()), "groups_sha256": pa.string(), "links": pa.binary()}
    arrow |= {"pairs": pa.list_(pa.int64()), "pair_documents": pa.list_(pa.int64())}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(byte_level, pieces)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            names = ["chunk", "doc_id", *[name for name in arrow if name != "chunk"]]
            types = pa.schema([(name, batch["doc_id"].type if name == "doc_id" else arrow[name]) for name in names])
            start = 0
            for texts in slices_by_size(batch["text"], CHUNK_BYTES):
                yield _chunk(both, chunk, batch["doc_id"].slice(start, len(texts)), texts, types)
                start += len(texts)
                chunk += 1

    aligned = saved(spark, named.mapInArrow(align, schema), "aligned")
    sent = aligned.where("pairs IS NOT NULL").select(
        F.col("chunk").alias("sender"), F.posexplode(F.arrays_zip("pairs", "pair_documents")).alias("place", "sent")
    )
    sent = sent.select("sender", "place", F.col("sent.pairs").alias("pair"), F.col("sent.pair_documents").alias("documents"))
    totals = sent.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # A token of A meets at most as many others as B has.
    highest = F.max("documents").over(W.partitionBy(F.shiftright("pair", 32)))
    totals = saved(spark, totals.withColumn("best", F.col("documents") == highest), "pair-counts")
    answers = sent.select("sender", "place", "pair").join(totals, "pair").select("sender", "place", "documents", "best")

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("place")
        documents, best = counts["documents"].to_numpy(), counts["best"].to_numpy()
        places = [np.frombuffer(links, dtype=np.min_scalar_type(len(counts))) for links in rows["links"].to_pylist()]
        rows = rows.drop_columns(["chunk", "links"])
        rows = rows.append_column("n_best", pa.array([int(best[p].sum()) for p in places], pa.int64()))
        return rows.append_column("count_sum", pa.array([int(documents[p].sum()) for p in places], pa.int64()))

    kept = aligned.drop("pairs", "pair_documents")
    result = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.drop("chunk", "links").schema)
    scored = kept.groupBy("chunk").cogroup(answers.groupBy("sender")).applyInArrow(score, f"{result}, n_best bigint, count_sum bigint")
    ids = [F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id")]
    return scored, totals.select(*ids, "documents", "best")
