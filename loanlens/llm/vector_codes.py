"""Compressing vectors to one byte for each of their parts.

Every position of a vector's parts has a codebook of a few typical parts, and a
part is stored as the number of the nearest one. Codebooks are refined in rounds,
each of which moves every entry to the mean of the parts nearest to it.

Parts are looked up through a coarse grid. An entry that is farther from all of a
cell than another entry can be from any point of it is nearest to none of the
parts there. Each task notes the remaining entries of every cell it meets, and only
these are compared with the cell's parts. All arithmetic is on integers, so results
do not depend on the order in which rows are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import saved

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Whole numbers of this size still have squared distances that fit in 64 bits.
LARGEST = 1 << 26
CELLS_ACROSS = 4
KNOWN_CELLS = 200_000


class GridBook:
    """One position's codebook, with the entries that can be nearest in each cell of a grid."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.width = int(np.ptp(entries)) // CELLS_ACROSS + 1 if entries.size else 1
        self.places: dict[bytes, int] = {}
        self.near = np.zeros((0, len(entries)), dtype=bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries are not beaten by another one all over the cell."""
        low = (cells * self.width)[:, None, :]
        high = low + self.width - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(self.entries - low), np.abs(high - self.entries))
        return (nearest**2).sum(2) <= (farthest**2).sum(2).min(1, keepdims=True)

    def _known(self, cells: np.ndarray) -> np.ndarray:
        if len(self.places) > KNOWN_CELLS:
            self.places.clear()
            self.near = self.near[:0]
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self.places]
        if new:
            self.places |= {keys[i]: len(self.near) + n for n, i in enumerate(new)}
            self.near = np.concatenate([self.near, self._candidates(cells[new])])
        return self.near[[self.places[key] for key in keys]]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each part, of equally near ones the first, and its squared distance."""
        cells, places = distinct_rows(parts // self.width)
        near = self._known(cells)[places]
        rows, entries = np.nonzero(near)
        distances = np.full(near.shape, np.iinfo(np.int64).max)
        distances[rows, entries] = ((parts[rows] - self.entries[entries]) ** 2).sum(1)
        found = distances.argmin(1)
        return found, distances[np.arange(len(parts)), found]


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a table of whole numbers, and where each row is among them."""
    low = rows.min(0, initial=0)
    spans = (rows.max(0, initial=0) - low + 1).tolist()
    steps = [1]
    for span in spans[:-1]:
        steps.append(steps[-1] * span)
    if not spans or steps[-1] * spans[-1] >= 1 << 63:
        found, places = np.unique(rows, axis=0, return_inverse=True)
        return found, places.reshape(-1)
    _, first, places = np.unique((rows - low) @ np.array(steps), return_index=True, return_inverse=True)
    return rows[first], places


def _parts(values: pa.Array, count: int) -> np.ndarray:
    """``values``, lists of one length, as an array of vectors by parts by components."""
    return values.flatten().to_numpy().reshape(len(values), count, -1)


def whole_vectors(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """``vectors`` with ``vector`` in whole numbers, ``floor(SCALE * x)``.

    Rows go whose vector is null, has a null or non-finite component, or another
    length than most vectors have.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col(vector).isNotNull() & finite)
    lengths = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = lengths["n"] if lengths else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    outside = F.exists(vector, lambda x: F.abs(x) * SCALE >= LARGEST)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    checked = F.when(outside, F.raise_error(F.lit(f"a component is not below {LARGEST // SCALE}"))).otherwise(whole)
    return usable.where(F.size(vector) == length).withColumn(vector, checked)


def _means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry moved to the mean, rounded down, of the parts nearest to it; unused ones stay."""
    count, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [GridBook(book) for book in books]
        sums = np.zeros(books.shape, dtype=np.int64)
        used = np.zeros((count, entries), dtype=np.int64)
        for batch in batches:
            parts = _parts(batch["vector"], count).astype(np.int64)
            for p, grid in enumerate(grids):
                found, _ = grid.nearest(parts[:, p])
                np.add.at(sums[p], found, parts[:, p])
                used[p] += np.bincount(found, minlength=entries)
        place = np.flatnonzero(np.repeat(used.ravel(), width))
        columns = [place, sums.ravel()[place], np.repeat(used.ravel(), width)[place]]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["place", "total", "used"])

    added = vectors.select("vector").mapInArrow(add_up, "place bigint, total bigint, used bigint")
    moved = books.ravel().copy()
    # One row for each component of the codebooks.
    for row in added.groupBy("place").agg(F.sum("total").alias("total"), F.sum("used").alias("used")).collect():
        moved[row.place] = row.total // row.used
    return moved.reshape(books.shape)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and component, from a table of ``vec_id`` and ``vector`` in whole numbers.

    They start as the parts of the vectors with the smallest ids. An id held by
    several vectors gives its smallest vector; vectors without an id give none.
    With fewer ids than ``entries``, codebooks are smaller.
    """
    ids = vectors.select("vec_id").where("vec_id IS NOT NULL").distinct().orderBy("vec_id").limit(entries)
    firsts = vectors.where(F.col("vec_id").isin([row.vec_id for row in ids.collect()]))
    rows = firsts.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    books = np.array([row.vector for row in rows], dtype=np.int64).reshape(len(rows), parts, -1 if rows else 0).swapaxes(0, 1)
    for _ in range(rounds if len(rows) else 0):
        books = _means(vectors, books)
    return books


def encoded(vector: Column, books: np.ndarray) -> Column:
    """Each vector's ``code``, a byte per part, and its ``error``, the squared distance to what the code stands for."""
    grids = [GridBook(book) for book in books]

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def encode(vectors: pa.Array) -> pa.Array:
        parts = _parts(vectors, len(grids)).astype(np.int64)
        found = [grid.nearest(parts[:, p]) for p, grid in enumerate(grids)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        errors = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)], ["code", "error"])

    return encode(vector)


def compress_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the columns ``keep``, ``code`` and ``error`` of each usable vector, and the codebooks.

    Unusable vectors (see :func:`whole_vectors`) have no row; repeated rows stay.
    ``entries`` is at most 256. Without any vector that has an id there are no
    codebooks, and no rows.
    """
    named = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), *keep)
    whole = saved(spark, whole_vectors(named, "vector", parts), "whole-vectors")
    books = fit_codebooks(whole, parts, entries, rounds)
    if not books.size:
        whole = whole.limit(0)
    coded = whole.withColumn("_coded", encoded(F.col("vector"), books))
    return coded.select("vec_id", *keep, "_coded.code", "_coded.error"), books
