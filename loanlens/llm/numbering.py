"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ROWS_PER_PIECE = 1_000_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2 ... within each value of ``group``.

    Every group is dealt into pieces of about :data:`ROWS_PER_PIECE` rows by a
    hash of the ``order`` columns. Pieces are numbered on their own and start
    where the pieces before them end, so no task holds a whole large group.
    ``rows`` is read twice and should be a written table; rows that are equal in
    all of ``order`` and ``group`` may swap numbers.
    """
    pieces = rows.count() // ROWS_PER_PIECE + 1
    dealt = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    sizes = dealt.groupBy(group, "_piece").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(W.partitionBy(group).orderBy("_piece")) - F.col("_size")
    starts = sizes.select(group, "_piece", before.alias("_before"))
    place = F.row_number().over(W.partitionBy(group, "_piece").orderBy(*order))
    return (
        dealt.join(starts, [group, "_piece"])
        .withColumn(name, F.col("_before") + place - 1)
        .drop("_piece", "_before")
    )
