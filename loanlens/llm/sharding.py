"""Dealing a corpus into shards of near equal bytes that are alike inside.

A k-d tree over the metadata: each node is cut at the weighted median of the
dimension along which it is widest, weights being bytes. All nodes of a level
are cut together. Dimensions are held as numbered bins, so a level needs only
the bytes per node and bin; the rows of the bin that holds the median are
parted by a hash of their key. Only the cuts, one per node, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanlens.llm.storage import saved

BINS = 1024
TIES = 1 << 16


def _binned(rows: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a bin number from 0 to ``BINS - 1``; null is in the lowest."""
    ends = rows.agg(*[f(F.col(d)) for d in dimensions for f in (F.min, F.max)]).first()
    bins = []
    for i, name in enumerate(dimensions):
        low, high = ends[2 * i], ends[2 * i + 1]
        if low is None or low == high:
            bins.append(F.lit(0).alias(f"_bin{i}"))
        else:
            share = (F.col(name).cast("double") - float(low)) / (float(high) - float(low))
            bins.append(F.coalesce(F.floor(share * (BINS - 1)), F.lit(0)).cast("int").alias(f"_bin{i}"))
    return bins


def _crossing(bytes_by: DataFrame, node: list[str], along: str, target: Column) -> DataFrame:
    """The first row of each node, in order of ``along``, at which the running bytes reach ``target``."""
    running = F.sum("bytes").over(W.partitionBy(*node).orderBy(along))
    return (
        bytes_by.withColumn("upto", running)
        .where(F.col("upto") >= target)
        .withColumn("_first", F.row_number().over(W.partitionBy(*node).orderBy(along)))
        .where("_first = 1")
        .drop("_first")
    )


def kd_shards(
    spark: SparkSession, rows: DataFrame, shards: int, size: str, dimensions: list[str], key: list[str]
) -> DataFrame:
    """Adds an integer column ``shard``, from 0 to ``shards - 1``.

    Bytes per shard (the sum of ``size``) differ by about one row's size, plus
    one part in 65,536 of a bin of rows alike in a dimension. ``dimensions`` are
    numeric columns; null counts as their lowest value. ``key`` tells rows
    apart: rows equal in it always share a shard. An empty table stays empty. An
    existing column ``shard`` is replaced.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    tie = F.pmod(F.xxhash64(*key), F.lit(TIES)).cast("int")
    lean = saved(spark, rows.select(F.col(size).alias("_size"), tie.alias("_tie"), *_binned(rows, dimensions)), "shard-metadata")
    cuts: dict[tuple[int, int], tuple[int, int, int]] = {}

    def place(tie: Column, bins: list[Column], first: int = 0, count: int = shards) -> Column:
        if (first, count) not in cuts:
            return F.lit(first)
        dimension, at, last_tie = cuts[first, count]
        left = count // 2
        goes_left = (bins[dimension] < at) | ((bins[dimension] == at) & (tie <= last_tie))
        return F.when(goes_left, place(tie, bins, first, left)).otherwise(place(tie, bins, first + left, count - left))

    own_bins = [F.col(f"_bin{i}") for i in range(len(dimensions))]
    level = [(0, shards)]
    while level := [node for node in level if node[1] > 1]:
        nodes = lean.withColumn("node", place(F.col("_tie"), own_bins)).where(
            F.col("node").isin([first for first, _ in level])
        )
        part = F.create_map(*[F.lit(x) for first, count in level for x in (first, (count // 2) / count)])[F.col("node")]
        axes = F.array(*[F.struct(F.lit(i).alias("dimension"), b.alias("bin")) for i, b in enumerate(own_bins)])
        by_bin = (
            nodes.select("node", "_size", F.inline(axes)).groupBy("node", "dimension", "bin").agg(F.sum("_size").alias("bytes"))
        )
        whole = W.partitionBy("node", "dimension")
        by_bin = by_bin.withColumn("width", F.max("bin").over(whole) - F.min("bin").over(whole)).withColumn(
            "total", F.sum("bytes").over(whole)
        )
        medians = _crossing(by_bin, ["node", "dimension"], "bin", F.col("total") * part)
        widest = F.row_number().over(W.partitionBy("node").orderBy(F.desc("width"), "dimension"))
        found = medians.withColumn("_widest", widest).where("_widest = 1").withColumn("part", part).collect()
        if not found:
            break
        # The bytes that the left side still wants from the bin of the median.
        wanted = {m["node"]: m["total"] * m["part"] - (m["upto"] - m["bytes"]) for m in found}
        in_bin = F.lit(False)
        for m in found:
            in_bin = in_bin | ((F.col("node") == m["node"]) & (own_bins[m["dimension"]] == m["bin"]))
        by_tie = nodes.where(in_bin).groupBy("node", "_tie").agg(F.sum("_size").alias("bytes"))
        want = F.create_map(*[F.lit(x) for node, w in wanted.items() for x in (node, float(w))])[F.col("node")]
        ties = {r["node"]: r for r in _crossing(by_tie, ["node"], "_tie", want).collect()}
        counts = dict(level)
        for m in found:
            node = m["node"]
            tie_row = ties[node]
            over = tie_row["upto"] - wanted[node] > tie_row["bytes"] / 2
            cuts[node, counts[node]] = (m["dimension"], m["bin"], tie_row["_tie"] - over)
        level = [x for n, c in level if (n, c) in cuts for x in ((n, c // 2), (n + c // 2, c - c // 2))]
    return rows.withColumn("shard", place(tie, _binned(rows, dimensions)).cast("int"))
