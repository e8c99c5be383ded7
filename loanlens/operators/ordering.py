"""Ordinals and running totals over long, possibly skewed, ordered histories.

A client's payment history is ordered by due date across all of its
contracts. The direct plan, ``Window.partitionBy(client).orderBy(...)``, sorts
each client's history in one task; a corporate client that holds a large
share of all invoices would then hold that share of the whole job in a single
task.

So only groups that a task can hold are ordered that way, and the others are
spread. Their rows are cut the way a distributed sort cuts them, into ranges of
(group, order) of about equal size. A large group fills many ranges, a small
one shares a range with others, and nothing depends on how large a group is.
The cut is saved as a table, so that every reader and every
recomputed task sees the same ranges.

Inside a range, one window gives each row its position and the running sums of
the rows before it. What the group's earlier ranges held is added to them. Only
the first group of a range can have begun in an earlier one, so there are at
most as many such offsets as ranges, and they are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.tasks import by_group_size, tasks_for
from loanlens.sources.storage import saved

RANGE = "_range"


def in_ranges(df: DataFrame, order: Sequence[str | Column], ranges: int | None = None) -> DataFrame:
    """A saved copy of ``df``, range partitioned on ``order``, with the number of each row's range.

    The number of ranges follows the session's shuffle partitions and the
    data's size unless given. Rows equal in the whole order share a range.
    """
    cut = df.repartitionByRange(*([ranges] if ranges else []), *order)
    return saved(cut.withColumn(RANGE, F.spark_partition_id()), "ranges")


def running_history(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    ordinal: str = "ordinal",
    ranges: int | None = None,
) -> DataFrame:
    """Adds an ordinal and prior running sums per group.

    ``ordinal`` numbers each group's rows 1..n in ``order``; with an empty
    ``group`` it numbers all rows. For each ``name -> expression`` in ``sums``,
    ``prior_<name>`` is the sum of the expression over the group's earlier
    rows, 0 when there are none. Rows equal in the whole order are numbered in
    any order among themselves. Rows whose group is null form one group. With
    ``ranges``, groups of all sizes are cut into that many ranges.
    """
    sums = {"rows": F.lit(1).cast("long"), **(sums or {})}
    if ranges or not group:
        return _history_over_ranges(df, group, order, sums, ordinal, ranges)
    few, many = by_group_size(saved(df, "rows"), group)
    earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prior = {name: F.coalesce(F.sum(value).over(earlier), F.lit(0)) for name, value in sums.items()}
    placed = few.select(*df.columns, *_numbered(prior, ordinal))
    if many is None:
        return placed
    return placed.unionByName(_history_over_ranges(many, group, order, sums, ordinal, tasks_for(many)))


def _numbered(prior: Mapping[str, Column], ordinal: str) -> list[Column]:
    sums = [value.alias(f"prior_{name}") for name, value in prior.items() if name != "rows"]
    return [(prior["rows"] + 1).cast("long").alias(ordinal), *sums]


def _history_over_ranges(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column],
    ordinal: str,
    ranges: int | None,
) -> DataFrame:
    """:func:`running_history` of groups of any size."""
    valued = df.select("*", *[value.alias(f"_v_{name}") for name, value in sums.items()])
    saved = in_ranges(valued, [*group, *order], ranges)

    piece = Window.partitionBy(RANGE, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = saved.select("*", *[F.sum(f"_v_{name}").over(piece).alias(f"_p_{name}") for name in sums])

    pieces = saved.groupBy(RANGE, *group).agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    earlier = Window.partitionBy(*group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col(RANGE).alias("_o_range"),
        *[F.col(key).alias(f"_o_key_{key}") for key in group],
        *[F.sum(f"_t_{name}").over(earlier).alias(f"_o_{name}") for name in sums],
    ).where("_o_rows > 0")

    same_piece = F.col(RANGE) == F.col("_o_range")
    for key in group:
        same_piece &= F.col(key).eqNullSafe(F.col(f"_o_key_{key}"))
    placed = rows.join(F.broadcast(offsets), same_piece, "left")
    prior = {name: F.coalesce(f"_o_{name}", F.lit(0)) + F.coalesce(f"_p_{name}", F.lit(0)) for name in sums}
    return placed.select(*df.columns, *_numbered(prior, ordinal))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    Written as ``row_number() <= k`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each task sends at most ``k``
    rows per group, however many rows the group has.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
