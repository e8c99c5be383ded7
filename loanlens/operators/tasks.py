"""How many tasks the steps over a whole table should have.

Spark sizes tasks by compressed bytes. Keys and dates compress well, so such a task
can hold many millions of rows, and a step that keeps its task's rows in memory
needs much of it. These steps take their tasks from the number of rows instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.sources.storage import saved

ROWS_PER_TASK = 500_000
# A group with more rows than this is spread over several tasks.
ROWS_PER_GROUP = 100_000


def tasks_for(table: DataFrame) -> int:
    """Tasks of at most about :data:`ROWS_PER_TASK` rows, and no fewer than the session's shuffle partitions.

    Of a stored table only the files' footers are read to count its rows.
    """
    least = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-table.count() // ROWS_PER_TASK))


def by_group_size(rows: DataFrame, group: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that one task can hold, dealt by group, and those of larger groups if there are any.

    ``rows`` is read again for each, so it should be a stored table. Rows whose
    group is null form one group.
    """
    sizes = rows.groupBy(*[F.col(key).alias(f"_large_{key}") for key in group]).agg(F.count(F.lit(1)).alias("_rows"))
    large = saved(sizes.where(F.col("_rows") > ROWS_PER_GROUP).drop("_rows"), "large_groups")
    tasks, others = tasks_for(rows), None
    if not large.isEmpty():
        same = F.lit(True)
        for key in group:
            same &= F.col(key).eqNullSafe(F.col(f"_large_{key}"))
        rows, others = rows.join(large, same, "left_anti"), rows.join(large, same, "left_semi")
    return rows.repartition(tasks, *group), others
