"""Reading portfolio tables from, and writing them to, a relational database.

The database must be reachable from every executor; the JDBC driver jar of
the database (PostgreSQL, SQL Server, ...) must be on the cluster's class
path. The URL picks the dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.tables import conform_schema


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    key: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
    properties: dict[str, str] | None = None,
    conform_to: str | None = None,
) -> DataFrame:
    """A table or query result, read in ``partitions`` key ranges in parallel.

    Give ``table`` or ``query``. With ``key``, ``lower``, ``upper`` and
    ``partitions`` Spark issues one ranged ``SELECT`` per partition; the first
    range also takes keys below ``lower`` and null keys and the last takes keys
    from ``upper`` up, so the bounds only split the work and never drop rows.
    A query is read as a derived table, so it can be split the same way.
    ``conform_to`` names a portfolio table whose declared types the result is
    cast to.
    """
    if (table is None) == (query is None):
        raise ValueError("give either table or query")
    source = table if table is not None else f"({query}) loanlens_query"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    if key is not None:
        if lower is None or upper is None or not partitions:
            raise ValueError("a partitioned read needs key, lower, upper and partitions")
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    for name, value in (properties or {}).items():
        reader = reader.option(name, value)
    df = reader.load()
    return conform_schema(df, conform_to, stamp=False) if conform_to else df


def jdbc_write(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Bulk-writes ``df`` into ``table``; returns (tabela, linhas_escritas).

    Rows go in ``batch_size`` batched inserts, and each task writes its
    partition inside one transaction, so a failed task leaves none of its
    rows behind. ``overwrite`` truncates the table and keeps its definition.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode is 'append' or 'overwrite'")
    rows = df.count()
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .option("truncate", "true")
        .mode(mode)
    )
    for name, value in (properties or {}).items():
        writer = writer.option(name, value)
    writer.save()
    return spark.createDataFrame([(table, rows)], "tabela string, linhas_escritas bigint")
