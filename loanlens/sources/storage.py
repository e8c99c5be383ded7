"""Versioned report tables that readers never see half-written.

Plain Parquet folders cannot be replaced atomically: an overwrite deletes the
old files before the new ones are complete. A report table here is a folder of
versions, ``<path>/_v<number>-<id>``, numbered by time but always above the last. A new version is written beside the
old ones, and Spark's commit marks it with ``_SUCCESS`` only once every task
has finished. Readers take the newest committed version, so they see either
the previous report or the new one in full. Older versions stay for readers
that already hold them; removing them is left to the table's retention
policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.session import scratch_path

_PREFIX = "_v"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of the report table at ``path``, oldest first."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(name)
    return [f"{path.rstrip('/')}/{name}" for name in sorted(found)]


def tables_below(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, sorted; none if it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def has_version(spark: SparkSession, path: str, tag: str) -> bool:
    """Whether a committed version tagged ``tag`` exists."""
    return any(v.endswith(f"-{tag}") for v in committed_versions(spark, path))


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def new_version(spark: SparkSession, path: str, tag: str) -> str:
    """Path of a version newer than all committed ones; it becomes one itself with :func:`commit_version`."""
    last = current_version(spark, path)
    # A driver whose clock is behind must not write an older version than the last.
    above = int(last.rsplit("/", 1)[1][len(_PREFIX) :].split("-")[0]) + 1 if last else 0
    return f"{path.rstrip('/')}/{_PREFIX}{max(time.time_ns(), above):020d}-{tag}"


def commit_version(spark: SparkSession, version: str) -> None:
    """Makes a version of several tables, written below ``version``, the current one at once."""
    fs, marker = _hadoop_path(spark, f"{version}/_SUCCESS")
    fs.create(marker).close()


def replace_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, tag: str | None = None
) -> str:
    """Writes ``df`` as the new current version of the table at ``path``.

    ``tag`` names the version (default: random), so a writer can tell whether
    it already committed a given version; see :func:`has_version`.
    """
    version = new_version(df.sparkSession, path, tag or uuid.uuid4().hex[:8])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of a table at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table below the shared folder and read back.

    Steps that share it don't repeat the work before it, also where an executor is
    lost, and each reads only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
