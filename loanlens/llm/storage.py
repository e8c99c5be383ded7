"""Tables and files that one step of a job leaves for the next, in the shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs

from pyspark.sql import DataFrame, SparkSession

from loanlens.session import scratch_path


TEXTS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Hands texts to Python workers :data:`TEXTS_PER_BATCH` at a time; the setting stays with the session.

    Spark's default of 10,000 rows suits numbers. Of texts it fills tens of
    megabytes in the executor and again in each of its workers.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table below the shared folder and read back.

    This cuts the lineage: tasks lost with an executor read the table again
    instead of repeating the steps before it.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_file(folder: str, suffix: str, data: bytes) -> str:
    """Writes a new file below ``folder``, from any executor, and returns its name.

    Every attempt of a task writes a file of its own; a file counts only once
    the table that names it is written, so repeated attempts do no harm.
    """
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        out.write(data)
    return name


def open_file(folder: str, name: str):
    """A file below ``folder``, open for reading at any position."""
    files, root = fs.FileSystem.from_uri(folder)
    return files.open_input_file(f"{root}/{name}")
