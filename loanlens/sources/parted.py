"""Tables kept in parts, so that a change reads and writes only the parts it touches.

A row's part follows from a hash of its key. A list names the folders that make
up each part of each table; every change writes new folders and then a new list.
That list is one committed version (see :mod:`loanlens.sources.storage`), so all
tables below a path change together or not at all, and readers keep the state they
began with. Folders that no list names any more are left to the retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.sources.storage import current_version, has_version, replace_table, tables_below

# Parts of a new set of tables. A part should hold no more than a few tasks' work.
PARTS = 64
# A part gathered from more folders than this is written anew as one.
MOST_FOLDERS = 16

PART = "part"
_LIST = "tabela string, parte int, valor string"
_SCHEMA, _COUNT = -1, -2


class PartedTables:
    """The tables below ``path`` as they are now, and changes to them until :meth:`commit`."""

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts = parts
        self.schemas: dict[str, T.StructType] = {}
        self.folders: dict[tuple[str, int], list[str]] = {}
        version = current_version(spark, self._lists)
        # One row per folder in use, and there are at most MOST_FOLDERS for each part.
        for row in spark.read.schema(_LIST).parquet(version).collect() if version else []:
            if row.parte == _COUNT:
                self.parts = int(row.valor)
            elif row.parte == _SCHEMA:
                self.schemas[row.tabela] = T.StructType.fromJson(json.loads(row.valor))
            else:
                self.folders.setdefault((row.tabela, row.parte), []).append(row.valor)

    @property
    def _lists(self) -> str:
        return f"{self.path}/current"

    def has_change(self, tag: str) -> bool:
        """Whether the change tagged ``tag`` was committed."""
        return has_version(self.spark, self._lists, tag)

    def part_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def parts_of(self, keys: DataFrame, key: str) -> list[int]:
        """The parts that hold ``keys``; at most as many numbers as there are parts reach the driver."""
        return [row[0] for row in keys.select(self.part_of(key)).distinct().collect()]

    def read(self, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``table``, or of some of its parts, changes not yet committed included."""
        wanted = range(self.parts) if parts is None else parts
        if table not in self.schemas:
            raise FileNotFoundError(f"no table {table} at {self.path}")
        found = [folder for part in wanted for folder in self.folders.get((table, part), [])]
        if not found:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*found)

    def _write(self, table: str, rows: DataFrame) -> dict[int, str]:
        """Writes ``rows``, which have a column :data:`PART`, and returns the folder of each part."""
        folder = f"{self.path}/{table}/{uuid.uuid4().hex}"
        # Rebalancing puts a part into one file, or several where it is large.
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        return {int(name.removeprefix(f"{PART}=")): f"{folder}/{name}" for name in tables_below(self.spark, folder)}

    def add(self, table: str, rows: DataFrame, key: str) -> None:
        """Adds ``rows`` to ``table``, whose parts follow ``key``."""
        self.schemas.setdefault(table, rows.schema)
        for part, folder in self._write(table, rows.withColumn(PART, self.part_of(key))).items():
            self.folders.setdefault((table, part), []).append(folder)
        full = [part for part in range(self.parts) if len(self.folders.get((table, part), [])) > MOST_FOLDERS]
        if full:
            self.replace(table, self.read(table, full), key, full)

    def replace(self, table: str, rows: DataFrame, key: str, parts: Iterable[int]) -> None:
        """Makes ``rows`` all that ``parts`` of ``table`` hold."""
        self.schemas.setdefault(table, rows.schema)
        written = self._write(table, rows.withColumn(PART, self.part_of(key)))
        for part in parts:
            self.folders[table, part] = [written[part]] if part in written else []

    def commit(self, tag: str) -> None:
        """Makes all changes since the start current at once, as the change ``tag``."""
        rows = [("", _COUNT, str(self.parts))]
        rows += [(table, _SCHEMA, schema.json()) for table, schema in self.schemas.items()]
        rows += [(table, part, folder) for (table, part), found in self.folders.items() for folder in found]
        replace_table(self.spark.createDataFrame(rows, _LIST).coalesce(1), self._lists, tag=tag)
