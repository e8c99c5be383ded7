"""Reading portfolio tables with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema as S
from loanlens.functions.dates import load_time
from loanlens.sources.storage import current_version

RELOADS = "_reloads"


def table_path(location: str, table: str) -> str:
    """Storage path of ``table`` below ``location``: ``<location>/<table>.parquet``.

    The path may be a single Parquet file or a folder of them; both read the same.
    """
    return f"{location.rstrip('/')}/{table}.parquet"


def current_location(spark: SparkSession, location: str) -> str:
    """Where the portfolio at ``location`` lies now.

    A full reload writes its tables beside the old ones and then makes them
    current with one marker (:func:`~loanlens.plans.loads.replace_load`). Jobs
    that read more than once look this up first and so stay with one portfolio.
    """
    return current_version(spark, f"{location.rstrip('/')}/{RELOADS}") or location


def scan_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Every stored row of ``table`` with exactly the declared columns and types.

    The declared schema is handed to the reader, never inferred: a declared
    column missing from storage reads as nulls and extra stored columns are
    not read at all. Values are not trimmed, re-cased, normalised or
    de-duplicated. Filters and projections placed on the result reach the
    Parquet scan.
    """
    return spark.read.schema(S.SCHEMAS[table]).parquet(table_path(current_location(spark, location), table))


def scan_stored_amounts(spark: SparkSession, location: str, table: str) -> DataFrame:
    """:func:`scan_table`, but amounts keep the type they are stored with.

    Audits need it: amounts too large or too precise for the declared type are
    stored with another one.
    """
    path = table_path(current_location(spark, location), table)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    fields = [
        T.StructField(f.name, stored.get(f.name, f.dataType)) if f.name in S.MONEY_COLUMNS.get(table, ()) else f
        for f in S.SCHEMAS[table]
    ]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_portfolio(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The four portfolio tables, keyed by table name."""
    location = current_location(spark, location)
    return {t: scan_table(spark, location, t) for t in S.TABLES}


def _representable(value: Column, stored: T.DataType, declared: T.DataType) -> Column:
    """``value`` in its declared type, null if that would change it."""
    converted = value.try_cast(declared)
    if stored == declared:
        return value
    if isinstance(stored, T.StringType) and isinstance(declared, T.DecimalType):
        return F.when(value.try_cast("decimal(38,18)") == converted, converted)
    shortened = isinstance(stored, (T.TimestampType, T.TimestampNTZType)) and isinstance(declared, T.DateType)
    if shortened or (isinstance(stored, T.NumericType) and isinstance(declared, T.NumericType)):
        return F.when(converted.try_cast(stored) == value, converted)
    return converted


def conform_schema(
    df: DataFrame,
    table: str,
    loaded_at: dt.datetime | Column | None = None,
    stamp: bool = True,
) -> DataFrame:
    """Casts raw rows to ``table``'s declared types and stamps missing load times.

    Columns come out in declared order. A value that cannot be represented in
    its declared type becomes null (the audits report it), also where the cast
    would only round or cut it; text keeps its content. ``criado_em`` keeps a stored value and is ``loaded_at`` where
    null; ``loaded_at`` defaults to the current timestamp of the query. With
    ``stamp=False`` load times are kept as they are, nulls included.
    """
    present = {f.name: f.dataType for f in df.schema}
    if loaded_at is None:
        missing = F.localtimestamp()
    elif isinstance(loaded_at, Column):
        missing = loaded_at
    else:
        missing = load_time(loaded_at)
    cols = []
    for field in S.SCHEMAS[table].fields:
        if field.name in present:
            value = _representable(F.col(field.name), present[field.name], field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        if field.name == "criado_em" and stamp:
            value = F.coalesce(value, missing.cast(field.dataType))
        cols.append(value.alias(field.name))
    return df.select(*cols)
