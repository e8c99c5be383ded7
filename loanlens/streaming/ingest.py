"""Exactly-once ingestion of landed invoice files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlens import schema as S
from loanlens.sources.tables import conform_schema


def invoice_stream_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends Parquet invoice files landing in ``landing`` to the table at ``target``.

    Files may land in sub-folders of ``landing``. They are read with the declared schema and conformed to it; rows with an
    off-domain status or missing values are kept for the audits. The file
    sink records every committed batch in ``target/_spark_metadata`` and the
    source its progress in ``checkpoint``, so after any number of stops and
    restarts each landed row is in the target exactly once per landing.
    Readers must read ``target`` through Spark, which honours that log.
    """
    stream = spark.readStream.schema(S.SCHEMAS[S.INVOICES]).option("recursiveFileLookup", "true").parquet(landing)
    conformed = conform_schema(stream, S.INVOICES, stamp=False)
    writer = conformed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)
