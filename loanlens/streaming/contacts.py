"""Right-party contact rates kept current over a stream of collection contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens import schema as S
from loanlens.functions.text import fold_channel
from loanlens.plans.collection import collection_campaigns
from loanlens.sources.parted import PARTS
from loanlens.sources.storage import has_version, replace_table
from loanlens.streaming.reports import keyed_report_stream, landed_rows, stream_name


def cpc_counts(contacts: DataFrame) -> DataFrame:
    """Contacts and right-party contacts per folded channel, with their rate."""
    sums = contacts.groupBy(fold_channel(F.col("forma_acionamento")).alias("forma_acionamento")).agg(
        F.count(F.lit(1)).alias("contatos"), F.count(F.when(F.col("cpc") == 1, F.lit(1))).alias("cpc")
    )
    return sums.withColumn("taxa_cpc", F.col("cpc").cast("double") / F.col("contatos").cast("double"))


def cpc_rate_streaming(
    spark: SparkSession, landing: str, result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Streams contacts from ``landing`` and keeps per-channel CPC rates at ``result``.

    A contact delivered again in a later batch is dropped by a streaming
    de-duplication on ``id_debt_collection`` (repeated keys are copies of one
    contact); its state holds one key per contact seen, kept in the state
    store under ``checkpoint``. The aggregate runs in complete mode and each
    batch writes the whole (small) per-channel result as a new committed
    version tagged with the stream and batch id.
    """
    stream = (
        spark.readStream.schema(S.SCHEMAS[S.DEBT_COLLECTION]).option("recursiveFileLookup", "true").parquet(landing)
    )
    rates = cpc_counts(stream.dropDuplicates(["id_debt_collection"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tag = f"{stream_name(spark)}-b{batch_id}"
        if not has_version(spark, result, tag):
            replace_table(batch, result, tag=tag)

    writer = (
        rates.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def collection_campaigns_streaming(
    spark: SparkSession, landing: str, report: str, checkpoint: str, available_now: bool = True, parts: int = PARTS
) -> StreamingQuery:
    """Keeps the campaigns at ``report`` current while contacts land; :func:`~loanlens.streaming.reports.read_report` reads them.

    A contact may come late or again. The campaigns of every contract that a batch
    touches are formed anew from all of its contacts, so late ones extend, join or
    add campaigns as if they had come in time.
    """

    def recompute(batch, rows_of):
        touched = batch.select("id_contrato").distinct()
        return collection_campaigns(rows_of(touched)), touched

    stream = landed_rows(spark, landing, S.DEBT_COLLECTION)
    return keyed_report_stream(spark, stream, report, checkpoint, "id_contrato", recompute, available_now, parts)
