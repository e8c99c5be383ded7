"""Risk reports kept current while invoice rows arrive as a stream.

A late invoice row can change a contract's first payment or a client's whole
history, so these reports cannot be streaming aggregates of the new rows
alone. The report and all rows received are kept in parts by key (see
:mod:`loanlens.sources.parted`), and each micro-batch is handled in
``foreachBatch`` as an ordinary batch job on the parts it touches:

1. the batch's rows are added to those received. A stream that starts over with
   a new checkpoint reads landed files again; files that an earlier stream
   stored are not stored twice;
2. the contracts or clients the batch touches are recomputed over all of their
   rows, with the same plan as the batch report;
3. they replace their rows in the report.

All of this takes effect as one committed change tagged with the stream and batch
id; a replayed batch whose change is committed is skipped. The stream's checkpoint
records which batches are done, so a restarted query resumes after the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens import schema as S
from loanlens.operators.joins import contract_owner
from loanlens.plans.behaviour import payment_anomalies
from loanlens.plans.defaults import fpd_spd
from loanlens.sources.parted import PARTS, PartedTables
from loanlens.sources.storage import saved

LANDED_FILE = "_landed_file"
RECEIVED, FILES, REPORT = "received", "files", "report"

# Takes the batch and a function that gives all rows received of some contracts, or with ``others`` also of those kept with them.
Recompute = Callable[[DataFrame, Callable[..., DataFrame]], tuple[DataFrame, DataFrame]]


def stream_name(spark: SparkSession) -> str:
    """The id of the running stream, which its checkpoint keeps over restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")


def store_new_rows(tables: PartedTables, batch: DataFrame, key: str, stream_id: str) -> DataFrame:
    """Adds the rows of ``batch`` from files that no other stream has stored, and returns them."""
    files = batch.select(LANDED_FILE).distinct()
    if FILES in tables.schemas:
        stored = tables.read(FILES, tables.parts_of(files, LANDED_FILE)).where(F.col("stream") != stream_id)
        batch = batch.join(stored, LANDED_FILE, "left_anti")
    tables.add(RECEIVED, batch.drop(LANDED_FILE), key)
    tables.add(FILES, files.withColumn("stream", F.lit(stream_id)), LANDED_FILE)
    return batch


def keyed_report_stream(
    spark: SparkSession,
    stream: DataFrame,
    report: str,
    checkpoint: str,
    key: str,
    recompute: Recompute,
    available_now: bool = True,
    parts: int = PARTS,
) -> StreamingQuery:
    """Runs ``recompute(batch, rows_of)`` per micro-batch and puts its result into the report.

    ``recompute`` returns the new report rows of the ``key`` values the batch
    touches, and these values. ``parts`` counts for a new report only.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        stream_id = stream_name(spark)
        tag = f"{stream_id}-b{batch_id}"
        tables = PartedTables(spark, report, parts)
        if tables.has_change(tag):
            return
        new = store_new_rows(tables, batch, "id_contrato", stream_id)

        def rows_of(contracts: DataFrame, others: bool = False) -> DataFrame:
            rows = tables.read(RECEIVED, tables.parts_of(contracts, "id_contrato"))
            wanted = contracts.select("id_contrato").hint("shuffle_hash")
            return rows if others else rows.join(wanted, "id_contrato", "left_semi")

        changed, touched = recompute(new, rows_of)
        where = tables.parts_of(touched, key)
        if REPORT in tables.schemas:
            old = tables.read(REPORT, where)
            changed = old.join(touched, key, "left_anti").unionByName(changed.select(*old.columns))
        tables.replace(REPORT, changed, key, where)
        tables.commit(tag)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_rows(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Files of ``table`` landing anywhere below ``landing``, as a stream with the declared schema and the file of each row."""
    rows = spark.readStream.schema(S.SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(landing)
    return rows.select("*", F.col("_metadata.file_path").alias(LANDED_FILE))


def fpd_spd_streaming(
    spark: SparkSession, landing: str, report: str, checkpoint: str, available_now: bool = True, parts: int = PARTS
) -> StreamingQuery:
    """Keeps the FPD / SPD report at ``report`` equal to the batch report over all rows received."""

    def recompute(batch, rows_of):
        touched = batch.select("id_contrato").distinct()
        # A contract's rows are reduced to one before they meet another table, however many it has.
        return fpd_spd(rows_of(touched, others=True), sort=False).join(touched, "id_contrato", "left_semi"), touched

    stream = landed_rows(spark, landing, S.INVOICES)
    return keyed_report_stream(spark, stream, report, checkpoint, "id_contrato", recompute, available_now, parts)


def payment_anomalies_streaming(
    spark: SparkSession,
    landing: str,
    contracts: DataFrame,
    report: str,
    checkpoint: str,
    available_now: bool = True,
    parts: int = PARTS,
) -> StreamingQuery:
    """Keeps the payment anomaly report current; ``contracts`` is read whole.

    A late row with an earlier due date shifts the history of its client's
    later rows, so every touched client is recomputed over all of its rows.
    """
    owners = contract_owner(contracts)

    def recompute(batch, rows_of):
        touched = batch.select("id_contrato").distinct().join(owners, "id_contrato").select("id_cliente").distinct()
        # Several steps need them, and none should look through the batch again.
        theirs = saved(owners.join(touched, "id_cliente", "left_semi"), "touched_contracts")
        # The report takes the rows of these contracts only, so others kept with them may come along.
        return payment_anomalies(rows_of(theirs, others=True), theirs, sort=False), theirs.select("id_cliente").distinct()

    stream = landed_rows(spark, landing, S.INVOICES)
    return keyed_report_stream(spark, stream, report, checkpoint, "id_cliente", recompute, available_now, parts)


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """The current state of a streamed report."""
    return PartedTables(spark, report).read(REPORT)
