"""Streams survive restarts, take each landed row once and converge to the batch reports."""

import datetime as dt

from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.plans.behaviour import payment_anomalies
from loanlens.plans.defaults import fpd_spd
from loanlens.sources.tables import scan_table
from loanlens.streaming import ingest, reports


def _rounds(df):
    """Splits rows into three landing rounds by load day, nulls first."""
    day = F.to_date("criado_em")
    return [
        df.where(F.col("criado_em").isNull() | (day < dt.date(2024, 1, 1))),
        df.where((day >= dt.date(2024, 1, 1)) & (day < dt.date(2025, 1, 1))),
        df.where(day >= dt.date(2025, 1, 1)),
    ]


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_exactly_once_across_restarts(spark, sf_small, scratch):
    invoices = scan_table(spark, sf_small, S.INVOICES)
    target, checkpoint = f"{scratch}/target", f"{scratch}/checkpoint"
    for i, part in enumerate(_rounds(invoices)):
        part.write.parquet(f"{scratch}/landing/round-{i}")
        ingest.invoice_stream_ingest(spark, f"{scratch}/landing", target, checkpoint).awaitTermination()
        # A restart with nothing new must not append anything.
        ingest.invoice_stream_ingest(spark, f"{scratch}/landing", target, checkpoint).awaitTermination()
    assert _multiset(spark.read.parquet(target)) == _multiset(invoices)


def test_fpd_spd_stream_equals_batch_report(spark, sf_small, scratch):
    invoices = scan_table(spark, sf_small, S.INVOICES)
    for i, part in enumerate(_rounds(invoices)):
        part.write.parquet(f"{scratch}/landing/round-{i}")
        reports.fpd_spd_streaming(
            spark, f"{scratch}/landing", f"{scratch}/report", f"{scratch}/cp"
        ).awaitTermination()
    streamed = reports.read_report(spark, f"{scratch}/report")
    assert _multiset(streamed) == _multiset(fpd_spd(invoices, sort=False))


def test_anomaly_stream_replaces_rows_changed_by_late_rows(spark, sf_small, scratch):
    invoices = scan_table(spark, sf_small, S.INVOICES)
    contracts = scan_table(spark, sf_small, S.CONTRACTS)
    # Land the newest loads first, so that older rows arrive late and reshuffle histories.
    for i, part in enumerate(reversed(_rounds(invoices))):
        part.write.parquet(f"{scratch}/landing/round-{i}")
        reports.payment_anomalies_streaming(
            spark, f"{scratch}/landing", contracts, f"{scratch}/report", f"{scratch}/cp"
        ).awaitTermination()
    streamed = reports.read_report(spark, f"{scratch}/report")
    assert _multiset(streamed) == _multiset(payment_anomalies(invoices, contracts, sort=False))
