"""Streams with a new checkpoint, part-written loads, report order, load times and exact ties."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from builders import borrowers_df, contracts_df, delays_history, invoices_df
from loanlens import jobs
from loanlens import schema as S
from loanlens.functions.dates import load_time
from loanlens.plans.behaviour import client_delay_trend
from loanlens.plans.defaults import fpd_spd
from loanlens.sources.tables import scan_table
from loanlens.streaming import reports


def test_stream_with_a_new_checkpoint_reports_every_contract_once(spark, sf_small, scratch):
    invoices = scan_table(spark, sf_small, S.INVOICES)
    for i in range(2):
        invoices.where(F.pmod("id_contrato", F.lit(2)) == i).write.parquet(f"{scratch}/landing/round-{i}")
        reports.fpd_spd_streaming(
            spark, f"{scratch}/landing", f"{scratch}/report", f"{scratch}/checkpoint-{i}"
        ).awaitTermination()
    streamed = reports.read_report(spark, f"{scratch}/report")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, fpd_spd(invoices, sort=False).collect()))


def test_anomaly_report_comes_in_client_and_history_order(spark, sf_mid):
    rows = jobs.payment_anomalies_report(spark, sf_mid).select("id_cliente", "data_vcto").collect()
    keys = [(r.id_cliente, r.data_vcto or dt.date.max) for r in rows]
    assert keys == sorted(keys)


def test_load_times_do_not_depend_on_the_time_zone(spark, monkeypatch):
    moment = dt.datetime(2025, 5, 22, 1)
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        text = spark.range(1).select(load_time(moment).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-05-22 01:00:00"


@pytest.mark.parametrize(("delays", "expected"), [([17, 15, 1, 8, 9], -0.58), ([9, 8, 1, 15, 17], 0.58), ([3, 3, 3], None)])
def test_correlation_rounds_exact_ties_away_from_zero(spark, delays, expected):
    invoices = invoices_df(spark, delays_history(1, delays))
    report = client_delay_trend(invoices, contracts_df(spark, [(1, 1)]), borrowers_df(spark, [(1, "Ana")]))
    assert report.first().correlacao == expected
