"""Forecast receipts follow past payment shares, come close to what was paid and use nothing from later."""

import pytest

from pyspark.sql import functions as F

from builders import D, borrowers_df, contracts_df, invoice, invoices_df
from loanlens import jobs
from loanlens import schema as S
from loanlens.plans import cash_flow
from loanlens.sources.tables import scan_table

CUT = D(2024, 12, 1)


def forecast(invoices, contracts, borrowers, cut=CUT):
    known = cash_flow.known_instalments(invoices, contracts, borrowers, cut)
    segments = cash_flow.segments_with_contracts(contracts, borrowers, cut)
    rows = cash_flow.cash_flow_forecast(known, cash_flow.payment_rates(known, cut), segments, cut).collect()
    return {(r.segmento, r.mes): r.valor_previsto for r in rows}


def test_money_comes_in_as_in_the_past(spark):
    # Of the past amounts half is paid in the due month and half of the rest in the month after.
    past = [
        invoice(1, 1, 1, D(2024, 8, 10), "Paid", D(2024, 8, 12), "50.00"),
        invoice(2, 1, 2, D(2024, 8, 10), "Paid", D(2024, 9, 1), "25.00"),
        invoice(3, 1, 3, D(2024, 8, 10), "Overdue", None, "25.00"),
        invoice(3, 1, 3, D(2024, 8, 10), "Overdue", None, "25.00"),  # a repeated row counts once
    ]
    coming = [invoice(4, 1, 4, D(2025, 1, 10), "Paid", D(2025, 1, 10), "80.00")]
    loans = contracts_df(spark, [(1, 1, D(2024, 7, 1), 100, 6), (2, 2, D(2024, 7, 1), 100, 6), (3, 3, CUT, 100, 6)])
    clients = borrowers_df(spark, [(1, "a", " agro", "SP"), (2, "b", "PME", "SP"), (3, "c", "Varejo", "SP")])
    found = forecast(invoices_df(spark, past + coming), loans, clients)
    assert len(found) == 24 and {segment for segment, _ in found} == {"Agro", "PME"}
    assert {key: value for key, value in found.items() if value} == pytest.approx(
        {("Agro", D(2025, 1, 1)): 40.0, ("Agro", D(2025, 2, 1)): 20.0}
    )


def test_forecast_is_close_to_what_was_paid(spark, scratch, sf_mid):
    found = jobs.cash_flow_forecast(spark, sf_mid, CUT, f"{scratch}/cash")
    assert found.where("valor_previsto IS NULL OR valor_previsto < 0").count() == 0
    compared = spark.read.parquet(f"{scratch}/cash/comparison").groupBy("segmento").agg(
        F.sum("valor_previsto").alias("previsto"), F.sum("valor_recebido").alias("recebido"), F.sum("pagamentos").alias("n")
    )
    large = compared.where("n >= 1500").collect()
    assert large and all(abs(r.previsto / r.recebido - 1) < 0.1 for r in large)


def test_forecast_does_not_see_later_payments(spark, sf_small):
    invoices, contracts, borrowers = (scan_table(spark, sf_small, t) for t in (S.INVOICES, S.CONTRACTS, S.BORROWERS))
    seen = (F.col("status") == S.STATUS_PAID) & (F.col("data_pgto") < F.lit(CUT))
    hidden = invoices.withColumn("data_pgto", F.when(seen, F.col("data_pgto"))).withColumn(
        "status", F.when(seen, F.col("status")).otherwise("Open")
    )
    assert forecast(invoices, contracts, borrowers) == pytest.approx(forecast(hidden, contracts, borrowers))
