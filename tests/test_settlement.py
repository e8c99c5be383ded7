"""Hand-worked cases for payments over dues, survival, campaigns and clients per span of months."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import D, borrowers_df, contracts_df, invoice, invoices_df
from loanlens import schema as S
from loanlens.plans.activity import add_to_summaries, paying_clients_any_period
from loanlens.plans.defaults import dues_with_payments
from loanlens.plans.reports import default_hazard
from loanlens.plans.settlement import payment_waterfall
from loanlens.sources.tables import scan_table


def test_payments_cover_the_oldest_dues_to_the_cent(spark):
    rows = [
        invoice(1, 1, 1, D(2024, 1, 1), "Overdue", None, "100.00"),
        invoice(2, 1, 2, D(2024, 2, 1), "Paid", D(2024, 2, 9), "150.01"),
        invoice(3, 1, 3, D(2024, 3, 1), "Paid", D(2024, 2, 1), "30.00"),
        invoice(3, 1, 3, D(2024, 3, 1), "Paid", D(2024, 2, 1), "30.00"),  # a repeated row counts once
        invoice(4, 1, 4, D(2024, 4, 1), "Cancelled", None, "70.00"),
        invoice(5, 2, 1, None, "Open", None, "10.00"),
    ]
    found = payment_waterfall(invoices_df(spark, rows)).orderBy("id_fatura", F.col("id_pagamento").desc()).collect()
    assert [(r.id_fatura, r.id_pagamento, r.data_pgto, r.valor) for r in found] == [
        (1, 3, D(2024, 2, 1), Decimal("30.00")),
        (1, 2, D(2024, 2, 9), Decimal("70.00")),
        (2, 2, D(2024, 2, 9), Decimal("80.01")),
        (2, None, None, Decimal("70.00")),
        (3, None, None, Decimal("30.00")),
        (5, None, None, Decimal("10.00")),
    ]


def test_running_contracts_count_as_long_as_observed(spark):
    issue = D(2024, 1, 1)
    rows = [
        invoice(1, 1, 1, D(2024, 1, 11), "Overdue"),  # defaults after 40 days: period 1
        invoice(2, 2, 1, D(2024, 3, 11), "Paid", D(2024, 3, 11)),  # observed for 100 days: period 3
        invoice(3, 3, 1, D(2024, 1, 2), "Open"),  # observed for 31 days: period 1
        invoice(4, 4, 1, D(2024, 1, 2), "Paid", None),  # tells nothing
    ]
    loans = contracts_df(spark, [(k, k, issue, 100, 6) for k in range(1, 5)])
    clients = borrowers_df(spark, [(k, "x", " varejo", "SP") for k in range(1, 5)])
    found = default_hazard(invoices_df(spark, rows), loans, clients, dt.date(2025, 1, 1)).orderBy("periodo").collect()
    assert [(r.segmento, r.periodo, r.em_risco, r.inadimplentes) for r in found] == [
        ("Varejo", 0, 3, 0), ("Varejo", 1, 3, 1), ("Varejo", 2, 1, 0), ("Varejo", 3, 1, 0)
    ]
    assert [round(r.sobrevivencia, 9) for r in found] == [1.0, 0.666666667, 0.666666667, 0.666666667]


def test_clients_of_a_span_count_once_after_a_further_load(spark, sf_mid, scratch):
    invoices, loans = scan_table(spark, sf_mid, S.INVOICES), scan_table(spark, sf_mid, S.CONTRACTS)
    old = F.coalesce(F.col("criado_em") < F.lit("2024-06-01").cast("timestamp_ntz"), F.lit(True))
    for part in (invoices.where(old), invoices.where(~old)):
        summaries = add_to_summaries(spark, f"{scratch}/clients", part, loans)
    found = {(r.inicio, r.fim): r.clientes for r in paying_clients_any_period(summaries).collect()}
    paid = invoices.where("status = 'Paid' AND data_pgto IS NOT NULL").join(loans, "id_contrato")
    payers = {}
    for r in paid.select(F.trunc("data_pgto", "month").alias("mes"), "id_cliente").distinct().collect():
        payers.setdefault(r.mes, set()).add(r.id_cliente)
    months = sorted(payers)
    assert len(found) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        clients = set()
        for last in months[i:]:
            clients |= payers[last]
            assert abs(found[first, last] - len(clients)) <= max(1, 0.02 * len(clients))


def test_dues_meet_the_first_two_payments(spark):
    rows = [
        invoice(1, 1, 1, D(2024, 1, 10), "Paid", D(2024, 1, 31)),
        invoice(2, 1, 2, D(2024, 2, 10), "Overdue"),
        invoice(3, 1, 3, D(2024, 3, 10), "Paid", D(2024, 3, 1)),
        invoice(4, 2, 2, D(2024, 2, 10), "Paid", D(2024, 2, 1)),
    ]
    found = [tuple(r) for r in dues_with_payments(invoices_df(spark, rows)).orderBy("id_contrato").collect()]
    assert found == [
        (1, D(2024, 1, 10), D(2024, 1, 31), D(2024, 2, 10), D(2024, 3, 1), True, False),
        (2, None, D(2024, 2, 1), D(2024, 2, 10), None, None, None),
    ]
