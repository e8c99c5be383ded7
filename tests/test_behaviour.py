"""Payment anomalies and delay trends: labels, thresholds, nulls and ties."""

import pytest

from loanlens.plans.behaviour import client_delay_trend, payment_anomalies
from builders import D, borrowers_df, contracts_df, delays_history, invoice, invoices_df

NO, WORSE, BETTER, WITHIN = (
    "Sem histórico anterior",
    "Piora pontual (acima do histórico dele)",
    "Melhora pontual (abaixo do histórico dele)",
    "Dentro do histórico",
)

ANOMALY_CASES = [
    ("first row", [0], None, None, NO),
    ("upper edge", [0, 3], 0.0, None, WITHIN),
    ("above it", [0, 4], 0.0, None, WORSE),
    ("lower edge", [0, -3], 0.0, None, WITHIN),
    ("below it", [0, -4], 0.0, None, BETTER),
    ("edge with a deviation", [0, 1, 2, 5], 1.0, 1.0, WITHIN),
    ("spike", [0, 3, 10], 1.5, 2.1, WORSE),
    ("dip", [0, 3, 10, -10], 4.3, 5.1, BETTER),
    ("negative rounding tie", [-1, 0, 0, 0, 0], -0.3, 0.5, WITHIN),
    ("null history", [None, 9], None, None, WITHIN),
    ("null delay", [9, None], 9.0, None, WITHIN),
]


@pytest.fixture(scope="module")
def anomalies(spark):
    rows, contracts = [], []
    for client, (_, delays, *_rest) in enumerate(ANOMALY_CASES, start=1):
        rows += delays_history(client, delays)
        contracts.append((client, client))
    out = payment_anomalies(invoices_df(spark, rows), contracts_df(spark, contracts)).collect()
    last = {}
    for r in out:
        last[r.id_cliente] = r
    return last, out


@pytest.mark.parametrize("client,case", list(enumerate(ANOMALY_CASES, start=1)))
def test_anomaly_label_of_last_row(anomalies, client, case):
    name, _, mean, sd, label = case
    row = anomalies[0][client]
    assert (row.media_historica, row.desvio_historico, row.classificacao_pontual) == (mean, sd, label), name


def test_anomalies_are_ordered_by_client_and_history(anomalies):
    out = anomalies[1]
    keys = [(r.id_cliente, r.data_vcto) for r in out]
    assert keys == sorted(keys)


def test_tie_on_due_date_is_broken_by_invoice_id(spark):
    # One client, two contracts, one due date: invoice 1 has delay 0, invoice 2 delay 9.
    due = D(2024, 5, 10)
    rows = [
        invoice(2, 21, 1, due, "Paid", D(2024, 5, 19)),
        invoice(1, 20, 1, due, "Paid", due),
    ]
    for parts in (1, 3):
        df = invoices_df(spark, rows).repartition(parts)
        out = payment_anomalies(df, contracts_df(spark, [(20, 5), (21, 5)])).collect()
        assert [(r.id_contrato, r.classificacao_pontual) for r in out] == [(20, NO), (21, WORSE)]


def test_unknown_contract_and_other_status_are_left_out(spark):
    rows = delays_history(1, [0, 1]) + [invoice(99, 77, 1, D(2024, 1, 1), "Paid", D(2024, 1, 1))]
    rows.append(invoice(98, 1, 9, D(2024, 9, 1), "Paid ", D(2024, 9, 1)))
    out = payment_anomalies(invoices_df(spark, rows), contracts_df(spark, [(1, 1)])).collect()
    assert len(out) == 2


TREND_CASES = [
    ("rising", [0, 1, 2, 3], 4, 1.5, 1.0, 1.0, "Piorando"),
    ("falling", [3, 2, 1, 0], 4, 1.5, -1.0, -1.0, "Melhorando"),
    ("constant", [2, 2, 2, 2], 4, 2.0, 0.0, None, "Mantendo"),
    ("three rows", [0, 5, 10], 3, 5.0, 5.0, 1.0, "Dados insuficientes"),
    ("one row", [4], 1, 4.0, None, None, "Dados insuficientes"),
    ("slope exactly 0.3", [0, 0, 0, 1], 4, 0.3, 0.3, 0.77, "Mantendo"),
    ("steep but noisy", [0, 10, -5, 8], 4, 3.3, 0.9, 0.17, "Mantendo"),
    ("correlation rounds up", [0, 1, 7, 2], 4, 2.5, 1.2, 0.5, "Piorando"),
    ("nulls count and take ordinals", [0, None, None, 3], 4, 1.5, 1.0, 1.0, "Piorando"),
]


@pytest.fixture(scope="module")
def trends(spark):
    rows, contracts, borrowers = [], [], []
    for client, case in enumerate(TREND_CASES, start=1):
        rows += delays_history(client, case[1])
        contracts.append((client, client))
        borrowers.append((client, case[0]))
    borrowers.append((999, "no paid invoice"))
    out = client_delay_trend(
        invoices_df(spark, rows), contracts_df(spark, contracts), borrowers_df(spark, borrowers)
    ).collect()
    return {r.id_cliente: r for r in out}


@pytest.mark.parametrize("client,case", list(enumerate(TREND_CASES, start=1)))
def test_trend(trends, client, case):
    name, _, n, mean, slope, corr, label = case
    r = trends[client]
    assert (r.nome, r.qtd_parcelas_pagas, r.media_atraso, r.slope, r.correlacao, r.tendencia_comportamento) == (
        name,
        n,
        mean,
        slope,
        corr,
        label,
    )


def test_client_without_paid_invoice_gives_no_trend_row(trends):
    assert 999 not in trends
