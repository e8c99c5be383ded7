"""Moves between arrears states, the forecast built on them, contact effects and the backtest of trend labels."""

import pytest

from loanlens import jobs
from loanlens import schema as S
from loanlens.plans.arrears import STATES, append_status_snapshot, arrears_forecast, roll_rates, snapshot_history, status_history
from loanlens.plans.exposure import portfolio_at_risk
from loanlens.plans.reports import trend_label_backtest
from builders import D, borrowers_df, contracts_df, delays_history, invoice, invoices_df

LOADS = D(2024, 1, 31), D(2024, 3, 1), D(2024, 3, 31)


def snapshots(spark):
    due = D(2024, 1, 1)
    rows = [
        (1, LOADS[0], due, "Overdue"),  # 30 days past due
        (1, LOADS[1], due, "Overdue"),  # 60 days
        (1, LOADS[2], due, "Paid"),
        (2, LOADS[0], due, "Overdue"),
        (2, LOADS[0], due, "Paid"),  # the later state of one load counts
        (2, LOADS[1], due, "Paid"),
        (3, LOADS[0], due, "Open"),  # not in the next load
        (3, LOADS[2], due, "Paid"),
        (4, LOADS[0], due, "paid"),  # no known status
        (4, LOADS[1], due, "Paid"),
    ]
    return spark.createDataFrame(rows, S.SCHEMAS[S.INVOICE_SNAPSHOTS])


def test_roll_rates(spark):
    got = {tuple(r) for r in roll_rates(snapshots(spark)).collect()}
    assert got == {
        (LOADS[0], "1-30", "31-60", 1, 0.5),
        (LOADS[0], "1-30", "pago", 1, 0.5),
        (LOADS[1], "31-60", "pago", 1, 1.0),
    }


def test_forecast_moves_overdue_amounts(spark):
    rows = [
        invoice(1, 1, 1, D(2024, 3, 11), "Overdue", amount="100.00"),
        invoice(1, 1, 1, D(2024, 3, 11), "Overdue", amount="100.00"),
        invoice(2, 1, 2, D(2023, 1, 1), "Overdue", amount="7.00"),
        invoice(3, 1, 3, D(2024, 3, 31), "Overdue", amount="9.00"),
    ]
    out = arrears_forecast(snapshots(spark), invoices_df(spark, rows), steps=2).collect()
    got = {(r.passo, r.faixa): r.valor_esperado for r in out}
    assert len(got) == 3 * len(STATES)
    assert {k: v for k, v in got.items() if v} == {
        (0, "1-30"): 100.0, (0, ">360"): 7.0,
        (1, "31-60"): 50.0, (1, "pago"): 50.0, (1, ">360"): 7.0,
        (2, "pago"): 100.0, (2, ">360"): 7.0,
    }


def test_forecast_keeps_the_total_and_never_loses_payments(spark, sf_small):
    steps = {}
    for r in jobs.arrears_forecast(spark, sf_small).collect():
        steps.setdefault(r.passo, {})[r.faixa] = r.valor_esperado
    totals = [sum(steps[k].values()) for k in range(13)]
    assert totals == pytest.approx([totals[0]] * 13) and totals[0] > 0
    paid = [steps[k]["pago"] for k in range(13)]
    assert paid == sorted(paid)


def test_backtest_of_trend_labels(spark):
    # Client 1 pays later and later, client 2 has no later instalment, client 3 no payment before the cut-off.
    rows = delays_history(1, [0, 5, 10, 15, 20]) + delays_history(2, [1, 1, 1, 1])
    cut = D(2024, 9, 1)
    later = [
        invoice(90, 1, 6, cut, "Overdue"),
        invoice(91, 1, 7, cut, "Paid", D(2024, 9, 11)),
        invoice(91, 1, 7, cut, "Paid", D(2024, 9, 11)),
        invoice(92, 2, 8, cut, "Paid", D(2024, 8, 31)),  # paid before
        invoice(93, 1, 9, cut, "Paid", None),
        invoice(94, 3, 1, cut, "Overdue"),
    ]
    borrowers = borrowers_df(spark, [(c, f"c{c}") for c in (1, 2, 3)])
    contracts = contracts_df(spark, [(1, 1), (2, 2), (3, 3)])
    out = trend_label_backtest(invoices_df(spark, rows + later), contracts, borrowers, cut).collect()
    assert sorted(tuple(r)[1:] for r in out) == [(1, 0, 0, None, None), (1, 3, 1, 1 / 3, 10.0)]


def test_a_snapshot_taken_again_replaces_the_first(spark, scratch):
    day = D(2024, 4, 30)
    rows = [
        invoice(1, 1, 1, D(2024, 1, 1), "Paid", D(2024, 3, 5)),  # seen paid before
        invoice(5, 1, 2, D(2024, 4, 1), "Paid", None),
        invoice(6, 1, 3, D(2024, 4, 1), "other", D(2024, 4, 2)),
        invoice(6, 2, 3, D(2024, 4, 1), "other", D(2024, 4, 3)),
        invoice(7, 1, 4, D(2024, 5, 29), "Open"),
        invoice(8, 1, 5, D(2024, 5, 30), "Open"),  # due too late
        invoice(9, 1, 6, None, "Open"),
    ]
    stored = snapshots(spark)
    want = [(5, day, D(2024, 4, 1), "Overdue"), (6, day, D(2024, 4, 1), "Paid"), (7, day, D(2024, 5, 29), "Open")]
    for _ in range(2):
        history = snapshot_history(spark, stored, scratch)
        taken = append_status_snapshot(spark, invoices_df(spark, rows), history, scratch, day)
        assert sorted(tuple(r) for r in taken.collect()) == want
    assert snapshot_history(spark, stored, scratch).count() == stored.count() + len(want)


def test_equal_statuses_of_following_loads_are_one_series(spark):
    due = D(2024, 2, 1)
    rows = [
        (1, LOADS[0], due, " open"),
        (1, LOADS[1], due, "OVERDUE"),
        (1, LOADS[1], due, "Open"),  # the later of two statuses by code point counts
        (1, LOADS[2], due, "Overdue"),
        (2, LOADS[0], None, "Open"),
        (2, LOADS[2], None, "Open"),  # a load without the instalment does not break the series
        (2, LOADS[2], due, "Paid"),  # another due date is another instalment
    ]
    found = status_history(spark.createDataFrame(rows, S.SCHEMAS[S.INVOICE_SNAPSHOTS])).collect()
    assert {tuple(r) for r in found} == {
        (1, due, "Open", LOADS[0], LOADS[1], 1),
        (1, due, "Overdue", LOADS[1], None, 2),
        (2, None, "Open", LOADS[0], None, 2),
        (2, due, "Paid", LOADS[2], None, 1),
    }


def test_all_that_a_late_contract_owes_is_at_risk(spark):
    rows = [
        invoice(1, 1, 1, D(2024, 1, 31), "Paid", D(2024, 3, 31), "10.00"),  # 29 days late in February, paid in March
        invoice(2, 1, 2, D(2024, 2, 28), "Overdue", None, "20.00"),
        invoice(2, 1, 2, D(2024, 2, 28), "Overdue", None, "20.00"),
        invoice(3, 1, 3, D(2025, 1, 1), "Open", None, "70.00"),
        invoice(4, 2, 1, D(2024, 3, 1), "Paid", D(2024, 2, 1), "100.00"),
        invoice(5, 1, 4, D(2024, 3, 1), "Paid", None, "1000.00"),  # paid on an unknown day
    ]
    loans = contracts_df(spark, [(1, 1, D(2024, 2, 1), 100, 6), (2, 2, D(2024, 1, 31), 100, 6), (3, 9, D(2024, 1, 1), 1, 6)])
    clients = borrowers_df(spark, [(1, "a", "varejo", "SP"), (2, "b", "Varejo", "SP")])
    found = portfolio_at_risk(invoices_df(spark, rows), loans, clients, D(2024, 6, 15)).orderBy("dia").collect()
    assert [(r.dia, int(r.saldo), int(r.saldo_30), int(r.saldo_90), r.par_30) for r in found] == [
        (D(2024, 1, 31), 100, 0, 0, 0.0),
        (D(2024, 2, 29), 100, 0, 0, 0.0),
        (D(2024, 3, 31), 90, 90, 0, 1.0),
        (D(2024, 4, 30), 90, 90, 0, 1.0),
        (D(2024, 5, 31), 90, 90, 90, 1.0),
    ]
