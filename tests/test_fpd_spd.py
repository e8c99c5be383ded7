"""First and second payment default: every rule of the flag table and its edges."""

import pytest

from loanlens.plans.defaults import fpd_spd, fpd_spd_header_rule, first_payment_dates
from builders import D, invoice, invoices_df

CASES = {
    "on time": ([(1, D(2024, 1, 15), "Paid", D(2024, 1, 14)), (2, D(2024, 2, 14), "Paid", D(2024, 2, 16))], "Não", "Não"),
    "first missed": ([(1, D(2024, 1, 15), "Overdue", None), (2, D(2024, 2, 14), "Paid", D(2024, 2, 14))], "Sim", "N/A"),
    "second missed": (
        [(1, D(2024, 1, 15), "Paid", D(2024, 1, 15)), (2, D(2024, 2, 14), "Overdue", None), (3, D(2024, 3, 15), "Paid", D(2024, 3, 15))],
        "Não",
        "Sim",
    ),
    "never paid": ([(1, D(2024, 1, 15), "Overdue", None), (2, D(2024, 2, 14), "Overdue", None)], "Sim", "Sim"),
    "not yet due": ([(1, D(2024, 11, 15), "Open", None), (2, D(2024, 12, 15), "Open", None)], "Sim", "Sim"),
    "early in the month before": ([(1, D(2024, 2, 2), "Paid", D(2024, 1, 30)), (2, D(2024, 3, 3), "Paid", D(2024, 3, 3))], "Sim", "N/A"),
    "one day late in the next month": ([(1, D(2024, 1, 31), "Paid", D(2024, 2, 1)), (2, D(2024, 3, 1), "Paid", D(2024, 3, 1))], "Sim", "N/A"),
    "two due in one month": ([(1, D(2024, 1, 1), "Overdue", None), (2, D(2024, 1, 31), "Paid", D(2024, 1, 31))], "Não", "Sim"),
    "paid out of order": ([(1, D(2024, 1, 15), "Paid", D(2024, 2, 10)), (2, D(2024, 2, 14), "Paid", D(2024, 1, 20))], "Não", "Não"),
    "both paid on one day": ([(1, D(2024, 1, 15), "Paid", D(2024, 1, 15)), (2, D(2024, 2, 14), "Paid", D(2024, 1, 15))], "Não", "Sim"),
    "single instalment": ([(1, D(2024, 1, 15), "Paid", D(2024, 1, 15))], "Não", "Sim"),
    "paid without a date": ([(1, D(2024, 1, 15), "Paid", None), (2, D(2024, 2, 14), "Paid", D(2024, 2, 14))], "Sim", "N/A"),
    "no instalment 1": ([(2, D(2024, 2, 14), "Paid", D(2024, 2, 10)), (3, D(2024, 3, 15), "Paid", D(2024, 2, 20))], "Sim", "Não"),
    "same month a year later": ([(1, D(2024, 1, 15), "Paid", D(2025, 1, 15))], "Sim", "N/A"),
    "status in other case": ([(1, D(2024, 1, 15), "paid", D(2024, 1, 15))], "Sim", "Sim"),
}


def _rows():
    rows = []
    for contract, (name, (insts, _, _)) in enumerate(sorted(CASES.items()), start=1):
        for num, due, status, paid in insts:
            rows.append(invoice(contract * 100 + num, contract, num, due, status, paid))
    return rows


@pytest.fixture(scope="module")
def report(spark):
    return {r.id_contrato: r for r in fpd_spd(invoices_df(spark, _rows())).collect()}


@pytest.mark.parametrize("contract,name", list(enumerate(sorted(CASES), start=1)))
def test_flags(report, contract, name):
    _, fpd, spd = CASES[name]
    row = report[contract]
    assert (row.indicador_fpd, row.indicador_spd) == (fpd, spd), name


def test_contract_without_invoices_gives_no_row(report):
    assert len(report) == len(CASES)


def test_rows_are_ordered_by_contract(spark):
    shuffled = invoices_df(spark, _rows()).repartition(5)
    ids = [r.id_contrato for r in fpd_spd(shuffled).collect()]
    assert ids == sorted(ids)


def test_header_rule_blocks_spd_after_any_default(spark):
    rows = {r.id_contrato: r for r in fpd_spd_header_rule(invoices_df(spark, _rows())).collect()}
    for contract, name in enumerate(sorted(CASES), start=1):
        _, fpd, spd = CASES[name]
        expected = "N/A" if fpd == "Sim" else spd
        assert rows[contract].indicador_spd == expected, name


def test_repeated_payment_rows_are_two_payments(spark):
    row = invoice(1, 7, 1, D(2024, 1, 15), "Paid", D(2024, 1, 15))
    (result,) = first_payment_dates(invoices_df(spark, [row, row])).collect()
    assert result.primeiro_pagamento == result.segundo_pagamento == D(2024, 1, 15)


def test_latest_due_date_wins_among_repeated_instalments(spark):
    rows = [
        invoice(1, 9, 1, D(2024, 1, 15), "Open"),
        invoice(2, 9, 1, D(2024, 3, 15), "Open"),
        invoice(3, 9, 1, None, "Open"),
    ]
    (result,) = fpd_spd(invoices_df(spark, rows)).collect()
    assert result.vencimento_parcela_1 == D(2024, 3, 15)
