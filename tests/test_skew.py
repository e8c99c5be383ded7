"""Large groups are spread over ranges, and results do not depend on how the input is split."""

import datetime as dt

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators.history import instalment_history, regression_sums
from loanlens.operators.joins import payment_delays
from loanlens.operators.ordering import RANGE, in_ranges, running_history
from loanlens.plans.defaults import fpd_spd, payment_order
from builders import D, contracts_df, invoice, invoices_df


def hot_portfolio(spark, rows_per_day=40, days=60):
    """One client holding most rows: many invoices on each of many due dates, plus small clients."""
    rows = []
    key = 1
    for d in range(days):
        due = D(2023, 1, 1) + dt.timedelta(days=d)
        for j in range(rows_per_day):
            paid = due + dt.timedelta(days=(j * 7 + d) % 11 - 5) if j % 9 else None
            rows.append(invoice(key, 1, j % 24 + 1, due, "Paid", paid))
            key += 1
    for c in range(2, 30):
        for k in range(1, 7):
            due = D(2023, 3, 1) + dt.timedelta(days=30 * k)
            rows.append(invoice(key, c, k, due, "Paid", due + dt.timedelta(days=(c + k) % 5)))
            key += 1
    rows.append(invoice(key, 1, 1, None, "Paid", D(2023, 5, 5)))
    contracts = [(1, 1)] + [(c, 100 + c % 7) for c in range(2, 30)]
    return invoices_df(spark, rows), contracts_df(spark, contracts)


@pytest.mark.parametrize("ranges", [None, 1, 60])
def test_history_from_ranges_equals_single_window(spark, ranges):
    invoices, contracts = hot_portfolio(spark)
    delays = payment_delays(invoices, contracts)
    pieced = instalment_history(invoices, contracts, ranges)
    w = Window.partitionBy("id_cliente").orderBy(
        F.col("data_vcto").asc_nulls_last(), "id_fatura", "id_contrato", "num_parcela", F.col("data_pgto").asc_nulls_last()
    )
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    y = F.col("dias_atraso").cast("long")
    direct = delays.select(
        "id_fatura",
        F.row_number().over(w).alias("ordem_parcela"),
        F.coalesce(F.count(y).over(prior), F.lit(0)).alias("prior_n"),
        F.coalesce(F.sum(y).over(prior), F.lit(0)).alias("prior_s"),
        F.coalesce(F.sum(y * y).over(prior), F.lit(0)).alias("prior_q"),
    )
    cols = ["id_fatura", "ordem_parcela", "prior_n", "prior_s", "prior_q"]
    got = sorted(tuple(r) for r in pieced.select(*cols).collect())
    want = sorted(tuple(r) for r in direct.select(*cols).collect())
    assert got == want


def test_a_large_client_fills_many_ranges(spark):
    invoices, contracts = hot_portfolio(spark)
    cut = in_ranges(payment_delays(invoices, contracts), ["id_cliente", "data_vcto", "id_fatura"], 60)
    sizes = [r["count"] for r in cut.where("id_cliente = 1").groupBy(RANGE).count().collect()]
    # 2401 of its rows in 60 ranges of about 43 rows each.
    assert len(sizes) > 40 and max(sizes) < 150


@pytest.mark.parametrize("ranges", [1, 60])
def test_regression_sums_equal_sums_over_ordinals(spark, ranges):
    invoices, contracts = hot_portfolio(spark)
    history = instalment_history(invoices, contracts, ranges)
    want = {}
    for r in history.collect():
        sums = want.setdefault(r.id_cliente, [0, 0, 0, 0])
        sums[0] += 1
        if r.dias_atraso is not None:
            x = r.ordem_parcela
            sums[1:] = sums[1] + x, sums[2] + x * x, sums[3] + x * r.dias_atraso
    got = {r.id_cliente: [r.linhas, int(r.sx), int(r.sxx), int(r.sxy)] for r in regression_sums(history).collect()}
    assert got == want


def test_one_due_date_is_spread_over_ranges(spark):
    # One client's 200 rows share one due date.
    day = D(2023, 1, 10)
    rows = [invoice(k, 1, 1, day, "Paid", day + dt.timedelta(days=k % 9 - 4)) for k in range(1, 201)]
    rows += [invoice(300 + k, 2, k, D(2023, 2, k), "Paid", D(2023, 2, k + 1)) for k in range(1, 6)]
    rows += [invoice(50, 1, 2, day, "Paid", None)]  # a repeated id on the same day
    tables = invoices_df(spark, rows), contracts_df(spark, [(1, 1), (2, 2)])
    cols = ["id_fatura", "id_contrato", "num_parcela", "ordem_parcela", "prior_n", "prior_s", "prior_q"]
    cut, single = (
        sorted(tuple(r) for r in instalment_history(*tables, ranges).select(*cols).collect()) for ranges in (20, 1)
    )
    assert cut == single


def test_rows_without_a_group_are_one_group(spark):
    df = spark.createDataFrame([(k % 2 or None, k) for k in range(40)], "g long, k long")
    out = running_history(df, ["g"], ["k"], sums={"k": F.col("k")}, ranges=7)
    none = [(r.k, r.ordinal, r.prior_k) for r in out.where("g IS NULL").orderBy("k").collect()]
    assert none == [(2 * i, i + 1, i * (i - 1)) for i in range(20)]


def test_results_do_not_depend_on_input_partitioning(spark):
    invoices, contracts = hot_portfolio(spark, rows_per_day=10, days=20)
    base = sorted(tuple(r) for r in fpd_spd(invoices).collect())
    order = sorted(tuple(r) for r in payment_order(invoices).collect())
    for parts in (1, 7):
        shuffled = invoices.repartition(parts, F.rand(parts))
        assert sorted(tuple(r) for r in fpd_spd(shuffled).collect()) == base
        assert sorted(tuple(r) for r in payment_order(shuffled).collect()) == order


@pytest.mark.parametrize("ranges", [None, 5])
def test_running_history_without_sums_numbers_every_row(spark, ranges):
    df = spark.createDataFrame([(1, D(2024, 1, d % 5 + 1), d) for d in range(50)], "g long, day date, k long")
    out = running_history(df, ["g"], ["day", "k"], ordinal="n", ranges=ranges)
    got = [r.n for r in out.orderBy("day", "k").collect()]
    assert got == list(range(1, 51))
