"""Steps over whole tables size their tasks by rows, and neither sort nor move more rows than they need."""

import pytest

from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.operators import joins, tasks
from loanlens.plans import arrears, audit, behaviour, change_point, exposure, repair, settlement
from loanlens.sources.tables import read_portfolio, scan_table
from loanlens.streaming import reports as streams
from test_plans import plan
from builders import D, contracts_df, invoice, invoices_df


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return read_portfolio(spark, sf_small)


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 100)


def dealt_by_rows(found, source):
    return f", {-(-source.count() // 100)}), REPARTITION_BY_NUM" in plan(found)


def test_tasks_follow_the_number_of_rows(spark, small_tasks):
    assert tasks.tasks_for(spark.range(10001)) == 101
    assert tasks.tasks_for(spark.range(1)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_invoices_pass_by_hashed_contracts_unsorted(tables):
    for join in (joins.invoices_with_client, joins.payment_delays):
        text = plan(join(tables[S.INVOICES], tables[S.CONTRACTS]))
        assert "ShuffledHashJoin" in text and "Sort " not in text


def test_only_rows_of_reused_keys_are_ordered(spark, monkeypatch):
    ordered, order = [], repair.running_history
    monkeypatch.setattr(repair, "running_history", lambda rows, *a, **k: ordered.append(rows.count()) or order(rows, *a, **k))
    rows = [invoice(key, 1, n, D(2024, n, 1), "Open", None) for n, key in enumerate([1, 2, 3, 4, 4], 1)]
    repaired, _ = repair.repair_invoices(invoices_df(spark, rows))
    assert sorted(r.id_fatura for r in repaired.collect()) == [1, 2, 3, 4, 5]
    assert ordered == [2]


def test_status_histories_are_dealt_by_rows(spark, sf_small, small_tasks):
    snapshots = scan_table(spark, sf_small, S.INVOICE_SNAPSHOTS)
    assert dealt_by_rows(arrears.status_history(snapshots), snapshots)


def test_audited_rows_meet_only_the_keys_found_wanting(tables):
    text = plan(audit.flag_violations(tables, S.INVOICES))
    assert "/unknown_keys-" in text and "/contracts.parquet" not in text


def test_balance_changes_are_dealt_by_rows(tables, small_tasks):
    found = exposure.portfolio_at_risk(*[tables[t] for t in (S.INVOICES, S.CONTRACTS, S.BORROWERS)], D(2025, 5, 20))
    assert dealt_by_rows(found, tables[S.INVOICES])


def test_balance_changes_are_summed_where_the_contract_lies(tables):
    found = exposure.portfolio_at_risk(*[tables[t] for t in (S.INVOICES, S.CONTRACTS, S.BORROWERS)], D(2025, 5, 20))
    moves = [line for line in plan(found).splitlines() if "Exchange " in line and "id_contrato" in line]
    assert len(moves) == 2  # the invoices and the contracts


@pytest.mark.parametrize("most", [0, 20])
def test_balances_of_large_contracts_are_summed_like_others(tables, monkeypatch, most):
    others = [tables[S.CONTRACTS], tables[S.BORROWERS], D(2025, 5, 20)]
    # Repeated rows, and rows without a contract.
    rows = tables[S.INVOICES].unionByName(tables[S.INVOICES].where("id_fatura % 3 = 0"))
    rows = rows.unionByName(tables[S.INVOICES].where("id_fatura % 5 = 0").withColumn("id_contrato", F.lit(None).cast("long")))
    expected = exposure.portfolio_at_risk(tables[S.INVOICES], *others).collect()
    monkeypatch.setattr(tasks, "ROWS_PER_GROUP", most)
    assert sorted(map(str, exposure.portfolio_at_risk(rows, *others).collect())) == sorted(map(str, expected))


def test_streamed_invoices_are_reduced_before_any_join(spark, scratch, monkeypatch):
    plans, report = [], streams.fpd_spd
    monkeypatch.setattr(streams, "fpd_spd", lambda rows, **k: plans.append(plan(rows)) or report(rows, **k))
    invoices_df(spark, [invoice(1, 1, 1, D(2024, 1, 1), "Open", None)]).write.parquet(f"{scratch}/landing/a")
    streams.fpd_spd_streaming(spark, f"{scratch}/landing", f"{scratch}/report", f"{scratch}/checkpoint").awaitTermination()
    assert streams.read_report(spark, f"{scratch}/report").count() == 1
    assert len(plans) == 1 and "Join" not in plans[0]


def test_payments_and_dues_of_a_contract_move_once(tables):
    assert plan(settlement.payment_waterfall(tables[S.INVOICES])).count("Exchange ") == 1


@pytest.mark.parametrize("most", [0, 20])
def test_large_contracts_are_settled_like_others(tables, monkeypatch, most):
    together = settlement.payment_waterfall(tables[S.INVOICES]).collect()
    monkeypatch.setattr(tasks, "ROWS_PER_GROUP", most)
    spread = settlement.payment_waterfall(tables[S.INVOICES]).collect()
    assert sorted(map(str, spread)) == sorted(map(str, together))


@pytest.mark.parametrize("report", [change_point.client_change_point, behaviour.payment_anomalies])
def test_large_clients_are_reported_like_others(tables, monkeypatch, report):
    together = report(tables[S.INVOICES], tables[S.CONTRACTS]).collect()
    monkeypatch.setattr(tasks, "ROWS_PER_GROUP", 20)
    assert sorted(map(str, report(tables[S.INVOICES], tables[S.CONTRACTS]).collect())) == sorted(map(str, together))


def test_delays_are_sorted_once_to_find_a_change(tables):
    text = plan(change_point.client_change_point(tables[S.INVOICES], tables[S.CONTRACTS]))
    assert text.count("Sort [") == 1 and "Join" not in text


def test_streamed_payments_meet_their_contracts_once(spark, scratch, monkeypatch):
    plans, report = [], streams.payment_anomalies
    monkeypatch.setattr(streams, "payment_anomalies", lambda rows, *a, **k: plans.append(plan(rows)) or report(rows, *a, **k))
    invoices_df(spark, [invoice(1, 1, 1, D(2024, 1, 1), "Paid", D(2024, 1, 2))]).write.parquet(f"{scratch}/landing/a")
    contracts = contracts_df(spark, [(1, 1)])
    streams.payment_anomalies_streaming(spark, f"{scratch}/landing", contracts, f"{scratch}/report", f"{scratch}/checkpoint").awaitTermination()
    assert streams.read_report(spark, f"{scratch}/report").count() == 1
    assert len(plans) == 1 and "Join" not in plans[0]
