"""Approximate reports against exact answers computed from the same rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from loanlens import jobs
from loanlens import schema as S
from loanlens.functions.dates import month_start
from loanlens.operators.filters import dated_payments
from loanlens.sources.tables import scan_table


def test_delay_quantiles_rank_error(spark, sf_mid):
    out = {r.segmento: r for r in jobs.delay_quantiles_by_segment(spark, sf_mid).collect()}
    invoices = scan_table(spark, sf_mid, S.INVOICES)
    contracts = scan_table(spark, sf_mid, S.CONTRACTS).select("id_contrato", "id_cliente")
    borrowers = scan_table(spark, sf_mid, S.BORROWERS).select("id_cliente", "segmento")
    from loanlens.functions.text import fold_segment

    rows = (
        dated_payments(invoices)
        .where(F.col("data_vcto").isNotNull())
        .join(contracts, "id_contrato")
        .join(borrowers, "id_cliente")
        .select(fold_segment(F.col("segmento")).alias("s"), F.datediff("data_pgto", "data_vcto").alias("d"))
        .collect()
    )
    delays = defaultdict(list)
    for r in rows:
        delays[r.s].append(r.d)
    assert set(out) == set(delays)
    for segment, values in delays.items():
        values.sort()
        n = len(values)
        row = out[segment]
        assert row.pagamentos == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_paying_clients_within_two_percent(spark, sf_mid):
    out = {r.mes: r for r in jobs.approx_paying_clients_by_month(spark, sf_mid).collect()}
    invoices = scan_table(spark, sf_mid, S.INVOICES)
    contracts = scan_table(spark, sf_mid, S.CONTRACTS).select("id_contrato", "id_cliente")
    exact = (
        dated_payments(invoices)
        .join(contracts, "id_contrato")
        .groupBy(month_start(F.col("data_pgto")).alias("mes"))
        .agg(F.countDistinct("id_cliente").alias("clientes"), F.count(F.lit(1)).alias("pagamentos"))
        .collect()
    )
    assert set(out) == {r.mes for r in exact}
    close = 0
    for r in exact:
        assert out[r.mes].pagamentos == r.pagamentos
        close += abs(out[r.mes].clientes - r.clientes) <= 0.02 * r.clientes
    assert close >= 0.95 * len(exact)
