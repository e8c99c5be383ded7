"""Invoice repair, full reloads, and values that do not fit their declared type."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens import schema as S
from loanlens.plans.repair import repair_invoices
from loanlens.sources.tables import conform_schema, scan_table, table_path
from builders import D, invoice, invoices_df


def test_repair_gives_reused_keys_new_ones(spark):
    rows = [
        invoice(1, 1, 1, D(2024, 1, 1), " paid"),
        invoice(1, 1, 1, D(2024, 1, 1), "Paid"),  # the same row once its status is repaired
        invoice(1, 2, 1, D(2024, 1, 1), "OPEN"),
        invoice(1, 2, 2, D(2024, 1, 1), "Open"),
        invoice(2, 1, 2, D(2024, 1, 1), "Overdue\u00a0"),
        invoice(2, 1, 1, None, "Overdue"),
        invoice(9, 3, 1, D(2024, 1, 1), "Cancelled"),
    ]
    repaired, unknown = repair_invoices(invoices_df(spark, rows))
    got = sorted((r.id_fatura, r.id_original, r.id_contrato, r.num_parcela, r.status) for r in repaired.collect())
    assert got == [
        (1, 1, 1, 1, "Paid"), (2, 2, 1, 1, "Overdue"),
        (10, 1, 2, 1, "Open"), (11, 1, 2, 2, "Open"), (12, 2, 1, 2, "Overdue"),
    ]
    assert [r.status for r in unknown.collect()] == ["Cancelled"]
    again, _ = repair_invoices(repaired.drop("id_original"))
    assert sorted(again.drop("id_original").collect()) == sorted(repaired.drop("id_original").collect())


def _portfolio_copy(spark, source, target):
    for table in S.TABLES:
        scan_table(spark, source, table).write.parquet(table_path(target, table))


def test_appended_load_joins_the_reloaded_portfolio(spark, scratch):
    as_of = dt.date(2025, 6, 1)
    out = jobs.replace_load(spark, scratch, 30, as_of)
    assert {r.tabela: r.novas_linhas for r in out.collect()}[S.BORROWERS] == 30
    jobs.portfolio_append_load(spark, scratch, 5, as_of, loaded_at=dt.datetime(2025, 7, 1))
    keys = scan_table(spark, scratch, S.BORROWERS).agg(F.max("id_cliente"), F.count("*")).first()
    assert tuple(keys) == (35, 35)


def test_full_reload_is_as_large_as_the_stored_portfolio(spark, sf_small, scratch):
    _portfolio_copy(spark, sf_small, scratch)
    out = jobs.replace_load(spark, scratch).collect()
    assert {r.tabela: r.novas_linhas for r in out}[S.BORROWERS] == scan_table(spark, sf_small, S.BORROWERS).count()


def test_values_that_a_cast_would_change_become_null(spark):
    raw = spark.createDataFrame(
        [(1.0, 12.34, 3.0, "2024-01-01"), (2.0, 12.345, 3.7, "x")], "id_fatura double, vlr_parcela double, num_parcela double, data_vcto string"
    )
    out = conform_schema(raw, S.INVOICES, dt.datetime(2024, 1, 1)).collect()
    got = [(r.id_fatura, r.vlr_parcela, r.num_parcela, r.data_vcto) for r in out]
    assert got == [(1, Decimal("12.34"), 3, D(2024, 1, 1)), (2, None, None, None)]
    text = spark.createDataFrame([("12.30",), ("12.345",)], "vlr_parcela string")
    assert [r.vlr_parcela for r in conform_schema(text, S.INVOICES).collect()] == [Decimal("12.30"), None]


def test_stored_amounts_beyond_their_declared_size_are_reported(spark, sf_small, scratch):
    for table in S.TABLES:
        scan_table(spark, sf_small, table).where(F.col(S.KEYS[table]) <= 3).withColumn(
            "vlr_parcela" if table == S.INVOICES else "_more",
            F.expr(f"CAST(CASE {S.KEYS[table]} WHEN 1 THEN 1000000000000 WHEN 2 THEN 1.001 ELSE 5.25 END AS DECIMAL(20,3))"),
        ).write.parquet(table_path(scratch, table))
    found = [(r.coluna, r.id_linha, r.valor) for r in jobs.check_column_bounds(spark, scratch).collect()]
    ids = scan_table(spark, sf_small, S.INVOICES).where("id_fatura <= 2").select("id_fatura").distinct().count()
    assert ids == 2
    assert {f for f in found if f[0] == "vlr_parcela"} == {
        ("vlr_parcela", 1, "1000000000000.000"), ("vlr_parcela", 2, "1.001")
    }
    counts = {(r.tabela, r.regra): r.linhas for r in jobs.audit_portfolio(spark, scratch, f"{scratch}/audit").collect()}
    assert counts[(S.INVOICES, "limites")] >= 2
    clean = spark.read.parquet(f"{scratch}/audit/clean/invoices.parquet")
    assert clean.schema["vlr_parcela"].dataType == S.MONEY
