"""Integrity audits find every injected defect and nothing else."""

from decimal import Decimal

from pyspark.sql import types as T

from loanlens import schema as S
from loanlens.plans.audit import audit_portfolio, cascade_delete
from builders import D, borrowers_df, contracts_df, invoice, invoices_df


def contacts_df(spark, rows):
    full = [(i, c, f, D(2024, 3, 1), ch, None, 1, None) for i, c, f, ch in rows]
    return spark.createDataFrame(full, S.SCHEMAS[S.DEBT_COLLECTION])


def portfolio(spark):
    borrowers = borrowers_df(
        spark,
        [
            (1, "Ana", "Varejo", "SP"),
            (2, "B" * 151, "PME", "RJ"),  # a name of 151 characters
            (3, "Caio", " agro", "SPX"),
        ],
    )
    contracts = contracts_df(
        spark,
        [(10, 1), (11, 2), (12, 3), (13, 404, D(2024, 1, 1), "1000000000000.00", 6)],
        money=T.DecimalType(18, 2),
    )
    invoices = invoices_df(
        spark,
        [
            invoice(100, 10, 1, D(2024, 1, 1)),
            invoice(100, 10, 2, D(2024, 2, 1)),
            invoice(None, 10, 3, D(2024, 3, 1)),
            invoice(101, 11, 1, None, "Open"),
            invoice(102, 11, 2, D(2024, 2, 1), "Overdue", None),
            invoice(103, 12, 1, D(2024, 1, 1), "paid", D(2024, 1, 1)),
            invoice(104, 12, 2, D(2024, 2, 1), "Cancelled"),
            invoice(105, 999, 1, D(2024, 1, 1)),
        ],
    )
    contacts = contacts_df(spark, [(1000, 11, 102, "sms"), (1001, 888, 102, "email"), (1002, 12, 5555, "ligação")])
    return {S.BORROWERS: borrowers, S.CONTRACTS: contracts, S.INVOICES: invoices, S.DEBT_COLLECTION: contacts}


def test_decomposed_accents_count_twice(spark):
    # "ligação" with the cedilla and tilde as combining marks: 9 code points.
    name = "ligação"
    df = spark.createDataFrame([(name,)], "v string")
    from pyspark.sql import functions as F

    assert df.select(F.length("v")).first()[0] == 9


def test_audit_counts_and_quarantine(spark, scratch):
    counts = {(r.tabela, r.regra): r.linhas for r in audit_portfolio(spark, portfolio(spark), scratch).collect()}
    assert counts[(S.INVOICES, "chave_primaria")] == 3
    assert counts[(S.INVOICES, "dominio_status")] == 2
    assert counts[(S.INVOICES, "chave_estrangeira")] == 1
    assert counts[(S.INVOICES, "nao_nulo")] == 2
    assert counts[(S.BORROWERS, "limites")] == 2
    assert counts[(S.CONTRACTS, "chave_estrangeira")] == 1
    assert counts[(S.DEBT_COLLECTION, "chave_primaria")] == 0
    assert len(counts) == 16
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() == sum(counts.values())
    clean_invoices = spark.read.parquet(f"{scratch}/clean/invoices.parquet")
    assert sorted(r.id_fatura for r in clean_invoices.collect()) == [102]


def test_cascade_delete_client(spark):
    p = portfolio(spark)
    ids = spark.createDataFrame([(2,)], "id_cliente long")
    kept, counts = cascade_delete(p, client_ids=ids)
    assert {r.tabela: r.removidas for r in counts.collect()} == {
        S.BORROWERS: 1, S.CONTRACTS: 1, S.INVOICES: 2, S.DEBT_COLLECTION: 1
    }
    assert sorted(r.id_cliente for r in kept[S.BORROWERS].collect()) == [1, 3]
    assert {r.id_contrato for r in kept[S.INVOICES].collect()} == {10, 12, 999}
    assert kept[S.INVOICES].count() + 2 == p[S.INVOICES].count()


def test_cascade_delete_contract(spark):
    ids = spark.createDataFrame([(10,)], "id_contrato long")
    _, counts = cascade_delete(portfolio(spark), contract_ids=ids)
    assert {r.tabela: r.removidas for r in counts.collect()} == {
        S.BORROWERS: 0, S.CONTRACTS: 1, S.INVOICES: 3, S.DEBT_COLLECTION: 0
    }
