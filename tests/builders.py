"""Small hand-built portfolio tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from loanlens import schema as S

D = dt.date


def invoice(id_fatura, id_contrato, num, due, status="Paid", paid=None, amount="100.00", loaded=None):
    return (id_fatura, id_contrato, num, due, Decimal(amount) if amount is not None else None, status, paid, loaded)


def invoices_df(spark, rows):
    return spark.createDataFrame(rows, S.SCHEMAS[S.INVOICES])


def contracts_df(spark, rows, money: T.DataType | None = None):
    """Rows of (id_contrato, id_cliente[, data_emissao, valor_total, parcelas]).

    ``money`` widens ``valor_total``, as a raw table may hold it before it is conformed.
    """
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 2:
            r = (*r, D(2024, 1, 1), Decimal("1000.00"), 6)
        full.append((*r[:3], Decimal(str(r[3])) if r[3] is not None else None, r[4], None))
    schema = S.SCHEMAS[S.CONTRACTS]
    if money:
        schema = T.StructType(
            [T.StructField(f.name, money) if f.name == "valor_total" else f for f in schema]
        )
    return spark.createDataFrame(full, schema)


def borrowers_df(spark, rows):
    """Rows of (id_cliente, nome[, segmento, uf])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 2:
            r = (*r, "Varejo", "SP")
        full.append((*r, D(2023, 1, 1), None))
    return spark.createDataFrame(full, S.SCHEMAS[S.BORROWERS])


def delays_history(client, delays, start=D(2024, 1, 10)):
    """Paid invoices of one client, one contract, due 30 days apart, with the given delays.

    A delay of None gives a paid row without a payment date.
    """
    rows = []
    for k, delay in enumerate(delays, start=1):
        due = start + dt.timedelta(days=30 * k)
        paid = None if delay is None else due + dt.timedelta(days=delay)
        rows.append(invoice(client * 1000 + k, client, k, due, "Paid", paid))
    return rows
