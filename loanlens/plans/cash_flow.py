"""Forecast of the money that instalments will bring in, from how promptly past ones were paid.

The model is a table: for each segment and number of months since the due month, the
share of the amount still unpaid when a month begins that is paid in that month. An
instalment's expected payments follow from these shares, starting at its age at the
cut-off. Amounts are summed by segment and due month first, so the forecast itself
works on a few rows whatever the size of the portfolio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.text import fold_segment
from loanlens.operators.filters import dated_payments

MONTHS = 12
LEARN_MONTHS = 12
# Payments are expected from the month before the due month on; ages from the last one on are taken together.
FIRST_AGE, LAST_AGE = -1, 6


def month_number(day: Column) -> Column:
    """Months since the year 0, so that differences are whole months."""
    return F.year(day) * 12 + F.month(day) - 1


def _month(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def _age(month: Column) -> Column:
    return F.least(month - F.col("vence"), F.lit(LAST_AGE))


def _owners(contracts: DataFrame, borrowers: DataFrame, cutoff: dt.date) -> DataFrame:
    known = contracts.where(F.col("data_emissao") < F.lit(cutoff).cast("date")).join(
        borrowers.select("id_cliente", fold_segment(F.col("segmento")).alias("segmento")), "id_cliente"
    )
    return known.select("id_contrato", "segmento", month_number(F.col("data_emissao")).alias("emitido"))


def known_instalments(invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Amounts by segment, month of issue, due month and month of payment, as known at ``cutoff``.

    Payments from ``cutoff`` on, and their statuses, are unknown and count as not made.
    """
    paid = (F.col("status") == S.STATUS_PAID) & (F.col("data_pgto") < F.lit(cutoff).cast("date"))
    rows = invoices.where("data_vcto IS NOT NULL").select(
        "id_fatura", "id_contrato", "num_parcela", "data_vcto", "vlr_parcela", F.when(paid, F.col("data_pgto")).alias("pago")
    )
    return (
        rows.distinct()
        .groupBy("id_contrato", month_number(F.col("data_vcto")).alias("vence"), month_number(F.col("pago")).alias("pago"))
        .agg(F.sum("vlr_parcela").alias("valor"))
        .join(_owners(contracts, borrowers, cutoff), "id_contrato")
        .groupBy("segmento", "emitido", "vence", "pago")
        .agg(F.sum("valor").cast("double").alias("valor"))
    )


def payment_rates(known: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(segmento, idade, taxa)`` from the months before ``cutoff``; a null segment holds the rates of all together."""
    end = cutoff.year * 12 + cutoff.month - 1
    since = F.greatest(F.lit(end - LEARN_MONTHS), F.col("vence") + FIRST_AGE, "emitido")
    until = F.least(F.lit(end - 1), F.coalesce("pago", F.lit(end - 1)))
    watched = known.withColumn("desde", since).withColumn("ate", until).where("desde <= ate")
    months = watched.select("segmento", "vence", "pago", "valor", F.explode(F.sequence("desde", "ate")).alias("mes"))
    received = F.sum(F.when(F.col("pago") == F.col("mes"), F.col("valor")).otherwise(0.0))
    by_age = months.withColumn("idade", _age(F.col("mes"))).where("segmento IS NOT NULL").rollup("idade", "segmento")
    rates = by_age.agg(received.alias("recebido"), F.sum("valor").alias("devido")).where("idade IS NOT NULL AND devido > 0")
    return rates.select("segmento", "idade", (F.col("recebido") / F.col("devido")).alias("taxa"))


def cash_flow_forecast(known: DataFrame, rates: DataFrame, segments: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(segmento, mes, valor_previsto)`` for each of ``segments`` and the :data:`MONTHS` months from ``cutoff`` on.

    A segment without a rate of its own for an age takes that of all segments.
    """
    start = cutoff.year * 12 + cutoff.month - 1
    months = F.explode(F.sequence(F.lit(start), F.lit(start + MONTHS - 1))).alias("mes")
    owed = known.where("pago IS NULL").groupBy("segmento", "vence").agg(F.sum("valor").alias("valor"))
    ahead = owed.select("segmento", "vence", "valor", months).withColumn("idade", _age(F.col("mes"))).where(F.col("idade") >= FIRST_AGE)
    own = rates.where("segmento IS NOT NULL")
    common = rates.where("segmento IS NULL").select("idade", F.col("taxa").alias("taxa_geral"))
    rated = ahead.join(own, ["segmento", "idade"], "left").join(common, "idade", "left")
    rated = rated.withColumn("taxa", F.coalesce("taxa", "taxa_geral", F.lit(0.0)))
    before = Window.partitionBy("segmento", "vence").orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    unpaid = F.coalesce(F.product(1 - F.col("taxa")).over(before), F.lit(1.0))
    expected = rated.withColumn("previsto", F.col("valor") * unpaid * F.col("taxa"))
    sums = expected.groupBy("segmento", "mes").agg(F.sum("previsto").alias("previsto"))
    wanted = segments.select("segmento", months).alias("w")
    same = F.col("w.segmento").eqNullSafe(F.col("s.segmento")) & (F.col("w.mes") == F.col("s.mes"))
    return wanted.join(sums.alias("s"), same, "left").select(
        "w.segmento", _month(F.col("w.mes")).alias("mes"), F.coalesce("previsto", F.lit(0.0)).alias("valor_previsto")
    )


def segments_with_contracts(contracts: DataFrame, borrowers: DataFrame, cutoff: dt.date) -> DataFrame:
    return _owners(contracts, borrowers, cutoff).select("segmento").distinct()


def receipts(invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(segmento, mes, valor_recebido, pagamentos)``: what the same contracts really paid from ``cutoff`` on."""
    paid = dated_payments(invoices).where(F.col("data_pgto") >= F.lit(cutoff).cast("date")).distinct()
    by_contract = paid.groupBy("id_contrato", F.trunc("data_pgto", "month").alias("mes")).agg(
        F.sum("vlr_parcela").alias("valor"), F.count(F.lit(1)).alias("pagamentos")
    )
    return (
        by_contract.join(_owners(contracts, borrowers, cutoff), "id_contrato")
        .groupBy("segmento", "mes")
        .agg(F.sum("valor").cast("double").alias("valor_recebido"), F.sum("pagamentos").alias("pagamentos"))
    )
