"""Which payment covered which instalment.

A contract's dues, oldest first, lie one after the other on a line as long as their
sum, and so do its payments. A payment covers the dues that it lies over. Every place
where a due or a payment begins starts a piece that belongs to one due and at most
one payment, so a contract has no more pieces than dues and payments together, and
nothing is compared with anything else.

A task places all dues and payments of the contracts it holds, so that their rows
move once. The few contracts too large for that are spread over many tasks with the
running totals of :mod:`loanlens.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.operators.ordering import running_history
from loanlens.operators.tasks import by_group_size


def _on_a_line(rows: DataFrame, order: tuple[str, ...], name: str) -> DataFrame:
    """Adds where each row's amount begins and ends among its contract's, in cents, and its number."""
    placed = running_history(
        rows, ["id_contrato"], [F.col(column).asc_nulls_last() for column in order], {"centavos": F.col("centavos")}, name
    )
    return placed.withColumn("inicio", F.col("prior_centavos").cast("long")).withColumn("fim", F.col("inicio") + F.col("centavos"))


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast(S.MONEY)


def _dues(invoices: DataFrame) -> DataFrame:
    cents = (F.col("vlr_parcela") * 100).cast("long")
    known = F.col("id_contrato").isNotNull() & F.col("status").isin(*S.STATUS_DOMAIN)
    return invoices.distinct().where(known & (cents > 0)).withColumn("centavos", cents)


def _within_tasks(dues: DataFrame) -> DataFrame:
    """The waterfall of contracts whose rows are together in one task each."""
    paid = F.when(F.col("status") == S.STATUS_PAID, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = dues.select("*", F.explode(paid).alias("pago"))
    line = Window.partitionBy("id_contrato", "pago").orderBy(
        F.when(F.col("pago"), F.col("data_pgto")).otherwise(F.col("data_vcto")).asc_nulls_last(),
        F.col("id_fatura").asc_nulls_last(),
        F.when(~F.col("pago"), F.col("num_parcela")).asc_nulls_last(),
        "centavos",
    )
    placed = rows.withColumn("fim", F.sum("centavos").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = placed.withColumn("de", F.col("fim") - F.col("centavos"))
    # The last due and the last payment that have begun are the ones that a piece belongs to.
    along = Window.partitionBy("id_contrato").orderBy("de")
    begun = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    due = F.when(~F.col("pago"), F.struct("id_fatura", "num_parcela", "data_vcto", "fim"))
    payment = F.when(F.col("pago"), F.struct("id_fatura", "data_pgto", "fim"))
    pieces = placed.select(
        "id_contrato",
        "de",
        F.lead("de").over(along).alias("seguinte"),
        F.last(due, ignorenulls=True).over(begun).alias("d"),
        F.last(payment, ignorenulls=True).over(begun).alias("p"),
    ).withColumn("ate", F.coalesce("seguinte", "d.fim"))
    # Where the last payment ends, a piece without payment begins.
    cut = F.greatest("de", F.least("ate", F.coalesce("p.fim", F.lit(0))))
    covered = F.struct(F.col("p.id_fatura").alias("id_pagamento"), F.col("p.data_pgto"), (cut - F.col("de")).alias("centavos"))
    owed = F.struct(
        F.lit(None).cast("long").alias("id_pagamento"),
        F.lit(None).cast("date").alias("data_pgto"),
        (F.col("ate") - cut).alias("centavos"),
    )
    parts = pieces.where("ate > de").select("id_contrato", "d.id_fatura", "d.num_parcela", "d.data_vcto", F.inline(F.array(covered, owed)))
    return parts.where("centavos > 0").withColumn("valor", _money(F.col("centavos"))).drop("centavos")


def _over_tasks(dues: DataFrame) -> DataFrame:
    """The waterfall of contracts of any size."""
    paid = dues.where(F.col("status") == S.STATUS_PAID).select(
        "id_contrato", F.col("id_fatura").alias("id_pagamento"), "data_pgto", "centavos"
    )
    dues = _on_a_line(
        dues.select("id_contrato", "id_fatura", "num_parcela", "data_vcto", "centavos"),
        ("data_vcto", "id_fatura", "num_parcela", "centavos"),
        "parcela",
    )
    paid = _on_a_line(paid, ("data_pgto", "id_pagamento", "centavos"), "pagamento")

    one, none = F.lit(1), F.lit(0)
    starts = dues.select("id_contrato", "inicio", one.alias("d"), none.alias("p"))
    starts = starts.union(paid.select("id_contrato", "inicio", none, one))
    # Where the last payment ends, a piece without payment begins.
    starts = starts.union(paid.groupBy("id_contrato").agg(F.max("fim"), none, none))
    places = starts.groupBy("id_contrato", "inicio").agg(F.max("d").alias("d"), F.max("p").alias("p"))
    # The number of dues and payments that have begun names the last of each.
    pieces = running_history(places, ["id_contrato"], ["inicio"], {"d": F.col("d"), "p": F.col("p")}, "trecho").select(
        "id_contrato",
        F.col("inicio").alias("de"),
        (F.col("prior_d") + F.col("d")).cast("long").alias("parcela"),
        (F.col("prior_p") + F.col("p")).cast("long").alias("pagamento"),
    )
    over = paid.select("id_contrato", "pagamento", "id_pagamento", "data_pgto", F.col("fim").alias("pago_ate"))
    matched = pieces.join(dues.drop("inicio"), ["id_contrato", "parcela"]).join(over, ["id_contrato", "pagamento"], "left")
    covered = F.coalesce(F.col("pago_ate") > F.col("de"), F.lit(False))
    until = F.when(covered, F.least("fim", "pago_ate")).otherwise(F.col("fim"))
    return matched.where("fim > de").select(
        "id_contrato",
        "id_fatura",
        "num_parcela",
        "data_vcto",
        F.when(covered, F.col("id_pagamento")).alias("id_pagamento"),
        F.when(covered, F.col("data_pgto")).alias("data_pgto"),
        _money(until - F.col("de")).alias("valor"),
    )


def payment_waterfall(invoices: DataFrame) -> DataFrame:
    """Spreads each contract's payments over its oldest instalments.

    Each distinct invoice row with a known status and an amount above zero is a
    due, and each paid one is also a payment. One row per due and payment that
    covers part of it, and one without payment for what is still owed of a due.
    """
    few, many = by_group_size(invoices, ["id_contrato"])
    found = _within_tasks(_dues(few))
    return found if many is None else found.unionByName(_over_tasks(_dues(many)))
