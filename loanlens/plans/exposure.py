"""How much of the outstanding balance is owed by contracts that are behind.

A contract's balance and its number of late instalments change only in months in
which an instalment is paid or becomes late. Those changes are summed per contract
and month before anything is ordered, so no instalment is repeated for each month
that it is owed, and a contract has no more rows than months, however many
instalments it has.

Invoices are dealt by contract once, and all steps up to the totals of the segments
happen where they then are. Contracts too large for that are spread over many tasks
until their changes are summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.dates import month_start
from loanlens.functions.text import fold_segment
from loanlens.operators.tasks import by_group_size, tasks_for

LATE_DAYS = (30, 90)
SUM = "decimal(24,2)"
CHANGES = ("saldo", "parcelas", *[f"atraso_{days}" for days in LATE_DAYS])
OWED = ("saldo", "parcelas", *[f"saldo_{days}" for days in LATE_DAYS])


def _changes(invoices: DataFrame) -> DataFrame:
    """``(id_contrato, dia, saldo, parcelas, atraso_30, atraso_90)``: what each instalment changes on which month end.

    A null ``dia`` stands for the month end on which the contract begins.
    """
    amount = F.coalesce("vlr_parcela", F.lit(0)).cast(S.MONEY)
    # The first month ends on which the instalment is paid, and on which it is late.
    paid = F.when(F.col("status") == S.STATUS_PAID, F.last_day("data_pgto"))
    late = [F.last_day(F.date_add("data_vcto", days + 1)) for days in LATE_DAYS]
    was_late = [(paid.isNull() | (day < paid)).cast("int") for day in late]

    def change(day: Column, value: Column, rows: int, *counts: Column) -> Column:
        values = (value.cast(S.MONEY), F.lit(rows), *counts)
        return F.struct(day.alias("dia"), *[v.alias(n) for v, n in zip(values, CHANGES)])

    none = F.lit(0)
    changes = [
        change(F.lit(None).cast("date"), amount, 1, none, none),
        F.when(paid.isNotNull(), change(paid, -amount, -1, *[-was for was in was_late])),
        F.when(was_late[0] == 1, change(late[0], none, 0, F.lit(1), none)),
        F.when(was_late[1] == 1, change(late[1], none, 0, none, F.lit(1))),
    ]
    return invoices.select("id_contrato", F.explode(F.array_compact(F.array(*changes))).alias("c")).select("id_contrato", "c.*")


def _summed(changes: DataFrame, *keys: str) -> DataFrame:
    return changes.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in CHANGES])


def _segment_steps(changes: DataFrame, owners: DataFrame, cutoff: Column) -> DataFrame:
    """By how much the balances of each segment change on each month end, from all changes of some contracts."""
    # What changed before a contract began counts from its beginning.
    owned = changes.join(owners.hint("shuffle_hash"), "id_contrato").withColumn("dia", F.greatest("dia", "inicio"))
    monthly = _summed(owned.where(F.col("dia") <= cutoff), "id_contrato", "segmento", "dia")

    by_contract = Window.partitionBy("id_contrato").orderBy("dia")
    running = by_contract.rowsBetween(Window.unboundedPreceding, 0)
    state = monthly.select("id_contrato", "segmento", "dia", *[F.sum(name).over(running).alias(name) for name in CHANGES])
    for days in LATE_DAYS:
        state = state.withColumn(f"saldo_{days}", F.when(F.col(f"atraso_{days}") > 0, F.col("saldo")).otherwise(F.lit(0)))
    steps = state.select(
        "segmento", "dia", *[(F.col(name) - F.lag(name, 1).over(by_contract)).alias(f"mais_{name}") for name in OWED], *OWED
    )
    # The first state of a contract is itself the change.
    return steps.groupBy("segmento", "dia").agg(*[F.sum(F.coalesce(f"mais_{name}", name)).alias(name) for name in OWED])


def portfolio_at_risk(invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per segment and month end, the balance owed and the parts owed by contracts over 30 and 90 days late.

    All that a late contract owes is at risk, instalments not yet due included.
    Instalments count from the contract's issue until they are paid. Repeated
    rows count once; rows without a due date, with an unknown status or paid on
    an unknown day are left out. An empty portfolio gives no rows.
    """
    cutoff, status = F.lit(as_of).cast("date"), F.col("status")
    told = status.isin(S.STATUS_OVERDUE, S.STATUS_OPEN) | ((status == S.STATUS_PAID) & F.col("data_pgto").isNotNull())
    told &= F.col("data_vcto").isNotNull()
    owners = contracts.where("data_emissao IS NOT NULL").join(borrowers.select("id_cliente", "segmento"), "id_cliente")
    owners = owners.select("id_contrato", fold_segment(F.col("segmento")).alias("segmento"), F.last_day("data_emissao").alias("inicio"))
    few, many = by_group_size(invoices, ["id_contrato"])
    summed = _segment_steps(_changes(few.where(told).distinct()), owners, cutoff)
    if many is not None:
        spread = many.where(told).repartition(tasks_for(invoices), *many.columns).distinct()
        large = _segment_steps(_summed(_changes(spread), "id_contrato", "dia"), owners, cutoff)
        summed = summed.unionByName(large).groupBy("segmento", "dia").agg(*[F.sum(name).alias(name) for name in OWED])

    # From here on there is at most one row for each segment and month.
    by_segment = Window.partitionBy("segmento").orderBy("dia")
    totals = summed.select(
        "segmento",
        "dia",
        F.coalesce(F.date_sub(month_start(F.lead("dia").over(by_segment)), 1), cutoff).alias("ate"),
        *[F.sum(name).over(by_segment.rowsBetween(Window.unboundedPreceding, 0)).cast(SUM).alias(name) for name in OWED],
    )
    months = F.explode(F.sequence(month_start(F.col("dia")), F.col("ate"), F.expr("INTERVAL 1 MONTH"))).alias("mes")
    filled = totals.where("parcelas > 0").select("segmento", months, *OWED)
    shares = [
        F.when(F.col("saldo") != 0, F.col(f"saldo_{days}").cast("double") / F.col("saldo").cast("double")).alias(f"par_{days}")
        for days in LATE_DAYS
    ]
    return filled.withColumn("dia", F.last_day("mes")).where(F.col("dia") <= cutoff).select(
        "segmento", "dia", "saldo", *[f"saldo_{days}" for days in LATE_DAYS], *shares
    )
