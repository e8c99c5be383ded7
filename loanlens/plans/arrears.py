"""How arrears move from load to load, and what today's arrears will become.

An instalment is in one state per load: paid, not yet due, or in a band of days
past due. Snapshots of the invoices' status at each load show the moves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.dates import days_between
from loanlens.functions.text import fold_status
from loanlens.operators.filters import overdue_invoices
from loanlens.operators.schedule import invoice_status
from loanlens.operators.tasks import tasks_for
from loanlens.plans.reports import AGING_BANDS, AGING_LAST_BAND, aging_band
from loanlens.sources.storage import current_version, replace_table, tables_below

PAID, NOT_DUE = "pago", "a vencer"
# All states; where snapshots of one load disagree, the last of these counts.
STATES = (PAID, NOT_DUE, *[band for band, _ in AGING_BANDS], AGING_LAST_BAND)


def _state_rank(status: Column, days: Column) -> Column:
    """Position in :data:`STATES`; null for other statuses and for overdue rows that are not past due."""
    band = F.array_position(F.array(*[F.lit(s) for s in STATES]), aging_band(days)) - 1
    return (
        F.when(status == S.STATUS_PAID, F.lit(0))
        .when(status == S.STATUS_OPEN, F.lit(1))
        .when((status == S.STATUS_OVERDUE) & (days >= 1), band)
    )


def roll_rates(snapshots: DataFrame) -> DataFrame:
    """Share of the instalments in each state that are in each state at the next load.

    Instalments without a state at either load do not count. Snapshots are
    reduced to one row per instalment and load before they meet the next load's.
    """
    rank = _state_rank(F.col("status"), days_between(F.col("data_carga"), F.col("data_vcto")))
    states = snapshots.groupBy("id_fatura", "data_carga").agg(F.max(rank).alias("de")).where("de IS NOT NULL")
    # One row per load.
    loads = snapshots.select("data_carga").where("data_carga IS NOT NULL").distinct()
    following = loads.withColumn("proxima", F.lead("data_carga").over(Window.orderBy("data_carga")))
    later = Window.partitionBy("id_fatura").orderBy("data_carga")
    moves = states.select(
        "data_carga", "de", F.lead("de").over(later).alias("para"), F.lead("data_carga").over(later).alias("vista")
    )
    seen = moves.join(following, "data_carga").where("vista = proxima")
    counts = seen.groupBy("data_carga", "de", "para").agg(F.count(F.lit(1)).alias("parcelas"))
    origin = F.sum("parcelas").over(Window.partitionBy("data_carga", "de"))
    names = F.array(*[F.lit(s) for s in STATES])
    return counts.select(
        "data_carga",
        names[F.col("de").cast("int")].alias("faixa_origem"),
        names[F.col("para").cast("int")].alias("faixa_destino"),
        "parcelas",
        (F.col("parcelas").cast("double") / origin.cast("double")).alias("taxa"),
    )


def arrears_forecast(snapshots: DataFrame, invoices: DataFrame, steps: int = 12) -> DataFrame:
    """Expected amount per state after 0 to ``steps`` further loads, without new arrears.

    Step 0 is the overdue amount at the latest load; each step moves it by the
    roll rates over all loads. Paid amounts stay paid, and a state never seen
    to move keeps its amount. Only the 8 by 8 rates and 8 amounts reach the driver.
    """
    moves = roll_rates(snapshots).groupBy("faixa_origem", "faixa_destino").agg(F.sum("parcelas").alias("n")).collect()
    leaving = dict.fromkeys(STATES, 0)
    for move in moves:
        leaving[move.faixa_origem] += move.n
    rates = {s: {s: 1.0} for s in STATES if s == PAID or not leaving[s]}
    for move in moves:
        if move.faixa_origem != PAID:
            rates.setdefault(move.faixa_origem, {})[move.faixa_destino] = move.n / leaving[move.faixa_origem]

    latest = snapshots.agg(F.max("data_carga").alias("hoje"))
    days = days_between(F.col("hoje"), F.col("data_vcto"))
    overdue = overdue_invoices(invoices).distinct().join(F.broadcast(latest), F.col("data_vcto") < F.col("hoje"))
    owed = overdue.groupBy(aging_band(days).alias("faixa")).agg(F.sum("vlr_parcela").cast("double").alias("valor"))
    amounts = dict.fromkeys(STATES, 0.0) | {r.faixa: r.valor or 0.0 for r in owed.collect()}

    rows = []
    for step in range(steps + 1):
        rows += [(step, state, amounts[state]) for state in STATES]
        moved = dict.fromkeys(STATES, 0.0)
        for state, amount in amounts.items():
            for target, rate in rates[state].items():
                moved[target] += amount * rate
        amounts = moved
    return snapshots.sparkSession.createDataFrame(rows, "passo int, faixa string, valor_esperado double")


def snapshot_history(spark: SparkSession, stored: DataFrame, appended: str) -> DataFrame:
    """The ``stored`` snapshots with those appended since, which replace stored ones of the same load."""
    days = tables_below(spark, appended)
    versions = [v for day in days if (v := current_version(spark, f"{appended}/{day}"))]
    if not versions:
        return stored
    kept = stored.where(~F.col("data_carga").isin([dt.date.fromisoformat(v.split("/")[-2]) for v in versions]))
    return kept.unionByName(spark.read.schema(S.SCHEMAS[S.INVOICE_SNAPSHOTS]).parquet(*versions))


def status_history(snapshots: DataFrame) -> DataFrame:
    """From which load to which each instalment had which status, one row per unbroken series of loads.

    ``ate`` is the first load with the next status, null for the current one. An
    instalment is an invoice key and due date. Where rows of one load differ, the
    last status by code point counts; loads without the instalment change
    nothing. Rows without a load day are left out. All steps share one shuffle,
    and an instalment has no more rows than there are loads.
    """
    instalment = ["id_fatura", "data_vcto"]
    by_load = Window.partitionBy(*instalment).orderBy("data_carga")
    known = (
        snapshots.where("data_carga IS NOT NULL")
        .repartition(tasks_for(snapshots), *instalment)
        .groupBy(*instalment, "data_carga")
        .agg(F.max(fold_status(F.col("status"))).alias("status"))
    )
    first, before = F.lag("data_carga").over(by_load).isNull(), F.lag("status").over(by_load)
    begun = known.withColumn("comeco", F.when(first | ~F.col("status").eqNullSafe(before), F.col("data_carga")))
    runs = (
        begun.withColumn("desde", F.last("comeco", ignorenulls=True).over(by_load))
        .groupBy(*instalment, "desde")
        .agg(F.max("status").alias("status"), F.count(F.lit(1)).alias("cargas"))
    )
    following = F.lead("desde").over(Window.partitionBy(*instalment).orderBy("desde"))
    return runs.select(*instalment, "status", "desde", following.alias("ate"), "cargas")


def append_status_snapshot(
    spark: SparkSession, invoices: DataFrame, history: DataFrame, appended: str, load_date: dt.date
) -> DataFrame:
    """Writes the invoices' status at ``load_date`` as that load's snapshot below ``appended`` and returns it.

    A snapshot holds invoices due until 30 days after the load, without those
    that an earlier load already saw paid. Each load has its own table, so a
    snapshot taken again replaces the first and others are not rewritten.
    """
    day = F.lit(load_date).cast("date")
    settled = history.where((F.col("data_carga") < day) & (F.col("status") == S.STATUS_PAID)).select("id_fatura")
    followed = invoice_status(invoices, load_date).where(F.col("data_vcto") < F.date_add(day, 30))
    snapshot = followed.join(settled.distinct(), "id_fatura", "left_anti").select(
        "id_fatura", day.alias("data_carga"), "data_vcto", "status"
    )
    version = replace_table(snapshot.distinct(), f"{appended}/{load_date.isoformat()}")
    return spark.read.schema(S.SCHEMAS[S.INVOICE_SNAPSHOTS]).parquet(version)
