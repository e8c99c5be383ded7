"""Refreshing the risk report tables: all at once, or only what a load touched.

A full refresh reads each input table once and derives the three reports from
those same reads, so all three describe one state of the portfolio. An
incremental refresh recomputes only the contracts or clients that own a row
of the new load and merges them into the existing report by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import load_time
from loanlens.operators.history import instalment_history
from loanlens.operators.joins import contract_owner
from loanlens.plans.behaviour import client_delay_trend, payment_anomalies
from loanlens.plans.defaults import fpd_spd
from loanlens.sources.storage import replace_table, saved

REPORTS = ("fpd_spd", "payment_anomalies", "client_delay_trend")


def risk_reports_refresh(
    spark: SparkSession, invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, output: str
) -> DataFrame:
    """Writes the three risk reports below ``output`` and returns rows written per report.

    The input DataFrames list their files once, when they are created, so the
    three reports read the same files. Each report becomes a new committed
    version of its table: readers see the old report or the new one, never a
    partial one. Stored rows have no order; the anomalies keep ``ordem_parcela``,
    each row's place in its client's history, to sort by.
    """
    history = saved(instalment_history(invoices, contracts), "history")
    built = {
        "fpd_spd": fpd_spd(invoices, sort=False),
        "payment_anomalies": payment_anomalies(invoices, contracts, sort=False, ordinal=True, history=history),
        "client_delay_trend": client_delay_trend(invoices, contracts, borrowers, sort=False, history=history),
    }
    counts = None
    for name in REPORTS:
        version = replace_table(built[name], f"{output.rstrip('/')}/{name}")
        part = spark.read.parquet(version).agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(name).alias("relatorio"), "linhas"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _in_window(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return df.where((F.col("criado_em") >= load_time(start)) & (F.col("criado_em") < load_time(end)))


def merge_by_key(report: DataFrame, changed: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``report`` with the rows of ``keys`` replaced by ``changed``."""
    return report.join(keys, key, "left_anti").unionByName(changed.select(*report.columns))


def fpd_spd_upsert(
    report: DataFrame, invoices: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """The FPD / SPD report after recomputing contracts with an invoice loaded in the window.

    Touched contracts are recomputed over all of their invoice rows (a
    semi-join on the touched keys, so untouched contracts are never read past
    the scan) and replace their old rows; all other rows stay.
    """
    touched = _in_window(invoices, start, end).select("id_contrato").distinct()
    changed = fpd_spd(invoices.join(touched, "id_contrato", "left_semi"), sort=False)
    return merge_by_key(report, changed, touched, "id_contrato")


def client_trend_upsert(
    report: DataFrame,
    invoices: DataFrame,
    contracts: DataFrame,
    borrowers: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """The client trend report after recomputing clients that own an invoice loaded in the window."""
    touched = (
        _in_window(invoices, start, end)
        .select("id_contrato")
        .distinct()
        .join(contract_owner(contracts), "id_contrato", "inner")
        .select("id_cliente")
        .distinct()
    )
    their_contracts = contract_owner(contracts).join(touched, "id_cliente", "left_semi")
    their_invoices = invoices.join(their_contracts.select("id_contrato"), "id_contrato", "left_semi")
    changed = client_delay_trend(their_invoices, their_contracts, borrowers, sort=False)
    return merge_by_key(report, changed, touched, "id_cliente")
