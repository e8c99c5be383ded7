"""Runnable jobs: read the portfolio tables at a location, compute, write, return.

Each job takes a ``SparkSession`` and the storage location of the portfolio
tables (``<location>/<table>.parquet``), plus parameters with defaults. Jobs
whose purpose includes writing a table write it below ``output`` - or, when no
output is given, below the session's shared folder (``spark.checkpoint.dir``)
- and return what they wrote.

Cut-off dates default to the day of the portfolio's newest load time, and
load windows to that day, so that a job run without parameters describes the
portfolio as last loaded.
"""

from __future__ import annotations

import datetime as dt
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.operators import filters, history, joins, quality, schedule, synth
from loanlens.operators.keys import max_table_key
from loanlens.operators.tasks import tasks_for
from loanlens.plans import (
    activity,
    arrears,
    audit,
    behaviour,
    cash_flow,
    change_point,
    collection,
    defaults,
    duplicates,
    exposure,
    loads,
    refresh,
    repair,
    reports,
    scoring,
    settlement,
)
from loanlens.session import scratch_path
from loanlens.sources.storage import read_table, replace_table
from loanlens.sources.tables import (
    conform_schema,
    current_location,
    read_portfolio,
    scan_stored_amounts,
    scan_table,
    table_path,
)

# Folder below a portfolio with the snapshots taken since its table was written, one table per load.
NEW_SNAPSHOTS = "_new_snapshots"


def _one_portfolio(job):
    """Keeps a job that reads more than once with the portfolio it began with, also while a reload replaces it."""

    @wraps(job)
    def run(spark: SparkSession, location: str, *args, **options):
        return job(spark, current_location(spark, location), *args, **options)

    return run


def _tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    location = current_location(spark, location)
    return [scan_table(spark, location, name) for name in names]


def _output(spark: SparkSession, name: str, output: str | None) -> str:
    return output or scratch_path(spark, name)


def _write_report(spark: SparkSession, report: DataFrame, name: str, output: str | None) -> DataFrame:
    version = replace_table(report, _output(spark, name, output))
    return spark.read.parquet(version)


def latest_load_date(spark: SparkSession, location: str, table: str = S.INVOICES) -> dt.date:
    """The date of the newest load time (``criado_em``) in ``table``; one value reaches the driver."""
    (value,) = scan_table(spark, location, table).agg(F.max(F.to_date("criado_em"))).first()
    if value is None:
        raise ValueError(f"{table} at {location} has no load time to default to")
    return value


def latest_load_window(spark: SparkSession, location: str) -> tuple[dt.datetime, dt.datetime]:
    """``[day, day + 1)`` for the day of the newest invoice load time."""
    day = latest_load_date(spark, location)
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


# Reading and conforming ----------------------------------------------------


def scan_invoices(spark: SparkSession, location: str) -> DataFrame:
    """The invoice table with its declared schema, every stored row."""
    return scan_table(spark, location, S.INVOICES)


@_one_portfolio
def conform_invoices(spark: SparkSession, location: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Invoices cast to the declared types, null load times stamped with ``loaded_at``.

    ``loaded_at`` defaults to midnight after the newest load day.
    """
    raw = spark.read.parquet(table_path(location, S.INVOICES))
    if loaded_at is None:
        loaded_at = latest_load_window(spark, location)[1]
    return conform_schema(raw, S.INVOICES, loaded_at)


# Filters, joins and orderings ---------------------------------------------


def paid_invoices(spark: SparkSession, location: str) -> DataFrame:
    return filters.paid_invoices(scan_invoices(spark, location))


def dated_payments(spark: SparkSession, location: str) -> DataFrame:
    return filters.dated_payments(scan_invoices(spark, location))


def overdue_invoices(spark: SparkSession, location: str) -> DataFrame:
    return filters.overdue_invoices(scan_invoices(spark, location))


def paid_in_due_month(spark: SparkSession, location: str) -> DataFrame:
    return filters.paid_in_due_month(scan_invoices(spark, location))


def invoices_with_client(spark: SparkSession, location: str) -> DataFrame:
    return joins.invoices_with_client(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def payment_delays(spark: SparkSession, location: str) -> DataFrame:
    return joins.payment_delays(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def instalment_order(spark: SparkSession, location: str) -> DataFrame:
    return history.instalment_order(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def prior_delay_stats(spark: SparkSession, location: str) -> DataFrame:
    return history.prior_delay_stats(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def delay_regression(spark: SparkSession, location: str) -> DataFrame:
    return history.delay_regression(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def client_paid_stats(spark: SparkSession, location: str) -> DataFrame:
    return behaviour.client_paid_stats(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def first_due_dates(spark: SparkSession, location: str) -> DataFrame:
    return defaults.first_due_dates(scan_invoices(spark, location))


def payment_order(spark: SparkSession, location: str) -> DataFrame:
    return defaults.payment_order(scan_invoices(spark, location))


def first_payment_dates(spark: SparkSession, location: str) -> DataFrame:
    return defaults.first_payment_dates(scan_invoices(spark, location))


def dues_with_payments(spark: SparkSession, location: str) -> DataFrame:
    return defaults.dues_with_payments(scan_invoices(spark, location))


# Risk reports ---------------------------------------------------------------


def fpd_spd_report(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """FPD / SPD per contract, written as a report table; ordered by contract."""
    report = defaults.fpd_spd(scan_invoices(spark, location), sort=False)
    return _write_report(spark, report, "fpd_spd", output).orderBy("id_contrato")


def fpd_spd_header_rule(spark: SparkSession, location: str) -> DataFrame:
    """FPD / SPD where any first payment default makes SPD ``N/A``."""
    return defaults.fpd_spd_header_rule(scan_invoices(spark, location))


def payment_anomalies_report(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Point anomalies of each paid instalment, written as a report table; ordered by client and history."""
    invoices, contracts = _tables(spark, location, S.INVOICES, S.CONTRACTS)
    report = behaviour.payment_anomalies(invoices, contracts, sort=False, ordinal=True)
    written = _write_report(spark, report, "payment_anomalies", output)
    return written.orderBy("id_cliente", "ordem_parcela").drop("ordem_parcela")


def client_delay_trend_report(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Delay trend per client, written as a report table; ordered by client."""
    invoices, contracts, borrowers = _tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS)
    report = behaviour.client_delay_trend(invoices, contracts, borrowers, sort=False)
    return _write_report(spark, report, "client_delay_trend", output).orderBy("id_cliente")


def risk_reports_refresh(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Writes all three risk reports from one read of the tables; rows written per report."""
    invoices, contracts, borrowers = _tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS)
    return refresh.risk_reports_refresh(
        spark, invoices, contracts, borrowers, _output(spark, "risk_reports", output)
    )


def fpd_spd_upsert(
    spark: SparkSession,
    location: str,
    report_path: str,
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """Merges contracts touched by the load window into the FPD / SPD report at ``report_path``."""
    report = read_table(spark, report_path)
    merged = refresh.fpd_spd_upsert(report, scan_invoices(spark, location), start, end)
    version = replace_table(merged, report_path)
    return spark.read.parquet(version)


def client_trend_upsert(
    spark: SparkSession,
    location: str,
    report_path: str,
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """Merges clients touched by the load window into the client trend report at ``report_path``."""
    invoices, contracts, borrowers = _tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS)
    report = read_table(spark, report_path)
    merged = refresh.client_trend_upsert(report, invoices, contracts, borrowers, start, end)
    version = replace_table(merged, report_path)
    return spark.read.parquet(version)


# Portfolio reports ----------------------------------------------------------


def fpd_spd_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return reports.fpd_spd_by_segment(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS))


def fpd_by_vintage(spark: SparkSession, location: str) -> DataFrame:
    return reports.fpd_by_vintage(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def trend_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return reports.trend_by_segment(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS))


def trend_label_backtest(spark: SparkSession, location: str, cutoff: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Unpaid share and delay of instalments after ``cutoff`` per delay-trend label given before it."""
    return reports.trend_label_backtest(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS), cutoff)


def anomaly_counts_by_month(spark: SparkSession, location: str) -> DataFrame:
    return reports.anomaly_counts_by_month(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def client_risk_profile(spark: SparkSession, location: str) -> DataFrame:
    return reports.client_risk_profile(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS))


def monthly_status_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_status_summary(scan_invoices(spark, location))


def overdue_exposure_by_state(spark: SparkSession, location: str) -> DataFrame:
    return reports.overdue_exposure_by_state(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS))


def contract_balance(spark: SparkSession, location: str) -> DataFrame:
    return reports.contract_balance(*_tables(spark, location, S.CONTRACTS, S.INVOICES))


@_one_portfolio
def invoice_aging(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or latest_load_date(spark, location)
    return reports.invoice_aging(scan_invoices(spark, location), as_of)


@_one_portfolio
def vintage_curves(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """Cumulative 30-days-past-due rate of each issue month by months on book."""
    as_of = as_of or latest_load_date(spark, location)
    return reports.vintage_curves(*_tables(spark, location, S.CONTRACTS, S.INVOICES), as_of)


@_one_portfolio
def default_hazard(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """How likely a contract is to default in each 30-day period after issue, per segment."""
    as_of = as_of or latest_load_date(spark, location)
    return reports.default_hazard(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS), as_of)


@_one_portfolio
def portfolio_at_risk(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """The outstanding balance per segment and month end, and the parts owed by late contracts."""
    as_of = as_of or latest_load_date(spark, location)
    return exposure.portfolio_at_risk(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS), as_of)


def delay_drift(spark: SparkSession, location: str) -> DataFrame:
    return reports.delay_drift(scan_invoices(spark, location))


def payment_waterfall(spark: SparkSession, location: str) -> DataFrame:
    return settlement.payment_waterfall(scan_invoices(spark, location))


def client_change_point(spark: SparkSession, location: str) -> DataFrame:
    return change_point.client_change_point(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def delay_quantiles_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return reports.delay_quantiles_by_segment(*_tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS))


def approx_paying_clients_by_month(spark: SparkSession, location: str) -> DataFrame:
    return reports.approx_paying_clients_by_month(*_tables(spark, location, S.INVOICES, S.CONTRACTS))


def paying_clients_any_period(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Adds the stored payments to the monthly summaries at ``output`` and answers every span of months from them."""
    summaries = _output(spark, "paying_clients", output)
    activity.add_to_summaries(spark, summaries, *_tables(spark, location, S.INVOICES, S.CONTRACTS))
    return activity.paying_clients_any_period(read_table(spark, summaries))


def duplicate_borrowers(spark: SparkSession, location: str) -> DataFrame:
    return duplicates.duplicate_borrowers(scan_table(spark, location, S.BORROWERS))


def schedule_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return reports.schedule_reconciliation(*_tables(spark, location, S.CONTRACTS, S.INVOICES))


def _snapshots(spark: SparkSession, location: str) -> DataFrame:
    """The stored snapshots and those that :func:`append_status_snapshot` added."""
    return arrears.snapshot_history(spark, scan_table(spark, location, S.INVOICE_SNAPSHOTS), f"{location}/{NEW_SNAPSHOTS}")


@_one_portfolio
def status_history(spark: SparkSession, location: str) -> DataFrame:
    """From which load to which each instalment had which status."""
    return arrears.status_history(_snapshots(spark, location))


@_one_portfolio
def roll_rates(spark: SparkSession, location: str) -> DataFrame:
    return arrears.roll_rates(_snapshots(spark, location))


@_one_portfolio
def arrears_forecast(spark: SparkSession, location: str, steps: int = 12) -> DataFrame:
    return arrears.arrears_forecast(_snapshots(spark, location), scan_invoices(spark, location), steps)


@_one_portfolio
def append_status_snapshot(spark: SparkSession, location: str, load_date: dt.date | None = None) -> DataFrame:
    """Takes the status snapshot of a load, by default 30 days after the last one, and adds it to the history."""
    history = _snapshots(spark, location)
    if load_date is None:
        load_date = history.agg(F.max("data_carga")).first()[0] + dt.timedelta(days=30)
    target = f"{location}/{NEW_SNAPSHOTS}"
    return arrears.append_status_snapshot(spark, scan_invoices(spark, location), history, target, load_date)


def unpaid_risk_scores(
    spark: SparkSession, location: str, cutoff: dt.date = dt.date(2024, 12, 1), output: str | None = None
) -> DataFrame:
    """Scores instalments due from ``cutoff`` on; writes ``scores``, ``model`` and ``quality`` below ``output``."""
    tables = _tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS)
    scored, model = scoring.unpaid_risk_scores(*tables, cutoff)
    target = _output(spark, "risk_scores", output)
    model.save(f"{target}/model")
    scored.write.mode("errorifexists").parquet(f"{target}/scores")
    scored = spark.read.parquet(f"{target}/scores")
    quality_row = [(cutoff, scoring.score_quality(scored))]
    spark.createDataFrame(quality_row, "corte date, auc double").write.parquet(f"{target}/quality")
    return scored.drop("status")


@_one_portfolio
def cash_flow_forecast(
    spark: SparkSession, location: str, cutoff: dt.date = dt.date(2024, 12, 1), output: str | None = None
) -> DataFrame:
    """Instalment money expected per segment in each of the twelve months from ``cutoff``, the first of a month.

    Writes ``model`` (the rates of payment by age), ``forecast`` and, for the months
    that the stored payments cover in full, ``comparison`` with what was really paid.
    """
    tables = _tables(spark, location, S.INVOICES, S.CONTRACTS, S.BORROWERS)
    target = _output(spark, "cash_flow", output)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{target}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{target}/{name}")

    known = stored(cash_flow.known_instalments(*tables, cutoff), "known")
    rates = stored(cash_flow.payment_rates(known, cutoff), "model")
    segments = cash_flow.segments_with_contracts(*tables[1:], cutoff)
    forecast = stored(cash_flow.cash_flow_forecast(known, rates, segments, cutoff), "forecast")
    past = F.col("mes") < F.trunc(F.lit(latest_load_date(spark, location)).cast("date"), "month")
    compared = forecast.where(past).join(cash_flow.receipts(*tables, cutoff), ["segmento", "mes"], "left")
    stored(compared.fillna(0, ["valor_recebido", "pagamentos"]), "comparison")
    return forecast


# Collection -----------------------------------------------------------------


@_one_portfolio
def collection_worklist(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or latest_load_date(spark, location)
    tables = _tables(spark, location, S.INVOICES, S.CONTRACTS, S.DEBT_COLLECTION)
    return collection.collection_worklist(*tables, as_of)


def cpc_rate_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return collection.cpc_rate_by_channel(scan_table(spark, location, S.DEBT_COLLECTION))


def contact_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return collection.contact_outcomes(scan_table(spark, location, S.DEBT_COLLECTION))


def collection_effectiveness(spark: SparkSession, location: str) -> DataFrame:
    """Share of overdue invoices paid soon after a contact, over current and archived contacts."""
    current, archived, invoices = _tables(spark, location, S.DEBT_COLLECTION, S.COLLECTION_ARCHIVE, S.INVOICES)
    return collection.collection_effectiveness(current.unionByName(archived), invoices)


@_one_portfolio
def contact_state_asof(spark: SparkSession, location: str) -> DataFrame:
    """What was known of its invoice when each current or archived contact was made."""
    current, archived = _tables(spark, location, S.DEBT_COLLECTION, S.COLLECTION_ARCHIVE)
    return collection.contact_state_asof(current.unionByName(archived), _snapshots(spark, location))


def collection_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Campaigns of contacts per contract, over current and archived contacts."""
    current, archived = _tables(spark, location, S.DEBT_COLLECTION, S.COLLECTION_ARCHIVE)
    return collection.collection_campaigns(current.unionByName(archived))


# Schedules, statuses and builders -------------------------------------------


def instalment_schedule(spark: SparkSession, location: str, step_days: int = schedule.STEP_DAYS) -> DataFrame:
    return schedule.instalment_schedule(scan_table(spark, location, S.CONTRACTS), step_days)


@_one_portfolio
def invoice_status(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or latest_load_date(spark, location)
    return schedule.invoice_status(scan_invoices(spark, location), as_of)


def continue_ids(spark: SparkSession, location: str) -> DataFrame:
    return schedule.continue_ids(*_tables(spark, location, S.CONTRACTS, S.INVOICES))


@_one_portfolio
def synth_clients(
    spark: SparkSession, location: str, n: int = 2000, as_of: dt.date | None = None, seed: int = 42
) -> DataFrame:
    """``n`` new synthetic clients keyed after the highest existing ``id_cliente``."""
    as_of = as_of or latest_load_date(spark, location, S.BORROWERS)
    start = max_table_key(spark, location, S.BORROWERS, "id_cliente", scan_table) + 1
    return synth.synth_clients(spark, n, start, as_of, seed)


@_one_portfolio
def synth_contracts(spark: SparkSession, location: str, as_of: dt.date | None = None, seed: int = 42) -> DataFrame:
    """Synthetic loans for every stored borrower, keyed after the highest ``id_contrato``."""
    as_of = as_of or latest_load_date(spark, location, S.CONTRACTS)
    start = max_table_key(spark, location, S.CONTRACTS, "id_contrato", scan_table) + 1
    return synth.synth_contracts(scan_table(spark, location, S.BORROWERS), as_of, seed, start)


@_one_portfolio
def synth_invoices(
    spark: SparkSession,
    location: str,
    as_of: dt.date | None = None,
    seed: int = 42,
    default_rate: float = synth.DEFAULT_RATE,
) -> DataFrame:
    """Synthetic invoices for every stored contract, keyed after the highest ``id_fatura``."""
    as_of = as_of or latest_load_date(spark, location)
    start = max_table_key(spark, location, S.INVOICES, "id_fatura", scan_table) + 1
    return synth.synth_invoices(scan_table(spark, location, S.CONTRACTS), as_of, seed, start, default_rate)


@_one_portfolio
def collection_contacts(spark: SparkSession, location: str, as_of: dt.date | None = None, seed: int = 42) -> DataFrame:
    """Synthetic contacts for every stored overdue invoice, keyed after the highest contact key."""
    as_of = as_of or latest_load_date(spark, location)
    start = max_table_key(spark, location, S.DEBT_COLLECTION, "id_debt_collection", scan_table) + 1
    return synth.collection_contacts(scan_invoices(spark, location), as_of, seed, start)


# Loads ------------------------------------------------------------------------


def max_ids(spark: SparkSession, location: str) -> DataFrame:
    return loads.max_ids(spark, location)


@_one_portfolio
def load_summary(
    spark: SparkSession,
    location: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    if start is None or end is None:
        start, end = latest_load_window(spark, location)
    return loads.load_summary(read_portfolio(spark, location), start, end)


def write_invoices_by_status(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    return loads.write_invoices_by_status(
        spark, scan_invoices(spark, location), _output(spark, "invoices_by_status", output)
    )


def portfolio_append_load(
    spark: SparkSession,
    location: str,
    n: int = 2000,
    as_of: dt.date | None = None,
    seed: int = 42,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Appends a synthetic load of ``n`` clients and their rows to the tables at ``location``."""
    return loads.portfolio_append_load(spark, location, n, as_of, seed, loaded_at)


def replace_load(
    spark: SparkSession, location: str, n: int | None = None, as_of: dt.date | None = None, seed: int = 42
) -> DataFrame:
    """Replaces the portfolio at ``location`` by a new synthetic one of ``n`` clients.

    Without ``n`` it has as many clients as the stored one, or 2,000 if none are stored.
    """
    as_of = as_of or latest_load_date(spark, location)
    return loads.replace_load(spark, location, n, as_of, seed)


# Integrity ----------------------------------------------------------------------


def check_primary_key(spark: SparkSession, location: str, table: str = S.INVOICES) -> DataFrame:
    return quality.check_primary_key(scan_table(spark, location, table), S.KEYS[table])


def check_not_null(spark: SparkSession, location: str, table: str = S.INVOICES) -> DataFrame:
    return quality.check_not_null(scan_table(spark, location, table), table)


def check_foreign_key(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_foreign_key(read_portfolio(spark, location))


def check_status_domain(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_status_domain(scan_invoices(spark, location))


@_one_portfolio
def check_column_bounds(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_column_bounds({t: scan_stored_amounts(spark, location, t) for t in S.TABLES})


def check_contact_invoice_link(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_contact_invoice_link(*_tables(spark, location, S.DEBT_COLLECTION, S.INVOICES))


def check_instalment_key(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_instalment_key(scan_invoices(spark, location))


def repeated_invoice_rows(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Invoice rows stored more than once; writes the invoices with each such row kept once."""
    invoices = scan_invoices(spark, location)
    once = invoices.repartition(tasks_for(invoices), *invoices.columns).distinct()
    once.write.mode("errorifexists").parquet(_output(spark, "invoices_deduplicated", output))
    return quality.repeated_rows(invoices)


def repair_invoices(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Writes the repaired invoices and, as ``quarantine``, the rows with an unknown status; returns the former."""
    repaired, unknown = repair.repair_invoices(scan_invoices(spark, location))
    target = _output(spark, "repaired", output)
    unknown.write.mode("errorifexists").parquet(f"{target}/quarantine")
    repaired.write.mode("errorifexists").parquet(f"{target}/invoices.parquet")
    return spark.read.parquet(f"{target}/invoices.parquet")


@_one_portfolio
def audit_portfolio(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Audits all four tables; writes quarantine and clean tables; returns counts per rule."""
    tables = {t: scan_stored_amounts(spark, location, t) for t in S.TABLES}
    return audit.audit_portfolio(spark, tables, _output(spark, "audit", output))


def cascade_delete(
    spark: SparkSession,
    location: str,
    client_ids: DataFrame | None = None,
    contract_ids: DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Writes the four tables without the given clients or contracts and their descendants."""
    kept, counts = audit.cascade_delete(read_portfolio(spark, location), client_ids, contract_ids)
    target = _output(spark, "after_delete", output)
    for table, df in kept.items():
        df.write.mode("errorifexists").parquet(f"{target}/{table}.parquet")
    return counts
