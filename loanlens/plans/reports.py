"""Portfolio reports built on the three risk reports and on the raw tables.

Every report ends in a small aggregate (per segment, month, band or state),
so each plan is scans, partial aggregates and key joins; nothing is collected
to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions import labels as L
from loanlens.functions.dates import days_between, month_start
from loanlens.functions.text import fold_segment, fold_state
from loanlens.operators.filters import dated_payments, overdue_invoices
from loanlens.operators.history import instalment_history
from loanlens.operators.joins import contract_owner
from loanlens.plans.behaviour import client_delay_trend, payment_anomalies
from loanlens.plans.defaults import fpd_spd
from loanlens.sources.storage import saved

TOTAL = "decimal(24,2)"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rate(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))


def fpd_spd_by_segment(invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """FPD / SPD counts and rates per client segment.

    Contracts whose contract or client is unknown are left out. The SPD rate
    is over contracts whose SPD applies (not ``N/A``).
    """
    report = fpd_spd(invoices, sort=False)
    owned = report.join(contract_owner(contracts), "id_contrato", "inner")
    segmented = owned.join(borrowers.select("id_cliente", "segmento"), "id_cliente", "inner")
    fpd, spd = F.col("indicador_fpd"), F.col("indicador_spd")
    sums = segmented.groupBy(fold_segment(F.col("segmento")).alias("segmento")).agg(
        F.count(F.lit(1)).alias("contratos"),
        _count_if(fpd == L.YES).alias("fpd_sim"),
        _count_if(spd == L.YES).alias("spd_sim"),
        _count_if(spd == L.NOT_APPLICABLE).alias("spd_na"),
    )
    return sums.select(
        "segmento",
        "contratos",
        "fpd_sim",
        "spd_sim",
        "spd_na",
        _rate(F.col("fpd_sim"), F.col("contratos")).alias("taxa_fpd"),
        _rate(F.col("spd_sim"), F.col("contratos") - F.col("spd_na")).alias("taxa_spd"),
    )


def fpd_by_vintage(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Vintage report: FPD and SPD rates by month of contract issue, ordered by month."""
    report = fpd_spd(invoices, sort=False)
    issued = report.join(contracts.select("id_contrato", "data_emissao"), "id_contrato", "inner")
    fpd, spd = F.col("indicador_fpd"), F.col("indicador_spd")
    sums = issued.groupBy(month_start(F.col("data_emissao")).alias("safra")).agg(
        F.count(F.lit(1)).alias("contratos"),
        _count_if(fpd == L.YES).alias("fpd_sim"),
        _count_if(spd == L.YES).alias("spd_sim"),
        _count_if(spd != L.NOT_APPLICABLE).alias("spd_aplicavel"),
    )
    return sums.select(
        "safra",
        "contratos",
        "fpd_sim",
        "spd_sim",
        _rate(F.col("fpd_sim"), F.col("contratos")).alias("taxa_fpd"),
        _rate(F.col("spd_sim"), F.col("spd_aplicavel")).alias("taxa_spd"),
    ).orderBy("safra")


def trend_by_segment(invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Number of clients per segment and delay-trend label."""
    trend = client_delay_trend(invoices, contracts, borrowers, sort=False, keep=("segmento",))
    return trend.groupBy(
        fold_segment(F.col("segmento")).alias("segmento"), "tendencia_comportamento"
    ).agg(F.count(F.lit(1)).alias("clientes"))


def trend_label_backtest(
    invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, cutoff: dt.date
) -> DataFrame:
    """What became of clients after ``cutoff``, per delay-trend label earned by payments before it.

    Later instalments are those due on or after ``cutoff`` and not paid before
    it; identical repeats count once. They are reduced to one row per contract
    before they meet their client's label.
    """
    day = F.lit(cutoff).cast("date")
    paid, due, status = F.col("data_pgto"), F.col("data_vcto"), F.col("status")
    label = "tendencia_comportamento"
    labelled = client_delay_trend(invoices.where(paid < day), contracts, borrowers, sort=False)
    labelled = labelled.where(F.col(label).isNotNull()).select("id_cliente", label)
    settled = (status == S.STATUS_PAID) & (paid.isNull() | (paid >= day))
    later = invoices.where((due >= day) & (settled | (status == S.STATUS_OVERDUE))).distinct()
    delay = F.when(status == S.STATUS_PAID, days_between(paid, due))
    measures = {
        "parcelas": F.count(F.lit(1)),
        "nao_pagas": _count_if(status == S.STATUS_OVERDUE),
        "atrasos": F.count(delay),
        "dias": F.sum(delay),
    }
    per_contract = later.groupBy("id_contrato").agg(*[m.alias(name) for name, m in measures.items()])
    per_client = (
        per_contract.join(contract_owner(contracts), "id_contrato")
        .groupBy("id_cliente")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    sums = labelled.join(per_client, "id_cliente", "left").groupBy(label).agg(
        F.count(F.lit(1)).alias("clientes"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    )
    return sums.select(
        label,
        "clientes",
        "parcelas",
        "nao_pagas",
        _rate(F.col("nao_pagas"), F.col("parcelas")).alias("taxa_nao_pagas"),
        _rate(F.col("dias"), F.col("atrasos")).alias("media_atraso"),
    )


def anomaly_counts_by_month(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Paid instalments per due month, split by anomaly label."""
    labelled = payment_anomalies(invoices, contracts, sort=False)
    label = F.col("classificacao_pontual")
    return labelled.groupBy(month_start(F.col("data_vcto")).alias("mes")).agg(
        F.count(F.lit(1)).alias("pagamentos"),
        _count_if(label == L.NO_HISTORY).alias("sem_historico"),
        _count_if(label == L.WORSE).alias("piora"),
        _count_if(label == L.BETTER).alias("melhora"),
        _count_if(label == L.WITHIN).alias("dentro"),
    )


def client_risk_profile(invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One line per borrower: contracts, first-payment defaults, worsening payments, trend.

    Each part is reduced to one row per client before the parts meet, and the
    parts are left-joined onto the borrowers on ``id_cliente``.
    """
    owners = contract_owner(contracts)
    held = contracts.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("contratos"))
    defaults = (
        fpd_spd(invoices, sort=False)
        .where(F.col("indicador_fpd") == L.YES)
        .join(owners, "id_contrato", "inner")
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("contratos_fpd"))
    )
    history = saved(instalment_history(invoices, contracts), "history")
    worse = (
        payment_anomalies(invoices, contracts, sort=False, history=history)
        .where(F.col("classificacao_pontual") == L.WORSE)
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("pioras"))
    )
    trend = client_delay_trend(invoices, contracts, borrowers, sort=False, history=history).select(
        "id_cliente", "tendencia_comportamento"
    )
    profile = (
        borrowers.select("id_cliente")
        .join(held, "id_cliente", "left")
        .join(defaults, "id_cliente", "left")
        .join(worse, "id_cliente", "left")
        .join(trend, "id_cliente", "left")
    )
    zero = F.lit(0).cast("long")
    return profile.select(
        "id_cliente",
        F.coalesce(F.col("contratos"), zero).alias("contratos"),
        F.coalesce(F.col("contratos_fpd"), zero).alias("contratos_fpd"),
        F.coalesce(F.col("pioras"), zero).alias("pioras"),
        "tendencia_comportamento",
    )


def monthly_status_summary(invoices: DataFrame) -> DataFrame:
    """Instalment count and amount per due month and stored status."""
    return invoices.groupBy(month_start(F.col("data_vcto")).alias("mes"), "status").agg(
        F.count(F.lit(1)).alias("faturas"), F.sum("vlr_parcela").cast(TOTAL).alias("valor")
    )


def overdue_exposure_by_state(
    invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame
) -> DataFrame:
    """Overdue amount, invoices and distinct clients per borrower state and segment.

    Identical repeated invoice rows count once; invoices of unknown contracts
    or clients are left out.
    """
    overdue = overdue_invoices(invoices).distinct()
    owned = overdue.join(contract_owner(contracts), "id_contrato", "inner")
    placed = owned.join(borrowers.select("id_cliente", "uf", "segmento"), "id_cliente", "inner")
    return placed.groupBy(
        fold_state(F.col("uf")).alias("uf"), fold_segment(F.col("segmento")).alias("segmento")
    ).agg(
        F.count(F.lit(1)).alias("faturas"),
        F.countDistinct("id_cliente").alias("clientes"),
        F.sum("vlr_parcela").cast(TOTAL).alias("valor"),
    )


def contract_balance(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per contract: distinct instalments by status and the amount still owed.

    Identical repeated invoice rows count once. The de-duplication is a
    partial aggregate on every column, so a contract with a huge number of
    rows is spread over many tasks before it is reduced to one row.
    """
    status = F.col("status")
    owed = status.isin(S.STATUS_OVERDUE, S.STATUS_OPEN)
    per_contract = (
        invoices.distinct()
        .groupBy("id_contrato")
        .agg(
            _count_if(status == S.STATUS_PAID).alias("pagas"),
            _count_if(status == S.STATUS_OVERDUE).alias("vencidas"),
            _count_if(status == S.STATUS_OPEN).alias("abertas"),
            _count_if(~F.coalesce(status.isin(*S.STATUS_DOMAIN), F.lit(False))).alias("outras"),
            F.sum(F.when(owed, F.col("vlr_parcela"))).alias("saldo"),
        )
    )
    joined = contracts.select("id_contrato").join(per_contract, "id_contrato", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "id_contrato",
        F.coalesce(F.col("pagas"), zero).alias("pagas"),
        F.coalesce(F.col("vencidas"), zero).alias("vencidas"),
        F.coalesce(F.col("abertas"), zero).alias("abertas"),
        F.coalesce(F.col("outras"), zero).alias("outras"),
        F.coalesce(F.col("saldo"), F.lit(0)).cast(TOTAL).alias("saldo_devedor"),
    )


# Days-past-due bands of the ageing report: label and inclusive upper bound.
AGING_BANDS = (("1-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180), ("181-360", 360))
AGING_LAST_BAND = ">360"


def aging_band(days: Column) -> Column:
    expr = None
    for label, upper in AGING_BANDS:
        cond = days <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGING_LAST_BAND))


def invoice_aging(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Overdue invoices past due at ``as_of``, counted and summed per days-past-due band."""
    cutoff = F.lit(as_of).cast("date")
    due = overdue_invoices(invoices).distinct().where(F.col("data_vcto") < cutoff)
    banded = due.withColumn("faixa", aging_band(days_between(cutoff, F.col("data_vcto"))))
    return banded.groupBy("faixa").agg(
        F.count(F.lit(1)).alias("faturas"), F.sum("vlr_parcela").cast(TOTAL).alias("valor")
    )


def _known_payments(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    return dated_payments(invoices).join(contract_owner(contracts), "id_contrato", "inner")


def delay_quantiles_by_segment(
    invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment delay per segment.

    ``percentile_approx`` keeps a bounded sketch per segment and task, so a
    segment with billions of payments needs no sort; each returned value is
    one of the segment's delays, with a rank error of at most
    ``1 / accuracy`` of the segment's size.
    """
    paid = _known_payments(invoices, contracts).where(F.col("data_vcto").isNotNull())
    placed = paid.join(borrowers.select("id_cliente", "segmento"), "id_cliente", "inner")
    delay = days_between(F.col("data_pgto"), F.col("data_vcto"))
    quantiles = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    sums = placed.groupBy(fold_segment(F.col("segmento")).alias("segmento")).agg(
        F.count(F.lit(1)).alias("pagamentos"), quantiles.alias("q")
    )
    return sums.select(
        "segmento",
        "pagamentos",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_paying_clients_by_month(
    invoices: DataFrame, contracts: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimated distinct paying clients and exact payment count per payment month.

    Distinct clients come from a HyperLogLog++ sketch per month, merged across
    tasks, instead of a shuffle of every (month, client) pair.
    """
    paid = _known_payments(invoices, contracts)
    return paid.groupBy(month_start(F.col("data_pgto")).alias("mes")).agg(
        F.approx_count_distinct("id_cliente", relative_error).alias("clientes"),
        F.count(F.lit(1)).alias("pagamentos"),
    )


def schedule_reconciliation(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per contract: invoice rows, missing and surplus instalments, and the amount gap.

    Invoices are first reduced to one row per (contract, instalment number),
    partially on each task, and only then joined to their contract.
    """
    per_number = invoices.groupBy("id_contrato", "num_parcela").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("vlr_parcela").alias("soma")
    )
    planned = contracts.select("id_contrato", "parcelas", "valor_total")
    joined = planned.join(per_number, "id_contrato", "left")
    in_plan = (F.col("num_parcela") >= 1) & (F.col("num_parcela") <= F.col("parcelas"))
    sums = joined.groupBy("id_contrato", "parcelas", "valor_total").agg(
        F.coalesce(F.sum("linhas"), F.lit(0)).cast("long").alias("linhas"),
        _count_if(in_plan).alias("mantidas"),
        F.sum("soma").alias("soma_faturas"),
    )
    planned_count = F.greatest(F.col("parcelas"), F.lit(0))
    total = F.col("soma_faturas").cast(TOTAL)
    return sums.select(
        "id_contrato",
        "parcelas",
        "linhas",
        (planned_count - F.col("mantidas")).cast("long").alias("faltantes"),
        (F.col("linhas") - F.col("mantidas")).cast("long").alias("excedentes"),
        total.alias("soma_faturas"),
        (total - F.col("valor_total")).cast(TOTAL).alias("diferenca"),
    )


# Days past due at which an instalment counts as defaulted in the vintage curves.
DEFAULT_DAYS = 30


def default_events(invoices: DataFrame, as_of: dt.date, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per contract, the first date on which one of its instalments reached ``days`` days past due.

    An instalment reaches it on its due date plus ``days`` when it is still
    ``Overdue`` then or was ``Paid`` later than that; only dates up to
    ``as_of`` are observed. A partial-then-final minimum per contract.
    """
    cutoff = F.lit(as_of).cast("date")
    event = F.date_add(F.col("data_vcto"), days)
    late = (F.col("status") == S.STATUS_OVERDUE) | (
        (F.col("status") == S.STATUS_PAID) & (F.col("data_pgto") > event)
    )
    return (
        invoices.where(late & (event <= cutoff))
        .groupBy("id_contrato")
        .agg(F.min(event).alias("primeiro_default"))
    )


def _months(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def vintage_curves(
    contracts: DataFrame, invoices: DataFrame, as_of: dt.date, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Cumulative default rate of each issue month by months on book.

    For every issue month (``safra``) up to ``as_of`` and every month on book
    0..(months from issue month to the month of ``as_of``): the contracts
    issued that month, those whose first default (see :func:`default_events`)
    fell at most that many months after the issue month, and their share. A
    default dated before its issue month counts from month 0.

    Contracts are reduced to one row each before they meet the invoices, and
    the curve grid is built from one row per issue month, so the only wide
    work is the per-contract minimum and one join on ``id_contrato``.
    """
    cutoff = F.lit(as_of).cast("date")
    issued = contracts.where(F.col("data_emissao") <= cutoff).select(
        "id_contrato", month_start(F.col("data_emissao")).alias("safra")
    )
    placed = issued.join(default_events(invoices, as_of, days), "id_contrato", "left").withColumn(
        "meses", F.greatest(_months(F.col("primeiro_default"), F.col("safra")), F.lit(0))
    )
    firsts = placed.where(F.col("primeiro_default").isNotNull()).groupBy("safra", "meses").agg(
        F.count(F.lit(1)).alias("novos")
    )
    sizes = placed.groupBy("safra").agg(F.count(F.lit(1)).alias("contratos"))
    grid = sizes.select(
        "safra",
        "contratos",
        F.explode(F.sequence(F.lit(0), _months(month_start(cutoff), F.col("safra")))).alias("meses"),
    )
    curve = grid.join(firsts, ["safra", "meses"], "left")
    upto = Window.partitionBy("safra").orderBy("meses").rowsBetween(Window.unboundedPreceding, 0)
    defaulted = F.sum(F.coalesce(F.col("novos"), F.lit(0))).over(upto)
    return curve.select(
        "safra",
        F.col("meses").cast("int").alias("meses_desde_emissao"),
        "contratos",
        defaulted.cast("long").alias("inadimplentes"),
        (defaulted.cast("double") / F.col("contratos").cast("double")).alias("taxa_inadimplencia"),
    )


# Length in days of the periods after issue in which defaults are counted.
HAZARD_PERIOD_DAYS = 30


def default_hazard(
    invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, as_of: dt.date, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per segment and 30-day period after issue, the share of contracts at risk that default in it.

    A contract is at risk until its first default (see :func:`default_events`) or
    for as long as it was observed: until ``days`` after its latest due date, or
    ``as_of``. ``sobrevivencia`` is the share expected to be without default after
    the period. Paid rows without a date tell nothing and are left out.
    """
    cutoff, due, status = F.lit(as_of).cast("date"), F.col("data_vcto"), F.col("status")
    told = status.isin(S.STATUS_OVERDUE, S.STATUS_OPEN) | ((status == S.STATUS_PAID) & F.col("data_pgto").isNotNull())
    event = F.date_add(due, days)
    late = ((status == S.STATUS_OVERDUE) | ((status == S.STATUS_PAID) & (F.col("data_pgto") > event))) & (event <= cutoff)
    observed = (
        invoices.where(due.isNotNull() & told)
        .groupBy("id_contrato")
        .agg(F.min(F.when(late, event)).alias("default"), F.least(F.max(event), cutoff).alias("ate"))
    )
    ended = (
        contracts.where(F.col("data_emissao") <= cutoff)
        .select("id_contrato", "id_cliente", "data_emissao")
        .join(observed, "id_contrato")
        .join(borrowers.select("id_cliente", "segmento"), "id_cliente")
    )
    spans = F.floor(days_between(F.coalesce("default", "ate"), F.col("data_emissao")) / HAZARD_PERIOD_DAYS)
    ends = ended.groupBy(
        fold_segment(F.col("segmento")).alias("segmento"), F.greatest(spans, F.lit(0)).cast("int").alias("periodo")
    ).agg(F.count(F.lit(1)).alias("fim"), F.count("default").alias("inadimplentes"))
    # From here on there is a row for each segment and period.
    periods = ends.groupBy("segmento").agg(F.max("periodo").alias("ultimo"))
    periods = periods.select("segmento", F.explode(F.sequence(F.lit(0), F.col("ultimo"))).alias("periodo"))
    filled = periods.join(ends, ["segmento", "periodo"], "left").fillna(0, ["fim", "inadimplentes"])
    by_period = Window.partitionBy("segmento").orderBy("periodo")
    at_risk = F.sum("fim").over(by_period.rowsBetween(0, Window.unboundedFollowing))
    rates = filled.withColumn("em_risco", at_risk).withColumn("taxa", _rate(F.col("inadimplentes"), F.col("em_risco")))
    survived = F.product(1 - F.col("taxa")).over(by_period.rowsBetween(Window.unboundedPreceding, 0))
    return rates.select("segmento", "periodo", "em_risco", "inadimplentes", "taxa", survived.alias("sobrevivencia"))


def delay_drift(invoices: DataFrame) -> DataFrame:
    """The largest difference between the cumulative shares of payment delays of any two months.

    Payments are first reduced to one row per month and delay in days; all later
    steps are on rows that the calendar bounds. Differences are compared as whole
    numbers, so the distance is exact.
    """
    paid = dated_payments(invoices.distinct()).where(F.col("data_vcto").isNotNull())
    counts = paid.groupBy(
        month_start(F.col("data_pgto")).alias("mes"), days_between(F.col("data_pgto"), F.col("data_vcto")).alias("atraso")
    ).agg(F.count(F.lit(1)).alias("n"))
    # One row with every delay that occurs; each month gets a running count for all of them.
    delays = counts.agg(F.array_sort(F.collect_set("atraso")).alias("atrasos"))
    months = counts.groupBy("mes").agg(F.sum("n").alias("total"))
    grid = months.join(F.broadcast(delays)).select("mes", "total", F.explode("atrasos").alias("atraso"))
    upto = Window.partitionBy("mes").orderBy("atraso").rowsBetween(Window.unboundedPreceding, 0)
    running = grid.join(counts, ["mes", "atraso"], "left").select(
        "mes", "total", "atraso", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("ate")
    )
    curves = running.groupBy("mes", "total").agg(F.array_sort(F.collect_list(F.struct("atraso", "ate"))).alias("curva"))
    following = Window.orderBy("mes").rowsBetween(1, Window.unboundedFollowing)
    later = F.collect_list(F.struct("mes", "total", "curva")).over(following)
    pairs = curves.withColumn("depois", later).select("mes", "total", "curva", F.explode("depois").alias("b"))
    total_a, total_b = F.col("total").cast("decimal(18,0)"), F.col("b.total").cast("decimal(18,0)")
    gaps = F.zip_with("curva", "b.curva", lambda a, b: F.abs(a["ate"] * total_b - b["ate"] * total_a))
    return pairs.select(
        F.col("mes").alias("mes_a"),
        F.col("b.mes").alias("mes_b"),
        F.col("total").alias("pagamentos_a"),
        F.col("b.total").alias("pagamentos_b"),
        (F.array_max(gaps).cast("double") / (total_a * total_b).cast("double")).alias("distancia"),
    )
