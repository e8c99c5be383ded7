"""Client payment behaviour: point anomalies and long-term delay trends.

Both reports look at a client's paid instalments across all of the client's
contracts, in due-date order. The history is numbered range by range (see
:mod:`loanlens.operators.ordering`), so that a client holding a large share of
all invoices is spread over many tasks. Both take such a ``history`` from
:func:`~loanlens.operators.history.instalment_history` where a caller needs
both, so that it is built once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.labels import BETTER, NO_HISTORY, WITHIN, WORSE, trend_label
from loanlens.functions.rounding import WHOLE_DOUBLES, exact, round_correlation, round_ratio, round_root
from loanlens.operators.history import (
    centred,
    instalment_history,
    regression_sums,
)
from loanlens.operators.joins import payment_delays

# Days added to the client's own deviation before a payment counts as unusual.
TOLERANCE_DAYS = 3
# Products below this, estimated with doubles, are BIGINTs.
LONGS = 2.0**62


def _products() -> Column:
    """Count² times square sum of the earlier delays, which no product of their moments exceeds."""
    n = F.col("prior_n").cast("double")
    return n * n * F.col("prior_q").cast("double")


def _outside_long_history(a: Column) -> Column:
    n, s, q = exact(F.col("prior_n")), exact(F.col("prior_s")), exact(F.col("prior_q"))
    spread = n * q - s * s

    def beyond(a: Column) -> Column:
        close = a.cast("double") * a.cast("double") * (n - 1).cast("double") > n.cast("double") * spread.cast("double")
        return F.coalesce(F.try_multiply(F.try_multiply(a, a), n - 1) > F.try_multiply(n, spread), close)

    # As a function of one value this rare case stays out of the code for each row, which Java only compiles while it is short.
    return F.transform(F.array(exact(a)), beyond)[0]


def anomaly_label(tolerance: int = TOLERANCE_DAYS):
    """Label of a payment against the mean ± (sample sd + tolerance) of earlier delays.

    Works on the exact integer form of the band test. With n earlier known
    delays of sum S and square sum Q, and A = |n·y − S| − tolerance·n, the
    delay y is outside the band when A > 0 and either n = 1 (no deviation yet)
    or A²(n − 1) > n(nQ − S²). The sign of n·y − S gives the direction.
    Most histories are short enough for those products to be BIGINTs; others take
    decimals, and doubles are compared where they have more than 38 digits.
    """
    n, s, q = F.col("prior_n"), F.col("prior_s"), F.col("prior_q")
    gap = n * F.col("dias_atraso") - s
    a = F.abs(gap) - n * tolerance
    short = (_products() < LONGS) & (a.cast("double") * a.cast("double") * n.cast("double") < LONGS)
    outside = (a > 0) & ((n == 1) | F.when(short, a * a * (n - 1) > n * (n * q - s * s)).otherwise(_outside_long_history(a)))
    side = F.when(gap > 0, F.lit(WORSE)).when(gap < 0, F.lit(BETTER)).otherwise(F.lit(WITHIN))
    return F.when(F.col("ordem_parcela") == 1, F.lit(NO_HISTORY)).when(outside, side).otherwise(F.lit(WITHIN))


def payment_anomalies(
    invoices: DataFrame,
    contracts: DataFrame,
    tolerance: int = TOLERANCE_DAYS,
    sort: bool = True,
    ordinal: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """Labels each paid instalment against the same client's earlier ones.

    ``media_historica`` and ``desvio_historico`` are the mean and sample
    deviation of the earlier known delays, rounded half away from zero to one
    decimal for display; the label uses the unrounded values. With ``ordinal``
    the report keeps ``ordem_parcela``, each row's place in the client's history.
    """
    ordered = history or instalment_history(invoices, contracts)
    n, s, q = F.col("prior_n"), F.col("prior_s"), F.col("prior_q")
    pairs = n.cast("double") * (n - 1).cast("double")
    spread = F.when(_products() < WHOLE_DOUBLES // 400, n * q - s * s)
    report = ordered.select(
        "id_cliente",
        "id_contrato",
        "num_parcela",
        "data_vcto",
        "dias_atraso",
        round_ratio(s, n, 1).alias("media_historica"),
        round_root(exact(n) * exact(q) - exact(s) * exact(s), pairs, 1, whole=spread).alias("desvio_historico"),
        anomaly_label(tolerance).alias("classificacao_pontual"),
        "ordem_parcela",
    )
    if sort:
        report = report.orderBy("id_cliente", "ordem_parcela")
    return report if ordinal else report.drop("ordem_parcela")


def client_paid_stats(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per client: paid instalments and their mean delay (one decimal, half away from zero)."""
    delays = payment_delays(invoices, contracts)
    y = F.col("dias_atraso").cast("long")
    sums = delays.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("qtd_parcelas_pagas"), F.count(y).alias("n"), F.sum(y).alias("s")
    )
    return sums.select(
        "id_cliente",
        F.col("qtd_parcelas_pagas").cast("long").alias("qtd_parcelas_pagas"),
        round_ratio(F.col("s"), F.col("n"), 1).alias("media_atraso"),
    )


def trend_statistics(history: DataFrame) -> DataFrame:
    """Per client with a paid instalment: count, rounded mean delay, slope and correlation."""
    c = centred(regression_sums(history))
    slope = F.coalesce(round_ratio(F.col("cxy"), F.col("cxx"), 2), F.round(F.col("dxy") / F.col("dxx"), 2) + F.lit(0.0))
    return c.select(
        "id_cliente",
        F.col("linhas").cast("long").alias("qtd_parcelas_pagas"),
        round_ratio(F.col("sy"), F.col("pares"), 1).alias("media_atraso"),
        F.when(F.col("dxx") > 0, slope).alias("slope"),
        round_correlation(F.col("dxx"), F.col("dyy"), F.col("dxy"), 2).alias("correlacao"),
    )


def client_delay_trend(
    invoices: DataFrame,
    contracts: DataFrame,
    borrowers: DataFrame,
    min_n: int = 4,
    min_corr: float = 0.5,
    min_slope: float = 0.3,
    sort: bool = True,
    keep: tuple[str, ...] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Per client: least-squares slope and correlation of delay over paid-instalment
    order, with a worsening / improving / steady label on the rounded values.

    Only clients present in ``borrowers`` get a row. ``keep`` names further
    borrower columns to carry along.
    """
    stats = trend_statistics(history or instalment_history(invoices, contracts))
    named = stats.join(borrowers.select("id_cliente", "nome", *keep), "id_cliente", "inner")
    report = named.select(
        "id_cliente",
        "nome",
        "qtd_parcelas_pagas",
        "media_atraso",
        "slope",
        "correlacao",
        trend_label(
            F.col("qtd_parcelas_pagas"), F.col("slope"), F.col("correlacao"), min_n, min_corr, min_slope
        ).alias("tendencia_comportamento"),
        *keep,
    )
    return report.orderBy("id_cliente") if sort else report
