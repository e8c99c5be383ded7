"""Per-client payment history: ordinals, prior statistics and regressions.

A client's history is every paid instalment of every contract the client
holds, ordered by due date (nulls last), then ``id_fatura``, ``id_contrato``,
``num_parcela`` and payment date (nulls last). All statistics come from
integer sums of the delay ``y`` and the ordinal ``x``; means, deviations,
slopes and correlations are formed from those sums at the end, so that each
is computed exactly before it is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.rounding import exact
from loanlens.operators.joins import payment_delays
from loanlens.operators.ordering import running_history


def history_order() -> list[Column]:
    """Order of a client's paid instalments."""
    return [
        F.col("data_vcto").asc_nulls_last(),
        F.col("id_fatura").asc(),
        F.col("id_contrato").asc(),
        F.col("num_parcela").asc(),
        F.col("data_pgto").asc_nulls_last(),
    ]


def _has(y: Column) -> Column:
    return F.when(y.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")


def instalment_history(invoices: DataFrame, contracts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Numbers each client's paid instalments in history order.

    Adds to the columns of :func:`~loanlens.operators.joins.payment_delays`
    ``ordem_parcela`` (1..n per client) and, over the client's earlier rows
    with a known delay, ``prior_n`` (count), ``prior_s`` (sum of delays) and
    ``prior_q`` (sum of squared delays).

    The paid rows are saved once (see :mod:`loanlens.operators.ordering`), so
    reports that share a history should share its DataFrame.
    """
    return numbered_delays(payment_delays(invoices, contracts), ranges)


def numbered_delays(delays: DataFrame, ranges: int | None = None) -> DataFrame:
    """:func:`instalment_history` of rows that have their client and delay."""
    y = F.col("dias_atraso").cast("long")
    return running_history(
        delays,
        ["id_cliente"],
        history_order(),
        sums={"n": _has(y), "s": y, "q": y * y},
        ordinal="ordem_parcela",
        ranges=ranges,
    )


def instalment_order(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Paid instalments of known contracts numbered 1..n per client by due date."""
    ordered = instalment_history(invoices, contracts)
    return ordered.select(
        "id_cliente",
        "id_fatura",
        "id_contrato",
        "num_parcela",
        "data_vcto",
        "dias_atraso",
        "ordem_parcela",
    )


def prior_moments(n: Column, s: Column, q: Column) -> tuple[Column, Column]:
    """Unrounded mean and sample standard deviation from count, sum and sum of squares.

    The mean is null without values, the deviation with fewer than two.
    """
    mean = F.when(n > 0, s.cast("double") / n.cast("double"))
    spread = exact(n) * exact(q) - exact(s) * exact(s)
    pairs = exact(n) * exact(n - 1)
    sd = F.when(n > 1, F.sqrt(spread.cast("double") / pairs.cast("double")))
    return mean, sd


def prior_delay_stats(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each paid instalment, count, mean and sample deviation of the same
    client's earlier known delays, unrounded."""
    ordered = instalment_history(invoices, contracts)
    mean, sd = prior_moments(F.col("prior_n"), F.col("prior_s"), F.col("prior_q"))
    return ordered.select(
        "id_cliente",
        "id_fatura",
        "id_contrato",
        "num_parcela",
        "data_vcto",
        "dias_atraso",
        F.col("prior_n").cast("long").alias("n_anteriores"),
        mean.alias("media_anterior"),
        sd.alias("desvio_anterior"),
    )


def regression_sums(history: DataFrame) -> DataFrame:
    """Per client: rows, and the sums a least-squares fit of delay on ordinal needs.

    ``history`` comes from :func:`instalment_history`; x is a row's ordinal
    and y its delay. Pairs with an unknown delay are skipped, but their rows
    count in ``linhas`` and keep their ordinals.
    """
    y = F.col("dias_atraso").cast("long")
    x = F.when(y.isNotNull(), exact(F.col("ordem_parcela")))
    return history.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count(y).alias("pares"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.sum(x).alias("sx"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * exact(y)).alias("sxy"),
    )


def _centred(n: Column, ab: Column, a: Column, b: Column) -> Column:
    """``n·Σab − Σa·Σb`` as an exact integer; null where it has more than 38 digits."""
    return F.try_subtract(F.try_multiply(exact(n), exact(ab)), F.try_multiply(exact(a), exact(b)))


def centred(sums: DataFrame) -> DataFrame:
    """Adds n-scaled centred moments ``cxx``, ``cyy`` and ``cxy``, such as ``cxy = n·Σxy − Σx·Σy``.

    They are exact integers, null where one has more than 38 digits (clients
    with billions of payments). ``dxx``, ``dyy`` and ``dxy`` are the same as
    doubles and always known. The slope is ``cxy / cxx`` and the correlation
    ``cxy / sqrt(cxx·cyy)``.
    """
    n = F.col("pares")
    moments = []
    for name, ab, a, b in (("xx", "sxx", "sx", "sx"), ("yy", "syy", "sy", "sy"), ("xy", "sxy", "sx", "sy")):
        whole = _centred(n, F.col(ab), F.col(a), F.col(b))
        ab, a, b, m = (c.cast("double") for c in (F.col(ab), F.col(a), F.col(b), n))
        moments += [whole.alias(f"c{name}"), F.coalesce(whole.cast("double"), m * ab - a * b).alias(f"d{name}")]
    return sums.select("*", *moments)


def slope_and_correlation(c: DataFrame) -> tuple[Column, Column]:
    """Unrounded slope and Pearson correlation from :func:`centred` moments.

    Both are null with fewer than two pairs; the correlation is also null when
    every delay is equal.
    """
    xx, yy, xy = c["dxx"], c["dyy"], c["dxy"]
    return F.when(xx > 0, xy / xx), F.when((xx > 0) & (yy > 0), xy / (F.sqrt(xx) * F.sqrt(yy)))


def delay_regression(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per client: pairs used, unrounded slope and correlation of delay on ordinal."""
    c = centred(regression_sums(instalment_history(invoices, contracts)))
    slope, corr = slope_and_correlation(c)
    return c.select(
        "id_cliente",
        F.col("pares").cast("long").alias("pares"),
        slope.alias("slope"),
        corr.alias("correlacao"),
    )
