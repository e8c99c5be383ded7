"""Statistics against exact rational arithmetic, on random delay series.

The reference SQL shares the integer-sum formulas with the library, so these
tests check them independently with Python's ``fractions`` and ``math``.
"""

import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from loanlens.functions.rounding import round_correlation, round_ratio
from loanlens.operators.history import centred, delay_regression, prior_delay_stats
from loanlens.plans.behaviour import anomaly_label, client_delay_trend, payment_anomalies
from builders import borrowers_df, contracts_df, delays_history, invoices_df

delays = st.lists(st.one_of(st.none(), st.integers(-40, 120)), min_size=1, max_size=12)
portfolios = st.lists(delays, min_size=1, max_size=6)


def half_away(x: Fraction, digits: int) -> float:
    scaled = abs(x) * 10**digits
    rounded = math.floor(scaled + Fraction(1, 2))
    return math.copysign(rounded, x) / 10**digits if rounded else 0.0


def exact_label(history, y):
    known = [v for v in history if v is not None]
    if not history:
        return "Sem"
    if y is None or not known:
        return "Dentro"
    n = len(known)
    mean = Fraction(sum(known), n)
    var = sum((Fraction(v) - mean) ** 2 for v in known) / (n - 1) if n > 1 else Fraction(0)
    # Compare y - mean - 3 with sqrt(var) exactly, by squaring when both sides are positive.
    up = Fraction(y) - mean - 3
    down = mean - Fraction(y) - 3
    if up > 0 and up * up > var:
        return "Piora"
    if down > 0 and down * down > var:
        return "Melhora"
    return "Dentro"


def _frames(spark, series):
    rows, contracts = [], []
    for client, ds in enumerate(series, start=1):
        rows += delays_history(client, ds)
        contracts.append((client, client))
    return invoices_df(spark, rows), contracts_df(spark, contracts)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=portfolios)
def test_prior_stats_and_labels(spark, series):
    invoices, contracts = _frames(spark, series)
    stats = {(r.id_cliente, r.data_vcto): r for r in prior_delay_stats(invoices, contracts).collect()}
    labels = {(r.id_cliente, r.data_vcto): r for r in payment_anomalies(invoices, contracts).collect()}
    for client, ds in enumerate(series, start=1):
        ordered = sorted(((k, r) for k, r in stats.items() if k[0] == client), key=lambda kv: kv[0][1])
        for i, (key, row) in enumerate(ordered):
            known = [v for v in ds[:i] if v is not None]
            assert row.n_anteriores == len(known)
            if known:
                assert math.isclose(row.media_anterior, sum(known) / len(known), rel_tol=1e-12)
                mean = Fraction(sum(known), len(known))
                assert labels[key].media_historica == half_away(mean, 1)
            else:
                assert row.media_anterior is None
            if len(known) > 1:
                mean = Fraction(sum(known), len(known))
                var = sum((Fraction(v) - mean) ** 2 for v in known) / (len(known) - 1)
                assert math.isclose(row.desvio_anterior, math.sqrt(var), rel_tol=1e-9, abs_tol=1e-12)
                # Half away from zero of sqrt(var) to one decimal, exactly: floor(10·sd + 1/2).
                tenths = (math.isqrt(math.floor(400 * var)) + 1) // 2
                assert labels[key].desvio_historico == tenths / 10
            else:
                assert row.desvio_anterior is None
            assert labels[key].classificacao_pontual.startswith(exact_label(ds[:i], ds[i]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=portfolios)
def test_regression_against_exact_fit(spark, series):
    invoices, contracts = _frames(spark, series)
    borrowers = borrowers_df(spark, [(c, f"c{c}") for c in range(1, len(series) + 1)])
    reg = {r.id_cliente: r for r in delay_regression(invoices, contracts).collect()}
    trend = {r.id_cliente: r for r in client_delay_trend(invoices, contracts, borrowers).collect()}
    for client, ds in enumerate(series, start=1):
        pairs = [(Fraction(x), Fraction(y)) for x, y in enumerate(ds, start=1) if y is not None]
        r, t = reg[client], trend[client]
        assert r.pares == len(pairs)
        assert t.qtd_parcelas_pagas == len(ds)
        if len(pairs) < 2:
            assert r.slope is None and r.correlacao is None
            continue
        n = len(pairs)
        mx = sum(x for x, _ in pairs) / n
        my = sum(y for _, y in pairs) / n
        sxx = sum((x - mx) ** 2 for x, _ in pairs)
        syy = sum((y - my) ** 2 for _, y in pairs)
        sxy = sum((x - mx) * (y - my) for x, y in pairs)
        slope = sxy / sxx
        assert math.isclose(r.slope, float(slope), rel_tol=1e-12, abs_tol=1e-12)
        assert t.slope == half_away(slope, 2)
        assert t.media_atraso == half_away(my, 1)
        if syy == 0:
            assert r.correlacao is None and t.correlacao is None
        else:
            corr = float(sxy) / math.sqrt(float(sxx) * float(syy))
            assert math.isclose(r.correlacao, corr, rel_tol=1e-9, abs_tol=1e-12)


def test_slope_and_correlation_of_a_trillion_payments(spark):
    # Half of the payments come on time, then half a day late each: delays 0 and 1 in two halves.
    n = 10**12
    half = n // 2
    sums = {
        "pares": n, "sx": n * (n + 1) // 2, "sy": half, "syy": half,
        "sxx": n * (n + 1) * (2 * n + 1) // 6, "sxy": n * (n + 1) // 2 - half * (half + 1) // 2,
    }
    row = spark.range(1).select(*[F.lit(str(v)).cast("decimal(38,0)").alias(k) for k, v in sums.items()])
    c = centred(row)
    out = c.select(
        (F.col("dxy") / F.col("dxx")).alias("slope"),
        round_correlation(F.col("dxx"), F.col("dyy"), F.col("dxy"), 2).alias("corr"),
        round_ratio(F.lit("1" + "0" * 37).cast("decimal(38,0)"), F.lit("3" + "0" * 37).cast("decimal(38,0)"), 2).alias("third"),
    ).first()
    assert math.isclose(out.slope, 1.5 / n, rel_tol=1e-9)
    assert (out.corr, out.third) == (0.87, 0.33)


def test_anomaly_label_after_a_trillion_payments(spark):
    # A trillion earlier delays, half of them 0 and half 10: mean 5, deviation 5, so the band ends at 13.
    n = 10**12
    rows = [(n, 5 * n, 50 * n, y, 2) for y in (12, 14, -4)]
    df = spark.createDataFrame(rows, "prior_n long, prior_s long, prior_q long, dias_atraso int, ordem_parcela long")
    labels = [r[0].split()[0] for r in df.select(anomaly_label()).collect()]
    assert labels == ["Dentro", "Piora", "Melhora"]
