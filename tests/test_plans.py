"""Physical plans: filters reach the scan, no Python runs per row, hot groups are pre-reduced."""

import contextlib
import io

import pytest

from loanlens import schema as S
from loanlens.plans import behaviour, defaults, reports
from loanlens.sources.tables import scan_table


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return {t: scan_table(spark, sf_small, t) for t in S.TABLES}


def test_status_filter_and_columns_reach_the_scan(spark, tables):
    text = plan(defaults.first_payment_dates(tables[S.INVOICES]))
    assert "EqualTo(status,Paid)" in text
    assert "ReadSchema: struct<id_contrato:bigint,status:string,data_pgto:date>" in text


def test_top_two_payments_are_limited_before_the_shuffle(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(defaults.first_payment_dates(tables[S.INVOICES]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    limit_at = text.index("WindowGroupLimit")
    assert text.count("WindowGroupLimit") == 2
    assert "Partial" in text[text.rindex("WindowGroupLimit"):]
    assert limit_at >= 0


@pytest.mark.parametrize(
    "build",
    [
        lambda t: defaults.fpd_spd(t[S.INVOICES]),
        lambda t: behaviour.payment_anomalies(t[S.INVOICES], t[S.CONTRACTS]),
        lambda t: behaviour.client_delay_trend(t[S.INVOICES], t[S.CONTRACTS], t[S.BORROWERS]),
        lambda t: reports.client_risk_profile(t[S.INVOICES], t[S.CONTRACTS], t[S.BORROWERS]),
    ],
)
def test_no_python_evaluation(tables, build):
    text = plan(build(tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
