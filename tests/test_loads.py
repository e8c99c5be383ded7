"""Incremental loads, load bookkeeping and interrupted loads, on a scratch copy of the tables."""

import datetime as dt

import pytest

from loanlens import jobs
from loanlens import schema as S
from loanlens.sources.tables import scan_table, table_path


@pytest.fixture()
def location(spark, sf_small, scratch):
    for table in S.TABLES:
        scan_table(spark, sf_small, table).write.parquet(table_path(scratch, table))
    return scratch


def test_invoices_by_status_partitions(spark, sf_small, scratch):
    counts = {r.status: r.linhas for r in jobs.write_invoices_by_status(spark, sf_small, f"{scratch}/by_status").collect()}
    expected = {r.status: r["count"] for r in scan_table(spark, sf_small, S.INVOICES).groupBy("status").count().collect()}
    assert counts == expected
