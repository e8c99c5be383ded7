"""Row filters and projections on the invoice table.

Status tests compare the stored text exactly: 'paid', 'Paid ' and 'PAID' are
not payments. The filters are plain predicates, so Catalyst pushes them into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.dates import days_between, in_month_of


def paid_invoices(invoices: DataFrame) -> DataFrame:
    """Invoice rows whose status is exactly ``Paid``; repeats kept."""
    return invoices.where(F.col("status") == S.STATUS_PAID)


def dated_payments(invoices: DataFrame) -> DataFrame:
    """Paid invoice rows that carry a payment date; repeats kept."""
    return paid_invoices(invoices).where(F.col("data_pgto").isNotNull())


def overdue_invoices(invoices: DataFrame) -> DataFrame:
    """Invoice rows whose status is exactly ``Overdue``: the collection worklist."""
    return invoices.where(F.col("status") == S.STATUS_OVERDUE)


def with_delay(df: DataFrame) -> DataFrame:
    """Adds ``dias_atraso`` = payment date minus due date in days (negative is early)."""
    return df.withColumn("dias_atraso", days_between(F.col("data_pgto"), F.col("data_vcto")))


def paid_in_due_month(invoices: DataFrame) -> DataFrame:
    """Each paid instalment and whether it was paid in its own due month.

    ``pago_no_mes`` is null when either date is null; an early payment in the
    month before counts as outside.
    """
    return paid_invoices(invoices).select(
        "id_fatura",
        "id_contrato",
        "num_parcela",
        "data_vcto",
        "data_pgto",
        in_month_of(F.col("data_pgto"), F.col("data_vcto")).alias("pago_no_mes"),
    )
