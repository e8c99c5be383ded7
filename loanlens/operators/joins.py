"""Joins between the portfolio tables.

No side is broadcast by hint: every table grows with the portfolio. Contracts
are hashed within each partition instead, and invoices pass by them unsorted, so
that the memory of a task does not depend on how many invoices one contract holds.
With AQE on, Spark also splits skewed partitions of such joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.filters import paid_invoices, with_delay


def contract_owner(contracts: DataFrame) -> DataFrame:
    """``(id_contrato, id_cliente)`` pairs; contract keys are unique."""
    return contracts.select("id_contrato", "id_cliente")


def invoices_with_client(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every invoice row of a known contract, with that contract's ``id_cliente``.

    Invoices whose contract is unknown are dropped.
    """
    return invoices.join(contract_owner(contracts).hint("shuffle_hash"), "id_contrato", "inner").select(
        "id_cliente",
        "id_fatura",
        "id_contrato",
        "num_parcela",
        "data_vcto",
        "vlr_parcela",
        "status",
        "data_pgto",
    )


def payment_delays(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Paid instalments of known contracts with their client and signed delay."""
    paid = paid_invoices(invoices).select(
        "id_fatura", "id_contrato", "num_parcela", "data_vcto", "data_pgto"
    )
    joined = paid.join(contract_owner(contracts).hint("shuffle_hash"), "id_contrato", "inner")
    return with_delay(joined).select(
        "id_cliente",
        "id_fatura",
        "id_contrato",
        "num_parcela",
        "data_vcto",
        "data_pgto",
        F.col("dias_atraso").cast("int").alias("dias_atraso"),
    )
