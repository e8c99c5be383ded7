"""How many clients paid in any span of months, from one small summary per month.

A summary is a HyperLogLog sketch of the clients who paid in the month. Sketches can
be merged, and a client in several of them counts once. So a span is answered from
the summaries of its months, and a further load only adds its own payments to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import month_start
from loanlens.operators.filters import dated_payments
from loanlens.operators.joins import contract_owner
from loanlens.sources.storage import current_version, read_table, replace_table

# 2^16 registers, which give a standard error of 0.4 %.
SKETCH_BITS = 16


def monthly_summaries(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per month with payments of known contracts, a sketch of the clients who paid."""
    paid = dated_payments(invoices).select("id_contrato", month_start(F.col("data_pgto")).alias("mes")).distinct()
    owned = paid.join(contract_owner(contracts), "id_contrato")
    return owned.groupBy("mes").agg(F.hll_sketch_agg("id_cliente", SKETCH_BITS).alias("resumo"))


def add_to_summaries(spark: SparkSession, path: str, invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Merges the payments of ``invoices``, such as those of a new load, into the summaries at ``path``."""
    summaries = monthly_summaries(invoices, contracts)
    if current_version(spark, path):
        both = read_table(spark, path).unionByName(summaries)
        summaries = both.groupBy("mes").agg(F.hll_union_agg("resumo").alias("resumo"))
    replace_table(summaries, path)
    return read_table(spark, path)


def paying_clients_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct paying clients for every span between two months with payments, both included."""
    # One row per month, so that all months fit in a task.
    so_far = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    spans = summaries.withColumn("inicios", F.collect_list("mes").over(so_far)).select(
        F.explode("inicios").alias("inicio"), F.col("mes").alias("fim"), "resumo"
    )
    grown = Window.partitionBy("inicio").orderBy("fim").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.withColumn("resumo", F.hll_union_agg("resumo").over(grown))
    return merged.select("inicio", "fim", F.hll_sketch_estimate("resumo").alias("clientes"))
