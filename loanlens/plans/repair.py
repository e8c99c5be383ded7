"""Repairing the invoice table, so that reports miss no payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.text import fold_status
from loanlens.operators.keys import max_key, sequential_ids
from loanlens.operators.ordering import running_history
from loanlens.operators.tasks import tasks_for
from loanlens.sources.storage import saved

ORDER = ("criado_em", "id_contrato", "num_parcela", "data_vcto", "vlr_parcela", "status", "data_pgto")


def repair_invoices(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired invoices, and the rows with an unknown status as they were.

    Status spellings are unified and rows that are then equal count once. Of
    rows that share an ``id_fatura`` the first in :data:`ORDER` keeps it; the
    others get new keys after the highest one. ``id_original`` is the key before.
    """
    status = fold_status(F.col("status"))
    known = F.coalesce(status.isin(*S.STATUS_DOMAIN), F.lit(False))
    rows = invoices.where(known).withColumn("status", status)
    rows = saved(rows.repartition(tasks_for(invoices), *rows.columns).distinct(), "distinct")
    order = [F.col(c).asc_nulls_last() for c in ORDER]
    # Few keys are used more than once, and only their rows need an order.
    reused = rows.groupBy(F.col("id_fatura").alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    reused = saved(reused.select("_key"), "reused")
    same_key = F.col("id_fatura").eqNullSafe(F.col("_key"))
    placed = running_history(rows.join(reused, same_key, "left_semi"), ["id_fatura"], order, ordinal="_use")
    placed = saved(placed.withColumn("id_original", F.col("id_fatura")), "uses")
    single = rows.join(reused, same_key, "left_anti").withColumn("id_original", F.col("id_fatura"))
    again = placed.where("_use > 1")
    renamed = sequential_ids(again, ["id_original", "_use"], max_key(invoices, "id_fatura") + 1, "_new_key")
    renamed = renamed.withColumn("id_fatura", F.col("_new_key"))
    columns = ["id_fatura", "id_original", *S.columns(S.INVOICES)[1:]]
    kept = single.select(*columns).unionByName(placed.where("_use = 1").select(*columns))
    return kept.unionByName(renamed.select(*columns)), invoices.where(~known)
