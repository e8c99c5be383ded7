"""Risk scores rank unpaid instalments first and use nothing from after the cut-off."""

from pyspark.sql import functions as F

from loanlens import jobs
from loanlens import schema as S
from loanlens.plans.scoring import unpaid_risk_scores
from loanlens.sources.tables import scan_table
from builders import D

CUT = D(2024, 12, 1)


def test_scores_rank_unpaid_instalments_first(spark, sf_mid, scratch):
    scores = jobs.unpaid_risk_scores(spark, sf_mid, CUT, f"{scratch}/scores")
    due = scan_table(spark, sf_mid, S.INVOICES).where(F.col("data_vcto") >= F.lit(CUT)).distinct()
    assert scores.count() == due.count()
    assert scores.where("probabilidade IS NULL OR probabilidade NOT BETWEEN 0 AND 1").count() == 0
    assert spark.read.parquet(f"{scratch}/scores/quality").first().auc >= 0.58


def test_scores_do_not_see_what_happened_later(spark, sf_small):
    invoices, contracts, borrowers = (scan_table(spark, sf_small, t) for t in (S.INVOICES, S.CONTRACTS, S.BORROWERS))
    later = F.col("data_vcto") >= F.lit(CUT)
    hidden = invoices.withColumn("status", F.when(later, "Open").otherwise(F.col("status"))).withColumn(
        "data_pgto", F.when(~later | F.col("data_vcto").isNull(), F.col("data_pgto"))
    )
    keys = ["id_fatura", "id_contrato", "num_parcela"]
    seen, unseen = (
        {tuple(r[k] for k in keys): round(r.probabilidade, 6) for r in unpaid_risk_scores(t, contracts, borrowers, CUT)[0].collect()}
        for t in (invoices, hidden)
    )
    assert seen == unseen
