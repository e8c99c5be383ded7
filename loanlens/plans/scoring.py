"""Scores of how likely coming instalments are to stay unpaid.

A logistic regression learns from the instalments that fell due in the months
before the cut-off, each described by what was known when those months began.
Coming instalments are described in the same way, by what is known at the cut-off.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens.functions.dates import days_between
from loanlens.functions.text import SEGMENTS, fold_segment

LEARN_DAYS = 180
RECENT_DAYS = 90
MEASURES = ("due", "unpaid", "recent_due", "recent_unpaid", "known_delays", "delay")


def _odds(unpaid: Column, due: Column) -> Column:
    """Log odds of staying unpaid, drawn towards one in six where there is little history."""
    return F.log((unpaid + 1) / (due - unpaid + 5))


def contract_features(invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, as_of: dt.date) -> DataFrame:
    """Payment record of each contract and its client at ``as_of``, as doubles without nulls.

    Only instalments due before ``as_of`` count; later payments count as not made.
    """
    day = F.lit(as_of).cast("date")
    due, paid = F.col("data_vcto"), F.col("data_pgto")
    made = F.coalesce(paid < day, F.lit(False))
    recent = due >= F.date_sub(day, RECENT_DAYS)
    delay = F.when(made, days_between(paid, due))
    values = (F.lit(True), ~made, recent, recent & ~made, delay.isNotNull())
    sums = [F.count(F.when(v, F.lit(1))).alias(m) for m, v in zip(MEASURES, values)] + [F.sum(delay).alias("delay")]
    per_contract = invoices.where(due < day).distinct().groupBy("id_contrato").agg(*sums)
    known = contracts.select("id_contrato", "id_cliente").join(per_contract, "id_contrato", "left").na.fill(0)
    per_client = known.groupBy("id_cliente").agg(*[F.sum(m).alias(f"client_{m}") for m in MEASURES])
    segment = fold_segment(F.col("segmento"))
    people = borrowers.select("id_cliente", *[(segment == s).cast("double").alias(f"segment_{s}") for s in SEGMENTS])
    joined = known.join(per_client, "id_cliente").join(people, "id_cliente", "left")
    return joined.select(
        "id_contrato",
        _odds(F.col("unpaid"), F.col("due")).alias("contract_odds"),
        _odds(F.col("client_unpaid"), F.col("client_due")).alias("client_odds"),
        _odds(F.col("client_recent_unpaid"), F.col("client_recent_due")).alias("recent_odds"),
        (F.col("client_delay") / (F.col("client_known_delays") + 1)).alias("mean_delay"),
        *[F.coalesce(f"segment_{s}", F.lit(0.0)).alias(f"segment_{s}") for s in SEGMENTS],
    )


def _described(instalments: DataFrame, features: DataFrame) -> DataFrame:
    """Instalments with their feature vector; unknown contracts are described as new ones."""
    names = features.columns[1:]
    unknown = {name: 0.0 for name in names} | {name: math.log(1 / 5) for name in names if name.endswith("_odds")}
    joined = instalments.join(features, "id_contrato", "left").na.fill(unknown, names)
    return VectorAssembler(inputCols=names, outputCol="features").transform(joined)


def unpaid_risk_scores(
    invoices: DataFrame, contracts: DataFrame, borrowers: DataFrame, cutoff: dt.date
) -> tuple[DataFrame, LogisticRegressionModel]:
    """Every distinct instalment due on or after ``cutoff`` with ``probabilidade`` of staying unpaid, and the model."""
    start = cutoff - dt.timedelta(days=LEARN_DAYS)
    due, day = F.col("data_vcto"), F.lit(cutoff).cast("date")
    unpaid = (~F.coalesce(F.col("data_pgto") < day, F.lit(False))).cast("double")
    past = invoices.where((due >= F.lit(start).cast("date")) & (due < day)).distinct()
    learn = _described(
        past.select("id_contrato", unpaid.alias("label")), contract_features(invoices, contracts, borrowers, start)
    )
    model = LogisticRegression(regParam=0.001).fit(learn.select("features", "label"))
    coming = _described(
        invoices.where(due >= day).distinct(), contract_features(invoices, contracts, borrowers, cutoff)
    )
    scored = model.transform(coming).withColumn("probabilidade", vector_to_array("probability")[1])
    return scored.select("id_fatura", "id_contrato", "num_parcela", "data_vcto", "probabilidade", "status"), model


def score_quality(scored: DataFrame) -> float:
    """Chance that a random overdue instalment scores above a random paid one."""
    settled = scored.where(F.col("status").isin(S.STATUS_PAID, S.STATUS_OVERDUE))
    labelled = settled.select("probabilidade", (F.col("status") == S.STATUS_OVERDUE).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="probabilidade").evaluate(labelled)
