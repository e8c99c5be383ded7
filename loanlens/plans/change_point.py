"""The instalment at which a client's payment behaviour changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.rounding import exact, integer_divide
from loanlens.operators.history import history_order, numbered_delays
from loanlens.operators.joins import payment_delays
from loanlens.operators.tasks import by_group_size, tasks_for
from loanlens.sources.storage import saved

LEAST_ROWS = 4


def _cuts_within_tasks(delays: DataFrame) -> DataFrame:
    """Every payment with the sums before it and those of its client, whose rows are together in one task."""
    y = F.col("dias_atraso").cast("long")
    client = Window.partitionBy("id_cliente").orderBy(*history_order())
    whole = client.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return delays.select(
        "id_cliente",
        "data_vcto",
        F.row_number().over(client).cast("long").alias("ordem_parcela"),
        F.sum(y).over(client.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_s"),
        F.count(y).over(whole).alias("n"),
        F.sum(y).over(whole).alias("s"),
        F.sum(y * y).over(whole).alias("q"),
    )


def _cuts_over_tasks(delays: DataFrame) -> DataFrame:
    """The same for clients of any size."""
    y = F.col("dias_atraso").cast("long")
    totals = delays.groupBy("id_cliente").agg(F.count(y).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q"))
    # Read back from a table, this side of the join lets Spark split a large client's rows.
    cuts = numbered_delays(delays).join(saved(totals, "totals"), "id_cliente")
    cuts = cuts.select("id_cliente", "data_vcto", "ordem_parcela", "prior_s", "n", "s", "q")
    return cuts.repartition(tasks_for(delays), "id_cliente", "ordem_parcela")


def client_change_point(invoices: DataFrame, contracts: DataFrame, least: int = LEAST_ROWS) -> DataFrame:
    """Cuts each client's payment history in two where the mean delays on both sides differ most.

    Both parts have at least ``least`` payments. With n delays of sum S, a cut after
    k of them with sum s takes ``(n·s − k·S)² / (n·k·(n − k))`` off the sum of squared
    differences from the mean. So running sums are enough to compare all cuts, and
    each client is reduced with one maximum. The quotients are compared by their whole
    part and 18 digits after it, which is exact for up to 40,000 payments; of equal
    ones the earliest cut counts.
    """
    dated = invoices.where(F.col("data_vcto").isNotNull() & F.col("data_pgto").isNotNull())
    few, many = by_group_size(saved(payment_delays(dated, contracts), "delays"), ["id_cliente"])
    best = _best_cuts(_cuts_within_tasks(few), least)
    if many is not None:
        best = best.unionByName(_best_cuts(_cuts_over_tasks(many), least))
    n, s, q, k = F.col("c.n"), F.col("c.s"), F.col("c.q"), -F.col("c.ordem") - 1
    spread = (exact(n) * exact(q) - exact(s) * exact(s)).cast("double")
    return best.select(
        "id_cliente",
        n.alias("parcelas"),
        (k + 1).alias("ordem_mudanca"),
        F.col("c.data_vcto").alias("data_mudanca"),
        (F.col("c.antes").cast("double") / k).alias("media_antes"),
        ((s - F.col("c.antes")).cast("double") / (n - k)).alias("media_depois"),
        F.when(spread > 0, F.col("c.ganho") / spread).alias("reducao"),
    )


def _best_cuts(cuts: DataFrame, least: int) -> DataFrame:
    n, s, before, earlier = exact(F.col("n")), exact(F.col("s")), F.col("ordem_parcela") - 1, F.col("prior_s")
    cuts = cuts.where((before >= least) & (F.col("n") - before >= least))
    gap = n * exact(earlier) - exact(before) * s
    sides = exact(before * (F.col("n") - before))
    square = (gap * gap).cast("decimal(38,0)")
    rest = F.pmod(square, sides).cast("decimal(19,0)")
    digits = integer_divide((rest * F.lit(10**18).cast("decimal(19,0)")).cast("decimal(38,0)"), sides)
    cut = F.struct(
        integer_divide(square, sides).alias("inteiro"),
        digits.alias("fracao"),
        (-F.col("ordem_parcela")).alias("ordem"),
        "data_vcto",
        F.col("prior_s").alias("antes"),
        (square.cast("double") / sides.cast("double")).alias("ganho"),
        "n",
        "s",
        "q",
    )
    # Grouped by the client alone, rows in the order of a client's history need not be sorted again.
    return cuts.groupBy("id_cliente").agg(F.max(cut).alias("c"))
