"""First and second payment default (FPD / SPD) per contract.

FPD asks whether a contract's first payment - whichever instalment it
settled - fell in the calendar month of instalment 1's due date; SPD asks the
same of the second payment and instalment 2. Only the invoice table is read.

Plan: due dates and payments are both reduced to one row per contract before
they meet. Due dates are a partial-then-final aggregate. Payments keep only
the two earliest per contract, through a ``row_number() <= 2`` that Spark
plans as a partial group limit before the shuffle, so a contract with millions
of payments ships two rows per task. Both sides come out hash-partitioned by
``id_contrato`` and the outer join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import in_month_of
from loanlens.functions.labels import fpd_flag, spd_flag, spd_flag_any_default
from loanlens.operators.filters import dated_payments
from loanlens.operators.ordering import running_history, top_k_per_group

REPORT_COLUMNS = (
    "id_contrato",
    "vencimento_parcela_1",
    "primeiro_pagamento",
    "indicador_fpd",
    "vencimento_parcela_2",
    "segundo_pagamento",
    "indicador_spd",
)


def first_due_dates(invoices: DataFrame) -> DataFrame:
    """Per contract with any invoice row, the latest due date of instalments 1 and 2."""
    num, due = F.col("num_parcela"), F.col("data_vcto")
    return invoices.groupBy("id_contrato").agg(
        F.max(F.when(num == 1, due)).alias("vencimento_parcela_1"),
        F.max(F.when(num == 2, due)).alias("vencimento_parcela_2"),
    )


def payment_order(invoices: DataFrame) -> DataFrame:
    """Numbers each contract's payments 1..k by payment date, then ``id_fatura``.

    Every paid row with a date counts, repeats included, whichever instalment
    it settled. A contract with a huge number of payments is spread over many
    tasks (see :func:`loanlens.operators.ordering.running_history`).
    """
    paid = dated_payments(invoices).select("id_contrato", "id_fatura", "data_pgto")
    ordered = running_history(paid, ["id_contrato"], ["data_pgto", "id_fatura"], ordinal="ordem_pagamento")
    return ordered.select("id_contrato", "id_fatura", "data_pgto", "ordem_pagamento")


def first_payment_dates(invoices: DataFrame) -> DataFrame:
    """Per contract with a dated payment, the dates of its first and second payments.

    Repeated rows are separate payments, so two payments on one day give the
    same first and second date.
    """
    paid = dated_payments(invoices).select("id_contrato", "data_pgto")
    first_two = top_k_per_group(paid, ["id_contrato"], [F.col("data_pgto").asc()], 2, "ordem")
    return first_two.groupBy("id_contrato").agg(
        F.max(F.when(F.col("ordem") == 1, F.col("data_pgto"))).alias("primeiro_pagamento"),
        F.max(F.when(F.col("ordem") == 2, F.col("data_pgto"))).alias("segundo_pagamento"),
    )


def dues_with_payments(invoices: DataFrame) -> DataFrame:
    """Each contract's first two due dates beside its first two payments.

    ``pagou_dentro_mes_p1`` and ``_p2`` say whether each payment lies in the
    calendar month of its due date; null when either date is missing.
    """
    joined = first_due_dates(invoices).join(first_payment_dates(invoices), "id_contrato", "left")
    return joined.select(
        "id_contrato",
        "vencimento_parcela_1",
        "primeiro_pagamento",
        "vencimento_parcela_2",
        "segundo_pagamento",
        in_month_of(F.col("primeiro_pagamento"), F.col("vencimento_parcela_1")).alias(
            "pagou_dentro_mes_p1"
        ),
        in_month_of(F.col("segundo_pagamento"), F.col("vencimento_parcela_2")).alias(
            "pagou_dentro_mes_p2"
        ),
    )


def fpd_spd(invoices: DataFrame, any_default_blocks_spd: bool = False, sort: bool = True) -> DataFrame:
    """FPD and SPD flags per contract.

    ``indicador_fpd`` is ``Não`` when the first payment fell in instalment 1's
    month, else ``Sim`` (no payment, or no instalment 1, is a default).
    ``indicador_spd`` is ``N/A`` when the first payment is known to be outside
    its month, ``Não`` when the second payment is inside instalment 2's month,
    else ``Sim`` - so a contract never paid gets ``Sim``. With
    ``any_default_blocks_spd`` every FPD ``Sim`` gives SPD ``N/A`` instead.
    """
    d = dues_with_payments(invoices)
    p1, p2 = F.col("pagou_dentro_mes_p1"), F.col("pagou_dentro_mes_p2")
    spd = spd_flag_any_default(p1, p2) if any_default_blocks_spd else spd_flag(p1, p2)
    report = d.select(
        "id_contrato",
        "vencimento_parcela_1",
        "primeiro_pagamento",
        fpd_flag(p1).alias("indicador_fpd"),
        "vencimento_parcela_2",
        "segundo_pagamento",
        spd.alias("indicador_spd"),
    )
    return report.orderBy("id_contrato") if sort else report


def fpd_spd_header_rule(invoices: DataFrame, sort: bool = True) -> DataFrame:
    """FPD / SPD where any first payment default makes SPD ``N/A``."""
    return fpd_spd(invoices, any_default_blocks_spd=True, sort=sort)
