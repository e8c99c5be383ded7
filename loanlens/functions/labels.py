"""Report labels and the rules that assign them.

Labels are part of the reports' data contract and stay in Portuguese,
accents in composed form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yes / no / not applicable flags of the FPD and SPD indicators.
YES = "Sim"
NO = "Não"
NOT_APPLICABLE = "N/A"

# Payment anomaly labels: no earlier history, worse than history, better than
# history, within history.
NO_HISTORY = "Sem histórico anterior"
WORSE = "Piora pontual (acima do histórico dele)"
BETTER = "Melhora pontual (abaixo do histórico dele)"
WITHIN = "Dentro do histórico"

# Delay trend labels: too few payments, worsening, improving, steady.
INSUFFICIENT = "Dados insuficientes"
WORSENING = "Piorando"
IMPROVING = "Melhorando"
STEADY = "Mantendo"


def fpd_flag(paid_in_month_1: Column) -> Column:
    """``Não`` when the first payment fell in the first due month, else ``Sim``
    (a missing payment or due date counts as a default)."""
    return F.when(paid_in_month_1, F.lit(NO)).otherwise(F.lit(YES))


def spd_flag(paid_in_month_1: Column, paid_in_month_2: Column) -> Column:
    """``N/A`` when the first payment is known to be outside its month;
    otherwise ``Não`` when the second one is inside its month, else ``Sim``.

    A null first test does not give ``N/A``: a contract with no payment at
    all gets ``Sim``.
    """
    return (
        F.when(~paid_in_month_1, F.lit(NOT_APPLICABLE))
        .when(paid_in_month_2, F.lit(NO))
        .otherwise(F.lit(YES))
    )


def spd_flag_any_default(paid_in_month_1: Column, paid_in_month_2: Column) -> Column:
    """SPD where any first payment default, known or not, gives ``N/A``."""
    return (
        F.when(fpd_flag(paid_in_month_1) == F.lit(YES), F.lit(NOT_APPLICABLE))
        .when(paid_in_month_2, F.lit(NO))
        .otherwise(F.lit(YES))
    )


def trend_label(
    n: Column,
    slope: Column,
    corr: Column,
    min_n: int = 4,
    min_corr: float = 0.5,
    min_slope: float = 0.3,
) -> Column:
    """Delay trend from the rounded slope and correlation; first match wins."""
    return (
        F.when(n < min_n, F.lit(INSUFFICIENT))
        .when((corr >= min_corr) & (slope > min_slope), F.lit(WORSENING))
        .when((corr <= -min_corr) & (slope < -min_slope), F.lit(IMPROVING))
        .otherwise(F.lit(STEADY))
    )
