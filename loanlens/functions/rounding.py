"""Exact rounding of ratios and roots of integer sums.

Delays and ordinals are whole numbers, so every statistic the reports show is
a ratio (or the root of a ratio) of integer sums. Rounding those exactly,
half away from zero, avoids the binary-fraction artefacts of rounding a
double: a mean of 0.285 must show 0.29, and -0.04 must show 0.0, not -0.0.
Sums are cast to DECIMAL(38,0) before they are multiplied so that ANSI mode
never overflows a BIGINT. Where even 38 digits are too few, doubles stand in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"
# Doubles hold all whole numbers up to this one, and the whole part of a quotient of two of them is right.
WHOLE_DOUBLES = 2**52


def exact(col: Column) -> Column:
    """Casts an integer expression to DECIMAL(38,0) for overflow-free products."""
    return col.cast(EXACT)


def round_ratio(p: Column, q: Column, digits: int) -> Column:
    """``p / q`` rounded half away from zero to ``digits`` decimals, as DOUBLE.

    ``p`` and ``q`` are integer expressions and ``q > 0``; null when ``q`` is
    null or zero. The quotient is formed in integers,
    ``(2|p|·10^k + q) div 2q``, and the sign and the power of ten are applied
    last. Where that has more than 38 digits, the quotient of doubles is rounded.
    Sums so small that doubles hold all of it exactly need no decimals.
    """
    scale = 10**digits
    small = (F.abs(p) < WHOLE_DOUBLES // (4 * scale)) & (q < WHOLE_DOUBLES // 4)
    x, y = F.abs(p).cast("double"), q.cast("double")
    quick = F.floor((x * (2 * scale) + y) / (y * 2)).cast("double") / F.lit(float(scale))
    return F.when(q > 0, F.when(small, F.when((p < 0) & (quick > 0), -quick).otherwise(quick)).otherwise(_round_large_ratio(p, q, scale)))


def _round_large_ratio(p: Column, q: Column, scale: int) -> Column:
    p = exact(p)
    q = exact(q)
    doubled = F.try_add(F.try_multiply(F.abs(p), F.lit(2 * scale)), q)
    close = F.floor(F.abs(p).cast("double") / q.cast("double") * scale + 0.5)
    magnitude = F.coalesce(integer_divide(doubled, F.try_multiply(q, F.lit(2))), close)
    signed = F.when(p < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(scale))


def integer_divide(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative exact integers, itself exact.

    Subtracting the remainder first makes the decimal division land on a
    whole number, so no rounding of the decimal quotient can move it.
    """
    return ((a - F.pmod(a, b)) / b).cast(EXACT)


def round_root(p: Column, q: Column, digits: int, whole: Column | None = None) -> Column:
    """``sqrt(p / q)`` rounded half away from zero to ``digits`` decimals.

    ``p >= 0`` and ``q > 0`` are integer expressions. Uses
    ``floor((sqrt(4·10^(2k)·p / q) + 1) / 2)``: at an exact tie the radicand is
    a perfect square, so the root is exact and the tie goes up. ``whole`` may give
    p as a BIGINT where ``4·10^(2k)·p`` is below :data:`WHOLE_DOUBLES`, and null
    elsewhere; those rows need no decimals.
    """
    scale = 10**digits
    factor = 4 * scale * scale
    above = (exact(p) * factor).cast("double")
    if whole is not None:
        above = F.coalesce(whole.cast("double") * factor, above)
    return F.when(
        q > 0,
        F.floor((F.sqrt(above / q.cast("double")) + 1) / 2).cast("double") / F.lit(float(scale)),
    )


def round_correlation(cxx: Column, cyy: Column, cxy: Column, digits: int) -> Column:
    """``cxy / sqrt(cxx·cyy)`` of whole doubles, rounded half away from zero to ``digits`` decimals.

    Null when either spread is zero. As in :func:`round_root`, the square of
    twice the scaled value is an odd perfect square at an exact tie. The factor
    makes up for the last bits that doubles lose in its root, so that the tie
    still goes up.
    """
    scale = float(10**digits)
    doubled = F.sqrt((cxy * cxy / cxx) / cyy * (4 * scale * scale)) * (1 + 1e-13)
    magnitude = F.floor((doubled + 1) / 2).cast("double") / F.lit(scale)
    return F.when((cxx > 0) & (cyy > 0), F.when((cxy < 0) & (magnitude > 0), -magnitude).otherwise(magnitude))
